"""Report and analysis jobs over a source folder."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.orders import current_orders, rep_or_unknown
from churnmart.operators import reports, scoring
from churnmart.operators.metrics import customer_spend
from churnmart.plans.defaults import AS_OF, HORIZON_ANCHOR, PREVIOUS_CUTOFF
from churnmart.sources.tables import read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(read_table(spark, root, "sales_orders"))


def yearly_customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_customer_frequency(_current(spark, root))


def yearly_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_customer_spend(_current(spark, root))


def yearly_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_frequency_summary(_current(spark, root))


def yearly_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_spend_summary(_current(spark, root))


def yearly_frequency_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_frequency_quartiles(_current(spark, root))


def yearly_spend_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_spend_quartiles(_current(spark, root))


def latest_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_order(_current(spark, root))


def latest_order_by_horizon(spark: SparkSession, root: str, anchor: dt.date = HORIZON_ANCHOR) -> DataFrame:
    return reports.latest_order_by_horizon(_current(spark, root), anchor)


def yearly_store_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_store_frequency(_current(spark, root), read_table(spark, root, "stores"))


def store_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_frequency_summary(_current(spark, root), read_table(spark, root, "stores"))


# ----------------------------------------------------------------------------- churn analytics

def customer_levels(sc: scoring.ChurnScoring) -> DataFrame:
    """Each customer's churn level: that of its latest order (ties: highest order id)."""
    latest = F.max(F.struct("order_date", "sales_order_id", "churn_level")).alias("_o")
    return sc.order_scores().groupBy("customer_id").agg(latest).select(
        "customer_id", F.col("_o.churn_level").alias("churn_level"))


def territory_churn_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per (territory, churn level) with their lifetime spend."""
    sc = scoring.ChurnScoring(read_table(spark, root, "sales_orders"), as_of)
    levels = customer_levels(sc).join(sc.customers.select("customer_id", "total_spent"), "customer_id")
    customers = read_table(spark, root, "customers").select("customer_id", "territory_id")
    territories = read_table(spark, root, "territories").select("territory_id", F.col("name").alias("territory_name"))
    return (levels.join(customers, "customer_id", "left")
            .groupBy("territory_id", "churn_level")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_spent").cast("decimal(38,4)").alias("total_spent"))
            .join(territories, "territory_id", "left")
            .select("territory_id", "territory_name", "churn_level", "customers", "total_spent"))


AT_RISK_LEVELS = ("Very High", "High")


def rep_churn_exposure(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per salesperson: customers served, how many are at high churn risk, and the rep's sales."""
    sc = scoring.ChurnScoring(read_table(spark, root, "sales_orders"), as_of)
    pairs = sc.orders.groupBy("customer_id", "sales_person_id").agg(F.sum("total_due").alias("_spend"))
    risk = customer_levels(sc).select("customer_id", F.col("churn_level").isin(*AT_RISK_LEVELS).alias("_at_risk"))
    per_rep = (pairs.join(risk, "customer_id", "left")
               .groupBy("sales_person_id")
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.count(F.when(F.col("_at_risk"), 1)).alias("at_risk"),
                    F.sum("_spend").cast("decimal(38,4)").alias("spend")))
    persons = read_table(spark, root, "persons").select(
        F.col("business_entity_id").alias("sales_person_id"),
        F.trim(F.concat_ws(" ", "first_name", "last_name")).alias("rep_name"))
    return (per_rep.join(persons, "sales_person_id", "left")
            .select("sales_person_id", "rep_name", "customers", "at_risk",
                    (F.col("at_risk") / F.col("customers")).cast("double").alias("at_risk_share"), "spend"))


QUANTILE_POINTS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_spend_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of customer spend (rank error about 1/accuracy of n).

    One pass with a mergeable quantile sketch; every returned value is an
    actual customer spend.
    """
    spend = customer_spend(_current(spark, root))
    row = spend.agg(F.percentile_approx("total_spent", list(QUANTILE_POINTS), accuracy).alias("q")).first()
    values = row["q"] or [None] * len(QUANTILE_POINTS)
    return spark.createDataFrame(list(zip(QUANTILE_POINTS, values)), "p double, value decimal(29,4)")


def approx_customers_per_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per year (HyperLogLog++, relative error ``rsd``)."""
    orders = read_table(spark, root, "sales_orders")
    return (orders.groupBy(F.year("order_date").alias("year"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")))


def order_version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered in more than one version, with how amount, status and rep changed.

    Rows equal in (order, revision) are verbatim copies, so distinct
    revisions count the distinct rows; first and last versions are picked
    with ordered aggregates in the same grouped pass.
    """
    orders = read_table(spark, root, "sales_orders")
    v = F.struct("revision_number", "total_due", "status", "sales_person_id", "modified_date")
    per = (orders.groupBy("sales_order_id")
           .agg(F.count_distinct("revision_number").alias("versions"),
                F.min_by(v, "revision_number").alias("_first"), F.max_by(v, "revision_number").alias("_last"))
           .filter(F.col("versions") >= 2))
    return per.select(
        "sales_order_id", "versions",
        F.col("_first.revision_number").alias("first_revision"),
        F.col("_last.revision_number").alias("last_revision"),
        (F.col("_last.total_due") - F.col("_first.total_due")).cast("decimal(20,4)").alias("total_due_change"),
        (~F.col("_last.status").eqNullSafe(F.col("_first.status"))).alias("status_changed"),
        (~F.col("_last.sales_person_id").eqNullSafe(F.col("_first.sales_person_id"))).alias("rep_changed"),
        F.col("_last.modified_date").alias("last_modified"))


NO_LEVEL = "None"


def churn_level_transitions(spark: SparkSession, root: str, before: dt.date = PREVIOUS_CUTOFF,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per (level at the earlier cut-off, level now); 'None' where a customer is absent."""
    orders = read_table(spark, root, "sales_orders")
    a = customer_levels(scoring.ChurnScoring(orders, before, before=before)).select(
        "customer_id", F.col("churn_level").alias("_a"), F.lit(True).alias("_in_a"))
    b = customer_levels(scoring.ChurnScoring(orders, as_of)).select(
        "customer_id", F.col("churn_level").alias("_b"), F.lit(True).alias("_in_b"))
    both = a.join(b, "customer_id", "full_outer")
    return (both.select(F.when(F.col("_in_a").isNull(), F.lit(NO_LEVEL)).otherwise(F.col("_a")).alias("level_before"),
                        F.when(F.col("_in_b").isNull(), F.lit(NO_LEVEL)).otherwise(F.col("_b")).alias("level_after"))
            .groupBy("level_before", "level_after").agg(F.count(F.lit(1)).alias("customers")))
