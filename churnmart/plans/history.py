"""Jobs on how churn risk moved over the years, what came of it, and whom to call."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.orders import current_orders
from churnmart.functions.ranking import exact_rank
from churnmart.operators import history, lapse_model
from churnmart.operators.scoring import ChurnScoring
from churnmart.plans.defaults import AS_OF
from churnmart.plans.reports import AT_RISK_LEVELS
from churnmart.session import materialize
from churnmart.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 2019, 2024


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(read_table(spark, root, "sales_orders"))


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return materialize(history.yearly_activity(_current(spark, root)), "activity")


def churn_level_history(spark: SparkSession, root: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Churn score and level of every customer at the end of each year, to chart how risk moves."""
    return history.year_end_scores(_activity(spark, root), first_year, last_year).select(
        "customer_id", "year", "churn_score", "churn_level")


def churn_backtest(spark: SparkSession, root: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR - 1) -> DataFrame:
    """How many customers with each churn ratio at a year-end really placed no order in the year after."""
    activity = _activity(spark, root)
    return history.lapse_backtest(history.year_end_scores(activity, first_year, last_year), activity)


def revenue_at_risk(spark: SparkSession, root: str, first_year: int = FIRST_YEAR, year: int = LAST_YEAR) -> DataFrame:
    """Revenue each territory is likely to lose after ``year``.

    A customer's spend of that year is weighted by how often customers with
    its churn ratio lapsed after earlier year-ends. A ratio that no customer
    had then takes the share of all of them.
    """
    activity = _activity(spark, root)
    scores = materialize(history.year_end_scores(activity, first_year, year), "scores")
    past = materialize(history.lapse_backtest(scores.filter(F.col("year") < year), activity), "backtest")
    total = past.agg(F.sum("lapsed") / F.sum("customers")).first()[0]
    rates = past.groupBy("churn_ratio").agg((F.sum("lapsed") / F.sum("customers")).alias("_rate"))
    customers = read_table(spark, root, "customers").select("customer_id", "territory_id")
    # Exact sums per territory and ratio come first: there are at most a few dozen ratios.
    cells = (scores.filter(F.col("year") == year).join(history.yearly_spend(activity), ["customer_id", "year"], "left")
             .join(customers, "customer_id", "left").groupBy("territory_id", "churn_ratio")
             .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("spend"), F.lit(0)).alias("_spend")))
    rated = cells.join(rates, cells["churn_ratio"].eqNullSafe(rates["churn_ratio"]), "left")
    loss = F.col("_spend").cast("double") * F.coalesce("_rate", F.lit(total))
    territories = read_table(spark, root, "territories").select("territory_id", F.col("name").alias("territory_name"))
    return (rated.groupBy("territory_id")
            .agg(F.sum("_n").alias("customers"), F.sum("_spend").cast("decimal(38,4)").alias("spend"), F.sum(loss).alias("expected_loss"))
            .join(territories, "territory_id", "left")
            .select("territory_id", "territory_name", "customers", "spend", "expected_loss",
                    F.when(F.col("spend") != 0, F.col("expected_loss") / F.col("spend").cast("double")).alias("loss_share")))


def retention_call_list(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The customers at high churn risk that each salesperson should call, biggest spenders first.

    A customer belongs to the rep of its latest order (-1: none). Ranks come
    from one distributed sort, as one rep may have a third of all customers.
    """
    sc = ChurnScoring(read_table(spark, root, "sales_orders"), as_of)
    latest = sc.orders.groupBy("customer_id").agg(
        F.max(F.struct("order_date", "sales_order_id", "sales_person_id")).alias("_o")).select("customer_id", "_o.*")
    at_risk = (sc.order_scores(latest).filter(F.col("churn_level").isin(*AT_RISK_LEVELS))
               .select("sales_person_id", (-F.col("total_spent")).alias("_order"), "customer_id", "churn_level", "last_order_date", "total_spent"))
    ranked = exact_rank(at_risk, ["sales_person_id", "_order", "customer_id"])
    first = ranked.groupBy("sales_person_id").agg(F.min("rank").alias("_first"))
    customers = read_table(spark, root, "customers").select("customer_id", "person_id", "store_id")
    persons = read_table(spark, root, "persons").select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name")
    stores = read_table(spark, root, "stores").select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store_name"))
    # Names are joined to the customers table, where a person or store is missing for some, before the ranks.
    named = customers.join(persons, "person_id", "left").join(stores, "store_id", "left")
    return (ranked.join(first, "sales_person_id").join(named, "customer_id", "left")
            .select("sales_person_id", (F.col("rank") - F.col("_first") + 1).alias("call_rank"), "customer_id", "first_name",
                    "last_name", "store_name", "churn_level", "last_order_date", "total_spent"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first quarter still buy in later quarters, and for how much."""
    return history.cohort_retention(_current(spark, root))


def customer_order_rhythm(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each customer's usual time between orders and how far its present silence exceeds it."""
    return history.order_rhythm(_current(spark, root), as_of)


def predict_lapsed_customers(spark: SparkSession, root: str, first_year: int = FIRST_YEAR, year: int = LAST_YEAR) -> DataFrame:
    """Chance that each customer known before ``year`` places no order in it, and whether it did.

    The model learns from the years before: what was known at each earlier
    year-end from ``first_year`` on, against the orders of the year after.
    """
    activity = _activity(spark, root)
    states = history.customer_states(activity, first_year, year - 1)
    ordered = history.yearly_spend(activity).select("customer_id", (F.col("year") - 1).alias("year"), F.lit(True).alias("_ordered"))
    known = materialize(states.join(ordered, ["customer_id", "year"], "left")
                        .withColumn("lapsed", F.col("_ordered").isNull()).drop("_ordered"), "outcomes")
    return lapse_model.lapse_probability(known.filter(F.col("year") < year - 1), known.filter(F.col("year") == year - 1)).select(
        "customer_id", "lapsed", "probability")
