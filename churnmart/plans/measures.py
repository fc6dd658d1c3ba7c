"""Jobs over a source folder: order projections, customer measures, bands and scores.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet dataset
per source table, plus keyword parameters with the defaults of
``churnmart.plans.defaults``, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions import orders as order_fns
from churnmart.functions.bands import quartile_limits
from churnmart.functions.ranking import exact_rank, ntile_of_rank
from churnmart.operators import metrics, scoring
from churnmart.plans.defaults import AS_OF
from churnmart.session import materialize
from churnmart.sources.tables import read_source as project_source, read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    return order_fns.current_orders(read_table(spark, root, "sales_orders"))


def read_source(spark: SparkSession, root: str) -> DataFrame:
    """The eight typed order columns, one row per source row."""
    return project_source(read_table(spark, root, "sales_orders"))


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders projected to the churn load's columns, missing rep as -1."""
    return order_fns.normalize_orders(read_table(spark, root, "sales_orders"))


def customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_frequency(_current(spark, root))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_spend(_current(spark, root))


def customer_recency(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return metrics.customer_recency(_current(spark, root), as_of)


def customer_metrics(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return metrics.customer_metrics(_current(spark, root), as_of)


def rep_frequency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rep_frequency(_current(spark, root))


def rep_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rep_purchase_counts(_current(spark, root))


def latest_activity_date(spark: SparkSession, root: str) -> DataFrame:
    return metrics.latest_activity_date(read_table(spark, root, "sales_orders"))


def exact_ntile(spark: SparkSession, root: str, tiles: int = 4) -> DataFrame:
    """Customers in ``tiles`` equal-count tiles by lifetime spend (ties by customer id)."""
    spend = materialize(metrics.customer_spend(_current(spark, root)))
    n = spend.count()
    ranked = exact_rank(spend, ["total_spent", "customer_id"])
    return ranked.select("customer_id", "total_spent",
                         ntile_of_rank(F.col("rank"), n, tiles).alias("tile"))


def upper_quartile_limits(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, value at rank ceil(n/4)+1, and maximum of customers' order counts."""
    freq = materialize(metrics.customer_frequency(_current(spark, root)))
    lim = quartile_limits(freq, "total_frequency")
    return spark.createDataFrame([(lim.min_value, lim.lo, lim.hi)], "min_value bigint, lo bigint, hi bigint")


def _scoring(spark: SparkSession, root: str, as_of: dt.date) -> scoring.ChurnScoring:
    return scoring.ChurnScoring(read_table(spark, root, "sales_orders"), as_of)


def frequency_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _scoring(spark, root, as_of).bands.frame(spark, "frequency")


def rep_frequency_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _scoring(spark, root, as_of).bands.frame(spark, "rep_frequency")


def recency_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _scoring(spark, root, as_of).bands.frame(spark, "recency")


def spend_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _scoring(spark, root, as_of).bands.frame(spark, "spend")


def customer_scores(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every customer's frequency, recency and spend with their scores."""
    return _scoring(spark, root, as_of).customer_scores().select(
        "customer_id", "total_frequency", "total_frequency_score", "recency", "recency_score",
        "total_spent", "total_spent_score")


def churn_ratio(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per current order, the four scores summed over 40 (decimal(4,3))."""
    return _scoring(spark, root, as_of).order_scores().select(
        "sales_order_id", "customer_id", "sales_person_id", "churn_ratio")


def churn_ratio_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of the scores in the four band tables of the orders, with its ratio."""
    bands = _scoring(spark, root, AS_OF).bands
    return scoring.churn_ratio_grid(spark, [bands.frame(spark, b) for b in ("frequency", "recency", "spend", "rep_frequency")])


def churn_score_bands(spark: SparkSession, root: str, quantiles: int = 10, levels: int = 5) -> DataFrame:
    """Score limits and risk levels from the quantiles of the orders' ratio grid."""
    return scoring.churn_score_bands(churn_ratio_grid(spark, root), quantiles, levels)


def churn_level(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per current order, its churn score and risk level."""
    return _scoring(spark, root, as_of).order_scores().select("sales_order_id", "churn_score", "churn_level")


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids 1..n for current orders by (order date, order id), partitioning-independent."""
    keyed = materialize(_current(spark, root).select(
        F.to_date("order_date").alias("_day"), "sales_order_id"))
    return exact_rank(keyed, ["_day", "sales_order_id"], rank_col="id").select("id", "sales_order_id")


def churn_score_distribution(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders, customers and money per churn score over all current orders."""
    scored = _scoring(spark, root, as_of).order_scores()
    return (scored.groupBy("churn_score", "churn_level")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("total_due").cast("decimal(38,4)").alias("total_due"),
                 F.count(F.when(F.coalesce(F.col("churn_ratio") <= F.lit(Decimal("0.5")), F.lit(True)), 1)).alias("flagged"))
            .orderBy("churn_score"))
