"""Customer and customer-salesperson measures over current orders.

Every measure is one grouped aggregation; Spark combines partial aggregates
on the map side, so a customer holding a large share of the orders still
sends one partial row per map task through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.orders import rep_or_unknown


def _recency(last_order: F.Column, as_of: dt.date) -> F.Column:
    """Days from the date of ``last_order`` to ``as_of``; negative for later orders."""
    return F.datediff(F.lit(as_of), F.to_date(last_order)).cast("int")


def customer_frequency(current: DataFrame) -> DataFrame:
    """Lifetime order count per customer."""
    return current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_frequency"))


def customer_spend(current: DataFrame) -> DataFrame:
    """Exact lifetime sum of ``total_due`` per customer (decimal(29,4))."""
    return current.groupBy("customer_id").agg(F.sum("total_due").alias("total_spent"))


def customer_recency(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest order timestamp and days since its date, per customer."""
    return (current.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
            .withColumn("recency", _recency(F.col("last_order_date"), as_of)))


def customer_measures(current: DataFrame, as_of: dt.date) -> DataFrame:
    """All customer measures in one pass, plus the first order date.

    Columns: customer_id, last_order_date, first_order_date, total_spent,
    total_frequency, recency.
    """
    return (current.groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"),
                 F.min("order_date").alias("first_order_date"),
                 F.sum("total_due").alias("total_spent"),
                 F.count(F.lit(1)).alias("total_frequency"))
            .withColumn("recency", _recency(F.col("last_order_date"), as_of)))


def pair_measures(current: DataFrame) -> DataFrame:
    """Per (customer, rep; missing rep = -1): orders, spend, first and last order date.

    The finest grain the churn measures need; customer measures roll it up.
    """
    return (current.groupBy("customer_id", rep_or_unknown().alias("sales_person_id"))
            .agg(F.count(F.lit(1)).alias("sales_person_frequency"),
                 F.sum("total_due").alias("_spent"),
                 F.max("order_date").alias("_last"),
                 F.min("order_date").alias("_first")))


def customer_measures_from_pairs(pairs: DataFrame, as_of: dt.date) -> DataFrame:
    """``customer_measures`` computed by rolling up ``pair_measures`` (far fewer rows than orders)."""
    return (pairs.groupBy("customer_id")
            .agg(F.max("_last").alias("last_order_date"), F.min("_first").alias("first_order_date"),
                 # Same type as a direct sum of order totals: decimal(29,4).
                 F.sum("_spent").cast("decimal(29,4)").alias("total_spent"),
                 F.sum("sales_person_frequency").cast("bigint").alias("total_frequency"))
            .withColumn("recency", _recency(F.col("last_order_date"), as_of)))


def customer_metrics(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest order date, spend, order count and recency per customer."""
    return customer_measures(current, as_of).select(
        "customer_id", "last_order_date", "total_spent", "total_frequency", "recency")


def rep_frequency(current: DataFrame) -> DataFrame:
    """Orders per (customer, salesperson); a missing rep counts as rep -1."""
    return (current.groupBy("customer_id", rep_or_unknown().alias("sales_person_id"))
            .agg(F.count(F.lit(1)).alias("sales_person_frequency")))


def rep_purchase_counts(current: DataFrame) -> DataFrame:
    """Orders per (customer, salesperson) with a missing rep kept as its own null group."""
    return (current.groupBy("customer_id", "sales_person_id")
            .agg(F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.col("customer_id").asc(), F.col("sales_person_id").asc_nulls_first()))


def latest_activity_date(orders: DataFrame) -> DataFrame:
    """The latest order, due, ship or modified date over every row (nulls ignored).

    Four maxima in one scan; ``greatest`` skips nulls.
    """
    return orders.agg(F.greatest(F.max("order_date"), F.max("due_date"),
                                 F.max("ship_date"), F.max("modified_date")).alias("latest"))
