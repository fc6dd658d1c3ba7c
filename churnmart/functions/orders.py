"""Current versions of orders and the normalised order projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A missing salesperson is counted as this rep in the churn measures.
UNKNOWN_REP = -1
# Order ids of one part of a stored order table.
ORDERS_PER_PART = 5_000_000


def current_orders(orders: DataFrame) -> DataFrame:
    """Keep one row per ``sales_order_id``: the one with the highest revision.

    Rows equal in (sales_order_id, revision_number) are verbatim copies, so
    any one of them may be kept. ``row_number() == 1`` over the order id lets
    Spark insert a partial group limit before the shuffle: each map task
    forwards at most one row per order, so repeated copies and superseded
    versions never cross the network, however many there are of one order.
    """
    w = Window.partitionBy("sales_order_id").orderBy(F.col("revision_number").desc())
    return (orders.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def rep_or_unknown(col: str = "sales_person_id"):
    """The salesperson id with a missing rep written as ``UNKNOWN_REP``."""
    return F.coalesce(F.col(col), F.lit(UNKNOWN_REP).cast("bigint"))


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Current orders projected to the eight columns of the churn load.

    No status or date filter; a missing rep becomes ``UNKNOWN_REP``.
    """
    return current_orders(orders).select(
        "sales_order_id", "order_date", "customer_id",
        rep_or_unknown().alias("sales_person_id"),
        "sub_total", "tax_amt", "freight", "total_due")


def order_part() -> Column:
    """The part of a stored order table that a row belongs to."""
    return F.floor(F.col("sales_order_id") / ORDERS_PER_PART).cast("string")
