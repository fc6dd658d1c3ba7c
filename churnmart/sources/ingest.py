"""Validated ingestion of the raw order feed with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions.joins import lookup_join

REASONS = (
    ("unknown_customer", "_unknown_customer"),
    ("total_mismatch", "_total_mismatch"),
    ("due_before_order", "_due_before_order"),
)


def flag_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows with a ``reason`` column: null for good rows, else the failed rules joined by ';'.

    A row is bad if its customer names no customers row, its total differs
    from sub_total + tax_amt + freight, or it is due before it was ordered.
    The customer check is a left join on the distinct customer ids, counted
    first: under the broadcast limit they are broadcast and the feed is never
    shuffled; above it the join shuffles and Spark's adaptive skew handling
    splits a hot customer's rows (even a large group of identical copies) on
    the order side.
    """
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    checked = (lookup_join(orders, known, ["customer_id"], "left", small_rows=known.count())
               .withColumn("_unknown_customer", F.col("_known").isNull())
               .withColumn("_total_mismatch", F.coalesce(
                   F.col("total_due") != (F.col("sub_total") + F.col("tax_amt") + F.col("freight")), F.lit(True)))
               .withColumn("_due_before_order", F.coalesce(F.col("due_date") < F.col("order_date"), F.lit(False))))
    reason = F.concat_ws(";", *[F.when(F.col(flag), F.lit(name)) for name, flag in REASONS])
    return (checked.withColumn("reason", F.when(reason == "", F.lit(None)).otherwise(reason))
            .drop("_known", *[flag for _, flag in REASONS])
            .select(*orders.columns, "reason"))


def current_good_orders(flagged: DataFrame) -> DataFrame:
    """One row per order id with a good row: its highest revision, and the number of distinct good rows.

    Rows equal in (order, revision) are verbatim copies, so distinct revisions
    count distinct rows; both come out of one grouped aggregation.
    """
    good = flagged.filter(F.col("reason").isNull())
    latest = F.max_by(F.struct("revision_number", "customer_id", "sales_person_id", "order_date", "total_due"),
                      "revision_number").alias("_r")
    return (good.groupBy("sales_order_id")
            .agg(latest, F.count_distinct("revision_number").alias("versions"))
            .select("sales_order_id", "_r.revision_number", "_r.customer_id", "_r.sales_person_id",
                    "_r.order_date", "_r.total_due", F.col("versions").cast("bigint")))
