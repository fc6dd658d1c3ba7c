"""Changes of customer measures that follow from a batch of new order rows.

Counts and sums change by what a new order version adds and the version it
replaces takes away. Only a latest order date can't be taken back like that:
where the replaced version held it, it is looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.orders import current_orders, rep_or_unknown

VERSION_COLUMNS = ("sales_order_id", "revision_number", "customer_id", "sales_person_id", "order_date", "total_due")


def order_versions(orders: DataFrame) -> DataFrame:
    """The newest version of each order of a batch, with the columns that the measures need."""
    rows = current_orders(orders).withColumn("sales_person_id", rep_or_unknown())
    return rows.select(*VERSION_COLUMNS)


def version_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Orders of ``batch`` that are new or newer than in ``stored``, as structs ``new`` and ``old`` (null if new).

    ``stored`` may hold several versions of an order; the highest revision
    counts. It is reduced to the orders of the batch before anything else.
    """
    ids = batch.select("sales_order_id")
    latest = stored.join(ids, "sales_order_id", "left_semi").groupBy("sales_order_id").agg(
        F.max_by(F.struct(*VERSION_COLUMNS), "revision_number").alias("old"))
    joined = batch.select("sales_order_id", F.struct(*VERSION_COLUMNS).alias("new")).join(latest, "sales_order_id", "left")
    return joined.filter(F.col("old").isNull() | (F.col("new.revision_number") > F.col("old.revision_number")))


def signed_versions(changes: DataFrame) -> DataFrame:
    """One row for each version that comes (``sign`` 1) or goes (-1)."""
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    return changes.select(F.inline(sides)).filter(F.col("v").isNotNull()).select("sign", "v.*")


def customer_changes(signed: DataFrame) -> DataFrame:
    """Per customer: what comes to its order count and spend, and the latest dates that come and go."""
    return signed.groupBy("customer_id").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("total_due")).alias("spent"),
        F.max(F.when(F.col("sign") > 0, F.col("order_date"))).alias("came"),
        F.max(F.when(F.col("sign") < 0, F.col("order_date"))).alias("went"))


def pair_changes(signed: DataFrame) -> DataFrame:
    """What comes to the order count of each customer and rep."""
    return signed.groupBy("customer_id", "sales_person_id").agg(F.sum("sign").alias("orders")).filter("orders != 0")


def changed_customers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Customers of ``changes`` with their measures as structs ``before`` and ``after``, null without orders.

    ``lost_latest`` marks those whose latest order date is gone; ``after`` then
    holds the latest one that came, which an older order may surpass.
    """
    measures = F.struct("total_frequency", "total_spent", "last_order_date")
    known = stored.select(F.col("customer_id").alias("_stored_id"), measures.alias("before"))
    both = changes.join(known, F.col("customer_id").eqNullSafe(F.col("_stored_id")), "left")
    frequency = F.coalesce("before.total_frequency", F.lit(0)) + F.col("orders")
    spent = (F.coalesce("before.total_spent", F.lit(0)) + F.coalesce("spent", F.lit(0))).cast("decimal(29,4)")
    last = F.col("before.last_order_date")
    lost = F.coalesce((F.col("went") >= last) & (F.col("came").isNull() | (F.col("came") < last)), F.lit(False))
    after = F.struct(frequency.cast("bigint").alias("total_frequency"), spent.alias("total_spent"),
                     F.when(lost, F.col("came")).otherwise(F.greatest(last, "came")).alias("last_order_date"))
    return both.select("customer_id", "before", F.when(frequency > 0, after).alias("after"), (lost & (frequency > 0)).alias("lost_latest"))


def value_changes(measure: str, rows: DataFrame, before: Column, after: Column) -> DataFrame:
    """How many rows come to each value of a measure, as measure, value and n."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), before.cast("decimal(38,4)").alias("value")),
                    F.struct(F.lit(1).alias("sign"), after.cast("decimal(38,4)").alias("value")))
    return rows.select(F.inline(sides)).filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.sum("sign").cast("bigint").alias("n")).select(F.lit(measure).alias("measure"), "value", "n")
