"""Customer measures that are kept up to date from batches of new order rows alone.

The store holds the order versions seen so far, the measures of each customer
and of each customer and rep, and how many of them have each value. A batch
changes only what its orders concern, so its cost follows its own size and
not that of the order table. Score bands come from the value counts at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from churnmart.functions.bands import limits_of_counts
from churnmart.functions.orders import order_part
from churnmart.operators import deltas
from churnmart.operators.scoring import ScoreBands, bands_of_limits
from churnmart.session import materialize
from churnmart.sources.schemas import MEASURE_SCHEMAS
from churnmart.sources.warehouse import Warehouse

#: Parts of the customers' measures.
CUSTOMER_PARTS = 64
#: Dates are counted as days from this one.
EPOCH = dt.date(1970, 1, 1)


def _customer_part() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_PARTS)).cast("string")


def _parts(rows: DataFrame, part: Column) -> list[str]:
    """The parts that ``rows`` belong to: few, however many rows there are."""
    return [row[0] for row in rows.select(part).distinct().collect()]


def _day(date: str) -> Column:
    return F.datediff(F.to_date(date), F.lit(EPOCH))


def _latest_dates(versions: DataFrame, customers: DataFrame) -> DataFrame:
    """The latest order date of ``customers`` over the newest version of every order they ever had."""
    orders = versions.join(customers, "customer_id", "left_semi").select("sales_order_id").distinct()
    newest = versions.join(orders, "sales_order_id", "left_semi").groupBy("sales_order_id").agg(
        F.max_by(F.struct("customer_id", "order_date"), "revision_number").alias("v"))
    return newest.select("v.*").join(customers, "customer_id", "left_semi").groupBy("customer_id").agg(F.max("order_date").alias("latest"))


def update_customer_measures(spark: SparkSession, orders: DataFrame, store: str) -> DataFrame:
    """Apply a batch of order rows to the measures stored under ``store`` and list the customers it changed.

    The newest version of an order replaces the stored one in all measures,
    even if its customer, rep, date or amount is another. Older versions and
    repeated rows change nothing, so a batch can be applied again. An empty
    store starts with its first batch. Returns customer_id with each measure
    before and after, null where the customer has no orders.
    """
    wh = Warehouse(spark, store, MEASURE_SCHEMAS)
    base = wh.common_version(MEASURE_SCHEMAS)

    def stored(table: str, parts: list[str] | None = None) -> DataFrame:
        if not base:
            return spark.createDataFrame([], MEASURE_SCHEMAS[table])
        return wh.read(table, base) if parts is None else wh.read_parts(table, parts, base)

    batch = materialize(deltas.order_versions(orders), "batch")
    changes = materialize(deltas.version_changes(batch, stored("order_versions", _parts(batch, order_part()))), "changes")
    signed = deltas.signed_versions(changes)
    parts = _parts(signed, _customer_part())
    versions = changes.select("new.*")

    measures = stored("customer_measures", parts)
    customers = materialize(deltas.changed_customers(measures, deltas.customer_changes(signed)), "customers")
    lost = customers.filter("lost_latest").select("customer_id")
    if not lost.isEmpty():
        # Few customers lose their latest order: only then are their stored orders looked up.
        latest = _latest_dates(stored("order_versions").unionByName(versions), lost)
        found = customers.join(latest, "customer_id", "left")
        date = F.when(F.col("lost_latest"), F.col("latest")).otherwise(F.col("after.last_order_date"))
        customers = materialize(found.select("customer_id", "before", F.when(F.col("after").isNotNull(), F.struct(
            "after.total_frequency", "after.total_spent", date.alias("last_order_date"))).alias("after")), "customers")

    def kept(rows: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
        names = {key: f"_{key}" for key in keys}
        same = [rows[key].eqNullSafe(F.col(name)) for key, name in names.items()]
        return rows.join(changed.select(*[F.col(key).alias(name) for key, name in names.items()]), same, "left_anti")

    pair = ["customer_id", "sales_person_id"]
    pairs, moved = stored("pair_measures", parts), deltas.pair_changes(signed)
    old = pairs.select(*[F.col(key).alias(f"_{key}") for key in pair], F.col("sales_person_frequency").alias("before"))
    moved = materialize(moved.join(old, [moved[key].eqNullSafe(F.col(f"_{key}")) for key in pair], "left").select(
        *pair, "before", (F.coalesce("before", F.lit(0)) + F.col("orders")).alias("after")), "pairs")
    new_pairs = moved.filter("after > 0").select(*pair, F.col("after").alias("sales_person_frequency"))
    new_customers = customers.filter("after is not null").select("customer_id", "after.*")

    values = stored("measure_values")
    for more in (deltas.value_changes("frequency", customers, F.col("before.total_frequency"), F.col("after.total_frequency")),
                 deltas.value_changes("spend", customers, F.col("before.total_spent"), F.col("after.total_spent")),
                 deltas.value_changes("last_day", customers, _day("before.last_order_date"), _day("after.last_order_date")),
                 deltas.value_changes("order_day", changes, _day("old.order_date"), _day("new.order_date")),
                 deltas.value_changes("rep_frequency", moved, F.col("before"), F.when(F.col("after") > 0, F.col("after")))):
        values = values.unionByName(more)
    counted = values.groupBy("measure", "value").agg(F.sum("n").alias("n")).filter("n != 0")

    if not changes.isEmpty():
        wh.change_together({
            "order_versions": (versions, order_part(), ()),
            "customer_measures": (kept(measures, customers, ["customer_id"]).unionByName(new_customers), _customer_part(), parts),
            "pair_measures": (kept(pairs, moved, pair).unionByName(new_pairs), _customer_part(), parts),
            "measure_values": (counted, F.col("measure"), ("frequency", "spend", "last_day", "order_day", "rep_frequency"))})
    names = ("total_frequency", "total_spent", "last_order_date")
    return customers.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        "customer_id", *[F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in names for side in ("before", "after")])


def stored_measures(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One of the tables ``customer_measures``, ``pair_measures`` and ``measure_values`` as the last whole batch left it."""
    wh = Warehouse(spark, store, MEASURE_SCHEMAS)
    return wh.read(table, wh.common_version(MEASURE_SCHEMAS))


def stored_bands(spark: SparkSession, store: str, as_of: dt.date) -> ScoreBands:
    """The four score bands as of a date, from the stored value counts and without a look at customers or orders."""
    today = (as_of - EPOCH).days
    values = stored_measures(spark, store, "measure_values")
    aged = F.when(F.col("measure").isin("last_day", "order_day"), today - F.col("value")).otherwise(F.col("value"))
    names = F.when(F.col("measure") == "last_day", "recency").when(F.col("measure") == "order_day", "first_age").otherwise(F.col("measure"))
    counts = values.select(names.alias("measure"), aged.cast("decimal(38,4)").alias("value"), "n")
    return bands_of_limits(limits_of_counts(counts, {
        "frequency": LongType(), "rep_frequency": LongType(), "recency": IntegerType(), "first_age": IntegerType(),
        "spend": DecimalType(29, 4)}))
