"""Order-table maintenance: purge, enrichment and seeded synthetic batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.joins import lookup_join
from churnmart.functions.ranking import exact_rank
from churnmart.session import materialize
from churnmart.sources.schemas import MONEY


def purge_orders(orders: DataFrame, from_id: int) -> DataFrame:
    """Every order row with ``sales_order_id < from_id``; all versions of later ids are gone."""
    return orders.filter(F.col("sales_order_id") < F.lit(from_id))


def customer_lookups(customers: DataFrame, person_cards: DataFrame, entity_addresses: DataFrame) -> DataFrame:
    """Per customer: territory, one card of its person and one address of its store or person.

    The smallest card and address id are taken, so a rerun picks the same
    ones. Everything is joined at customer grain before touching orders.
    """
    cards = person_cards.groupBy("business_entity_id").agg(F.min("credit_card_id").alias("credit_card_id"))
    addresses = entity_addresses.groupBy("business_entity_id").agg(F.min("address_id").alias("address_id"))
    return (customers.select("customer_id", "person_id", "store_id", "territory_id",
                             F.coalesce("store_id", "person_id").alias("_entity"))
            .join(cards.withColumnRenamed("business_entity_id", "person_id"), "person_id", "left")
            .join(addresses.withColumnRenamed("business_entity_id", "_entity"), "_entity", "left")
            .select("customer_id", "territory_id", "credit_card_id", "address_id"))


def enrich_orders(current: DataFrame, customers: DataFrame, person_cards: DataFrame,
                  entity_addresses: DataFrame) -> DataFrame:
    """Each current order with its customer's territory, card and address (nulls when unknown)."""
    lookups = materialize(customer_lookups(customers, person_cards, entity_addresses))
    joined = lookup_join(current.select("sales_order_id", "customer_id"), lookups, ["customer_id"], "left",
                         small_rows=lookups.count())
    return joined.select("sales_order_id", "customer_id", "territory_id", "credit_card_id", "address_id")


def _draw(seed: int, tag: str, index: Column, modulus: int) -> Column:
    """A seeded uniform integer in [0, modulus) for row ``index`` and draw ``tag``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), index), F.lit(modulus))


def _pick(pool: DataFrame, key: str, seed: int, tag: str, batch: DataFrame) -> DataFrame:
    """Attach a uniformly drawn ``key`` from ``pool`` to each batch row (by dense pool index)."""
    indexed = materialize(exact_rank(pool.select(key).distinct(), [key], rank_col="_idx", start=0))
    size = indexed.count()
    if size == 0:
        return batch.withColumn(key, F.lit(None).cast("bigint"))
    drawn = batch.withColumn("_idx", _draw(seed, tag, F.col("i"), size))
    return lookup_join(drawn, indexed, ["_idx"], "left", small_rows=size).drop("_idx")


def sample_order_batch(spark, n: int, seed: int, start_after: dt.date, first_id: int,
                       customers: DataFrame, reps: DataFrame, orders_per_step: int = 1,
                       rows_per_block: int = 1_000_000) -> DataFrame:
    """``n`` synthetic orders with ids ``first_id``.. for known customers and reps.

    Each step of ``orders_per_step`` orders is 1-10 days after the previous
    one, the first after ``start_after``. Day offsets are a prefix sum of the
    per-step gaps, computed per block of steps plus block offsets, so no
    single task sees the whole batch. Amounts: sub_total 0-163,930, tax 5-15%
    and freight 1-5% of it, total their sum, all at four decimals. The same
    seed gives the same rows.
    """
    rows = spark.range(0, n).withColumnRenamed("id", "i")
    steps = max(1, -(-n // max(1, orders_per_step)))
    gaps = (spark.range(0, steps).withColumnRenamed("id", "step")
            .withColumn("gap", (_draw(seed, "gap", F.col("step"), 10) + 1))
            .withColumn("_block", F.floor(F.col("step") / F.lit(rows_per_block))))
    block_sums = gaps.groupBy("_block").agg(F.sum("gap").alias("_sum"))
    w_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block: at most steps / rows_per_block rows in this window.
    offsets = block_sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(w_blocks), F.lit(0)))
    w_steps = Window.partitionBy("_block").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    days = (gaps.join(F.broadcast(offsets.select("_block", "_offset")), "_block")
            .withColumn("days", F.sum("gap").over(w_steps) + F.col("_offset"))
            .select("step", "days"))
    dated = (rows.withColumn("step", F.floor(F.col("i") / F.lit(max(1, orders_per_step))))
             .join(days, "step", "left"))
    order_date = F.date_add(F.lit(start_after), F.col("days").cast("int"))
    ship_days = (_draw(seed, "ship", F.col("i"), 4) + 1).cast("int")
    cents = _draw(seed, "sub_total", F.col("i"), 163_930 * 10_000 + 1)
    sub_total = (cents.cast("decimal(20,0)") / F.lit(10_000)).cast(MONEY)
    tax_pct = (_draw(seed, "tax", F.col("i"), 11) + 5).cast("decimal(4,0)")
    freight_pct = (_draw(seed, "freight", F.col("i"), 5) + 1).cast("decimal(4,0)")
    batch = dated.select(
        "i",
        (F.col("i") + F.lit(first_id)).alias("sales_order_id"),
        order_date.cast("timestamp_ntz").alias("order_date"),
        F.date_add(order_date, (_draw(seed, "due", F.col("i"), 5) + 3).cast("int")).cast("timestamp_ntz").alias("due_date"),
        F.date_add(order_date, ship_days).cast("timestamp_ntz").alias("ship_date"),
        (_draw(seed, "status", F.col("i"), 2) + 5).cast("int").alias("status"),
        F.lit(False).alias("online_order_flag"),
        sub_total.alias("sub_total"),
        (sub_total * tax_pct / F.lit(100)).cast(MONEY).alias("tax_amt"),
        (sub_total * freight_pct / F.lit(100)).cast(MONEY).alias("freight"))
    batch = batch.withColumn("total_due", (F.col("sub_total") + F.col("tax_amt") + F.col("freight")).cast(MONEY))
    batch = _pick(customers, "customer_id", seed, "customer", batch)
    batch = _pick(reps.withColumnRenamed("business_entity_id", "sales_person_id"), "sales_person_id", seed, "rep", batch)
    return batch.select("sales_order_id", "customer_id", "sales_person_id", "order_date", "due_date", "ship_date",
                        "status", "online_order_flag", "sub_total", "tax_amt", "freight", "total_due",
                        (_draw(seed, "revision", F.col("i"), 10) + 1).cast("int").alias("revision_number"),
                        (_draw(seed, "ship_method", F.col("i"), 5) + 1).cast("int").alias("ship_method_id"),
                        F.col("ship_date").alias("modified_date"))
