"""Jobs that maintain the order feed: ingestion, purge, enrichment and synthetic batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.joins import lookup_join
from churnmart.functions.orders import ORDERS_PER_PART, current_orders, order_part
from churnmart.operators import batches
from churnmart.operators.metrics import latest_activity_date
from churnmart.operators.star import customers_with_person
from churnmart.session import materialize, scratch_path
from churnmart.sources import ingest
from churnmart.sources.schemas import SOURCE_SCHEMAS
from churnmart.sources.tables import read_table
from churnmart.sources.warehouse import Warehouse, part_of


def ingest_sales_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read the raw feed with its declared schema, quarantine bad rows, keep current good versions.

    Writes ``quarantine`` (bad rows with their reason) and ``current_orders``
    under ``target`` and returns the current orders read back.
    """
    out = (target or scratch_path(spark, "ingest")).rstrip("/")
    flagged = ingest.flag_rows(read_table(spark, root, "sales_orders"), read_table(spark, root, "customers"))
    flagged.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    ingest.current_good_orders(flagged).write.mode("errorifexists").parquet(f"{out}/current_orders")
    return spark.read.parquet(f"{out}/current_orders")


def keep_first_orders(spark: SparkSession, root: str, ids: int = 1000, target: str | None = None) -> DataFrame:
    """Rewrite the order table with its first ``ids`` order ids only, to make a small copy for trials."""
    smallest = read_table(spark, root, "sales_orders").agg(F.min("sales_order_id")).first()[0]
    return purge_orders(spark, root, (smallest or 0) + ids, target)


def purge_orders(spark: SparkSession, root: str, from_id: int, target: str | None = None) -> DataFrame:
    """Rewrite the order table without ids at or above ``from_id``; returns the kept rows."""
    orders = read_table(spark, root, "sales_orders")
    path = target or f"{scratch_path(spark, 'orders')}/sales_orders"
    batches.purge_orders(orders, from_id).write.mode("errorifexists").parquet(path)
    return (spark.read.schema(SOURCE_SCHEMAS["sales_orders"]).parquet(path)
            .select("sales_order_id", "revision_number", "customer_id", "total_due", "modified_date"))


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with territory, one card and one store-or-person address of the customer."""
    return batches.enrich_orders(current_orders(read_table(spark, root, "sales_orders")),
                                 read_table(spark, root, "customers"), read_table(spark, root, "person_cards"),
                                 read_table(spark, root, "entity_addresses"))


def sample_order_batch(spark: SparkSession, root: str, n: int = 1000, seed: int = 42, orders_per_step: int = 1,
                       target: str | None = None) -> DataFrame:
    """Append ``n`` seeded synthetic orders to the order table; returns the batch.

    Customers are drawn from those with a person and an order, reps from the
    salesperson table; dates start after the table's latest activity. With no
    ``target`` the order table is first copied to a new folder, so the
    source stays untouched.
    """
    orders = read_table(spark, root, "sales_orders")
    latest = latest_activity_date(orders).first()["latest"]
    first_id = (orders.agg(F.max("sales_order_id")).first()[0] or 0) + 1
    buyers = customers_with_person(read_table(spark, root, "customers"), read_table(spark, root, "persons")) \
        .join(orders.select("customer_id").distinct(), "customer_id", "left_semi").select("customer_id")
    batch = batches.sample_order_batch(spark, n, seed, latest.date(), first_id, buyers,
                                       read_table(spark, root, "sales_people"), orders_per_step)
    # The customer's territory, card and address, or the lowest ones on file where there are none.
    placed = batches.enrich_orders(batch, read_table(spark, root, "customers"), read_table(spark, root, "person_cards"),
                                   read_table(spark, root, "entity_addresses")).drop("customer_id")
    territory = read_table(spark, root, "territories").agg(F.min("territory_id")).first()[0]
    address = read_table(spark, root, "addresses").agg(F.min("address_id")).first()[0]
    where = F.coalesce("address_id", F.lit(address))
    batch = batch.join(placed, "sales_order_id", "left").withColumns({
        "territory_id": F.coalesce("territory_id", F.lit(territory)), "bill_to_address_id": where,
        "ship_to_address_id": where, "rowguid": F.md5(F.concat_ws("-", F.lit(seed), "sales_order_id"))})
    path = target
    if path is None:
        path = f"{scratch_path(spark, 'orders')}/sales_orders"
        orders.write.mode("errorifexists").parquet(path)
    schema = SOURCE_SCHEMAS["sales_orders"]
    batch.select(*[F.col(f.name).cast(f.dataType) if f.name in batch.columns
                   else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .write.mode("append").parquet(path)
    written = spark.read.schema(schema).parquet(path)
    return written.filter(F.col("sales_order_id") >= F.lit(first_id)).select(
        "sales_order_id", "customer_id", "sales_person_id", "order_date", "due_date", "ship_date", "status",
        "online_order_flag", "sub_total", "tax_amt", "freight", "total_due")


def store_orders(spark: SparkSession, root: str, store: str) -> None:
    """Keep the order table under ``store`` in parts by order id, so that later changes write few of them."""
    Warehouse(spark, store, SOURCE_SCHEMAS).write_many({"sales_orders": read_table(spark, root, "sales_orders")},
                                                       parts={"sales_orders": order_part()})


def replace_order_batch(spark: SparkSession, root: str, store: str, from_id: int, n: int = 1000, seed: int = 42) -> DataFrame:
    """Replace all stored orders from ``from_id`` on by ``n`` seeded synthetic ones; returns these.

    ``store`` was written by ``store_orders``. The new orders are dated after
    the latest activity of those that stay. They go to customers with a
    person, an earlier order and an address, and carry the customer's
    territory, card (if any) and address. One commit removes the old batch
    and adds the new one; parts with smaller ids alone are not written again.
    """
    wh = Warehouse(spark, store, SOURCE_SCHEMAS)
    kept = batches.purge_orders(wh.read("sales_orders"), from_id)
    latest = latest_activity_date(kept).first()["latest"]
    if latest is None:
        raise ValueError(f"no order below {from_id} to date new ones after")
    customers = read_table(spark, root, "customers")
    lookups = materialize(batches.customer_lookups(customers, read_table(spark, root, "person_cards"), read_table(spark, root, "entity_addresses"))
                          .filter(F.col("address_id").isNotNull()), "lookups")
    buyers = (lookups.join(customers_with_person(customers, read_table(spark, root, "persons")), "customer_id", "left_semi")
              .join(kept.select("customer_id").distinct(), "customer_id", "left_semi").select("customer_id"))
    batch = batches.sample_order_batch(spark, n, seed, latest.date(), from_id, buyers, read_table(spark, root, "sales_people"))
    placed = lookup_join(batch, lookups, ["customer_id"], "inner", small_rows=lookups.count()).withColumns({
        "bill_to_address_id": F.col("address_id"), "ship_to_address_id": F.col("address_id"), "comment": F.lit(None).cast("string"),
        "rowguid": F.md5(F.concat_ws("-", F.lit(seed), "sales_order_id"))})
    changed = {part for part in map(part_of, wh.folders("sales_orders")) if int(part) >= from_id // ORDERS_PER_PART}
    rest = batches.purge_orders(wh.read_parts("sales_orders", changed), from_id)
    wh.change_parts("sales_orders", rest.unionByName(wh.conform("sales_orders", placed)), order_part(), changed)
    return wh.read("sales_orders").filter(F.col("sales_order_id") >= from_id)


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Violations per source key and reference rule; raises if a key rule fails."""
    from churnmart.operators.constraints import enforce_source_keys, validate_sources as rules
    report = rules(*[read_table(spark, root, t) for t in
                     ("sales_orders", "customers", "persons", "sales_people", "stores")])
    rows = report.collect()  # one row per rule
    checked = spark.createDataFrame(rows, "rule string, violations bigint, passed boolean")
    return enforce_source_keys(checked)
