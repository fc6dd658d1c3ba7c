"""Store analytics jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.functions.orders import current_orders
from churnmart.operators import stores as ops
from churnmart.session import scratch_path
from churnmart.sources.schemas import STORE_SCHEMAS
from churnmart.sources.tables import read_table
from churnmart.sources.warehouse import Warehouse


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(read_table(spark, root, "sales_orders"))


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def store_purchase_geography(spark: SparkSession, root: str) -> DataFrame:
    return ops.store_purchase_geography(_current(spark, root), *_tables(
        spark, root, "stores", "entity_addresses", "addresses", "state_provinces", "address_types"))


def store_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.store_share(_current(spark, root), read_table(spark, root, "stores"))


def store_share_bands(spark: SparkSession, root: str) -> DataFrame:
    return ops.store_share_bands(store_share(spark, root))


def store_churn_levels(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Risk level per store share score, written as a replacement of the level table."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "stores"), STORE_SCHEMAS)
    wh.write("dim_store_churn_score", ops.store_churn_levels(store_share_bands(spark, root)))
    return wh.read("dim_store_churn_score")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return ops.dim_store(*_tables(spark, root, "stores", "entity_addresses", "addresses", "state_provinces"))


def apply_store_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the change feed and write the new store snapshot; returns its main columns."""
    stores, changes = _tables(spark, root, "stores", "store_changes")
    path = target or f"{scratch_path(spark, 'stores')}/stores"
    ops.apply_store_changes(stores, changes).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("business_entity_id", "name", "sales_person_id", "modified_date")


def upsert_dim_store(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the store dimension after the change feed and write it as a new version."""
    stores, changes, ea, addr, prov = _tables(spark, root, "stores", "store_changes", "entity_addresses",
                                              "addresses", "state_provinces")
    wh = Warehouse(spark, warehouse or scratch_path(spark, "stores"), STORE_SCHEMAS)
    wh.write("dim_store", ops.dim_store(stores, ea, addr, prov))
    source = ops.dim_store(ops.apply_store_changes(stores, changes), ea, addr, prov)
    wh.write("dim_store", ops.upsert_dim_store(wh.read("dim_store"), source))
    return wh.read("dim_store")
