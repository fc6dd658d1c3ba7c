"""Scanning source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.sources.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of source table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a source table with its declared schema.

    The declared schema is passed to the reader, so no footer inference runs
    over thousands of files and a type drift in the feed fails the scan
    instead of silently widening a column.
    """
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


class SourceTables:
    """Lazy accessors for the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


ORDER_COLUMNS = ("sales_order_id", "customer_id", "sales_person_id", "order_date",
                 "due_date", "ship_date", "modified_date", "total_due")


def read_source(orders: DataFrame) -> DataFrame:
    """Project the eight typed order columns the churn jobs use.

    One row per input row: no status or date filter and no de-duplication.
    """
    return orders.select(*[F.col(c) for c in ORDER_COLUMNS])
