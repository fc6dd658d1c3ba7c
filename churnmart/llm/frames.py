"""Small DataFrame helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

#: The white space that separates words and is stripped from lines: blank, tab, \n, \v, \f, \r.
BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unit_hash(*cols: Column | str) -> Column:
    """A uniform number in [0, 1) that depends on the values of ``cols`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, frequency: str, total: int,
                  most_hot: int = 10_000, spread: int = 997) -> DataFrame:
    """Left-join ``table`` (one row a ``key``) to ``rows`` without a hot task.

    ``frequency`` says how many of the ``total`` rows hold each key. Keys in
    more than ``total / most_hot`` rows are fewer than ``most_hot``, so they
    are broadcast; rows that they answer are dealt over ``spread`` values in
    the shuffled join that answers all other keys.
    """
    bound = max(1.0, total / most_hot)
    values = [c for c in table.columns if c not in (key, frequency)]
    hot = table.where(F.col(frequency) > bound).select(
        F.col(key).alias("_hot_key"), *[F.col(c).alias(f"_hot_{c}") for c in values])
    cold = table.where(F.col(frequency) <= bound).select(
        F.col(key).alias("_cold_key"), F.lit(0).alias("_cold_salt"), *[F.col(c).alias(f"_cold_{c}") for c in values])
    first = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    first = first.withColumn("_salt", F.when(F.col("_hot_key").isNull() & F.col(key).isNotNull(), F.lit(0))
                             .otherwise(1 + F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(spread))
                                        .cast("int")))
    both = first.join(cold, (F.col(key) == F.col("_cold_key")) & (F.col("_salt") == F.col("_cold_salt")), "left")
    return both.select(*rows.columns, *[F.coalesce(f"_hot_{c}", f"_cold_{c}").alias(c) for c in values])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def add_columns(docs: DataFrame, text: str, columns: str, compute) -> DataFrame:
    """``docs`` with new columns that ``compute`` makes from each Arrow array of texts, batch by batch.

    All other columns pass through as they are. ``columns`` is a DDL list of
    the new ones; ``compute(texts)`` returns one Arrow array for each.
    """
    added = StructType.fromDDL(columns)
    names, at = [*docs.columns, *added.fieldNames()], docs.columns.index(text)

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(at))], names)

    return docs.mapInArrow(widened, StructType(docs.schema.fields + added.fields))
