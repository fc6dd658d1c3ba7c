"""Exact global ranks, tiles and order statistics without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves the whole input into
one task. Here Spark's range partitioning sorts the rows over many tasks, each
row is written with its place in its partition, and the row counts of the
partitions before it (one small row a partition) turn that into a global rank.
The plan has the same size whatever the number of rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.session import materialize

# Distinct values that one running sum goes over at once.
DEFAULT_ROWS_PER_RANGE = 2_000_000
# monotonically_increasing_id numbers the rows of each partition from a multiple of 2 ** PLACE_BITS.
PLACE_BITS = 33


def _placed(df: DataFrame, keys: Sequence[str], ranges: int | None) -> DataFrame:
    """``df`` written in order of ``keys``, with each row's partition ``_part`` and place in it ``_place``."""
    dealt = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    numbered = materialize(dealt.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()), "ranked")
    return (numbered.withColumn("_part", F.shiftright("_id", PLACE_BITS))
            .withColumn("_place", F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)).drop("_id"))


def _before(placed: DataFrame, size: Column) -> DataFrame:
    """For each partition the total of ``size`` in those before it; its rows number as many as the partitions."""
    totals = placed.groupBy("_part").agg(size.alias("_size"))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", "_size", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_before"))


def exact_rank(df: DataFrame, keys: Sequence[str], rank_col: str = "rank", start: int = 1,
               ranges: int | None = None) -> DataFrame:
    """Dense row numbers ``start..start+n-1`` in ascending order of ``keys``.

    ``keys`` must identify rows (include a unique tie-breaker) and be non-null;
    then the numbering is the same whatever the partitioning. ``ranges`` sets
    the number of partitions; by default the session's settings do.
    """
    placed = _placed(df, keys, ranges)
    offsets = _before(placed, F.count(F.lit(1)))
    return placed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_before") + F.col("_place") + F.lit(start)).cast("bigint").alias(rank_col))


def ntile_of_rank(rank: Column, n: int, k: int) -> Column:
    """Tile 1..k of a 1-based rank among ``n`` rows, as SQL NTILE(k).

    With a = n div k and m = n mod k the first m tiles hold a+1 rows.
    """
    if n <= 0:
        return F.lit(None).cast("int")
    a, m = divmod(n, k)
    big = m * (a + 1)
    r = rank.cast("bigint")
    first = F.floor((r - 1) / F.lit(a + 1)) + 1
    if a == 0:
        return first.cast("int")
    rest = F.lit(m) + F.floor((r - 1 - F.lit(big)) / F.lit(a)) + 1
    return F.when(r <= F.lit(big), first).otherwise(rest).cast("int")


def value_at_rank(df: DataFrame, col: str, rank: int, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, *,
                  distinct: int | None = None, total: int | None = None, counted: bool = False):
    """The value at 1-based ascending ``rank`` of column ``col`` (ties do not matter).

    Values are first reduced to (value, count) with a partial aggregation, so
    a value repeated on a third of the rows is one row (pass ``counted=True``
    when ``df`` already is that table, with counts in ``_n``). When the
    distinct values fit one range, one ordered running sum over them finds
    the rank. Otherwise they are dealt over partitions by range, and only the
    partition that holds the rank is summed up. Returns None if the rank is
    outside 1..n.
    """
    counts = df if counted else df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(col).isNotNull())
    if distinct is None or total is None:
        stats = counts.agg(F.count(F.lit(1)), F.sum("_n")).first()
        distinct, total = int(stats[0]), int(stats[1] or 0)
    if distinct == 0 or rank < 1 or rank > total:
        return None
    inside, before = counts, 0
    if distinct > rows_per_range:
        placed = _placed(counts, [col], -(-distinct // rows_per_range))
        part = _before(placed, F.sum("_n")).filter(F.col("_before") < rank).orderBy(F.desc("_part")).first()
        inside, before = placed.filter(F.col("_part") == part["_part"]), int(part["_before"])
    w = Window.orderBy(F.col(col).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = (inside.withColumn("_cum", F.sum("_n").over(w) + F.lit(before))
           .filter(F.col("_cum") >= F.lit(rank)).agg(F.min(col)).first())
    return row[0]
