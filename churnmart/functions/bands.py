"""Equal-width score bands derived from a measure's distribution, and their lookup.

Ten bands cover a measure. The lowest quartile all falls in band 1: with the
values sorted ascending, ``lo`` is the value at rank ceil(n/4)+1 and ``hi``
the maximum, and the inner edges split [lo, hi] into ten equal steps:

    e[0]  = min
    e[k]  = lo + (hi - lo) * k / 10      k = 1..9, rounded half up
    e[10] = max + pad                    (pad 1, so the maximum is inside)

Band s covers [e[s-1], e[s]). With one value the inner edges are null, and
with no values all limits are null; a null limit matches nothing.

Only the handful of summary numbers reach the driver; the edge arithmetic
is exact decimal arithmetic on them.
"""

from __future__ import annotations

import decimal
import math
from dataclasses import dataclass
from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructField, StructType

from churnmart.functions.ranking import DEFAULT_ROWS_PER_RANGE, value_at_rank

BAND_COUNT = 10
_CTX = decimal.Context(prec=60, rounding=decimal.ROUND_HALF_UP)


def quantize(value, scale: int) -> Decimal | None:
    """``value`` rounded half up to ``scale`` decimals (None stays None)."""
    if value is None:
        return None
    return _CTX.quantize(Decimal(value), Decimal(1).scaleb(-scale))


@dataclass(frozen=True)
class QuartileLimits:
    """Count, minimum, first value above the lowest quartile, and maximum (and the sum when known)."""
    n: int
    min_value: object
    lo: object
    hi: object
    total: object = None


def quartile_limits(df: DataFrame, col: str) -> QuartileLimits:
    """Limits of column ``col`` over the rows of ``df`` (nulls ignored).

    ``lo`` is the value at ascending rank ceil(n/4)+1, None if past n. It is
    found exactly with a distributed order statistic, not an approximate
    percentile, because a moved edge changes scores. Two jobs: one over the
    (value, count) table for n, min, max and the number of distinct values,
    and one that locates the rank.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(col).isNotNull())
    row = counts.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("d"),
                     F.min(col).alias("mn"), F.max(col).alias("mx"),
                     F.sum(F.col(col) * F.col("_n")).alias("t")).first()
    n = int(row["n"] or 0)
    lo = None
    if n > 0:
        rank = math.ceil(n / 4) + 1
        lo = value_at_rank(counts, col, rank, distinct=int(row["d"]), total=n, counted=True) if rank <= n else None
    return QuartileLimits(n, row["mn"], lo, row["mx"], _caster(df.schema[col].dataType)(row["t"]))


def quartile_limits_many(measures: dict[str, tuple[DataFrame, str]],
                         rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> dict[str, QuartileLimits]:
    """``quartile_limits`` of several measures, computed together.

    Each measure is reduced to (value, count) and the reductions are stacked
    with a measure tag for ``limits_of_counts``.
    """
    stacked = None
    for name, (df, col) in measures.items():
        part = (df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("measure"), F.col("value").cast(_COMMON).alias("value"), "n"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return limits_of_counts(stacked, {name: df.schema[col].dataType for name, (df, col) in measures.items()}, rows_per_range)


def limits_of_counts(counts: DataFrame, types: dict[str, DataType],
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> dict[str, QuartileLimits]:
    """Quartile limits of the measures in ``counts``: measure, value (decimal) and the number ``n`` of rows with it.

    One job gives every measure's n, min, max and distinct count, and one
    window partitioned by measure finds every rank. A measure with more
    distinct values than ``rows_per_range`` falls back to the
    range-partitioned order statistic. ``types`` names the measures and the
    types of their values.
    """
    stacked = counts.filter(F.col("value").isNotNull())
    stats = {r["measure"]: r for r in stacked.groupBy("measure").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"), F.min("value").alias("mn"),
        F.max("value").alias("mx"), F.sum(F.col("value") * F.col("n")).alias("t")).collect()}  # one row per measure
    targets, result = {}, {}
    for name in types:
        row = stats.get(name)
        n = int(row["n"]) if row is not None else 0
        rank = math.ceil(n / 4) + 1
        if n > 0 and rank <= n:
            if int(row["d"]) <= rows_per_range:
                targets[name] = rank
            else:
                own = stacked.filter(F.col("measure") == name).select("value", F.col("n").alias("_n"))
                result[name] = value_at_rank(own, "value", rank, rows_per_range, distinct=int(row["d"]), total=n, counted=True)
    if targets:
        w = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        target = F.create_map(*[x for m, r in targets.items() for x in (F.lit(m), F.lit(r))])
        found = (stacked.filter(F.col("measure").isin(*targets))
                 .withColumn("_cum", F.sum("n").over(w))
                 .filter(F.col("_cum") >= target[F.col("measure")])
                 .groupBy("measure").agg(F.min("value").alias("lo")).collect())
        result.update({r["measure"]: r["lo"] for r in found})
    limits = {}
    for name, kind in types.items():
        row = stats.get(name)
        if row is None:
            limits[name] = QuartileLimits(0, None, None, None)
            continue
        cast = _caster(kind)
        limits[name] = QuartileLimits(int(row["n"]), cast(row["mn"]), cast(result.get(name)), cast(row["mx"]),
                                      cast(row["t"]))
    return limits


_COMMON = DecimalType(38, 4)


def _caster(dtype):
    if isinstance(dtype, (IntegerType, LongType)):
        return lambda v: None if v is None else int(v)
    return lambda v: v


def equal_width_edges(limits: QuartileLimits, scale: int, pad: int = 1,
                      first=None, last=None) -> list[Decimal | None]:
    """Edges e[0..10] rounded half up to ``scale`` decimals.

    e[0] is the minimum and e[10] the maximum plus ``pad``, unless ``first``
    or ``last`` give them (recency bands take their outer edges from all
    orders rather than from customers).
    """
    if limits.n == 0:
        return [None] * (BAND_COUNT + 1)
    e0 = limits.min_value if first is None else first
    e10 = _CTX.add(Decimal(limits.hi), pad) if last is None else last
    inner: list[Decimal | None] = []
    for k in range(1, BAND_COUNT):
        if limits.lo is None:
            inner.append(None)
            continue
        lo, hi = Decimal(limits.lo), Decimal(limits.hi)
        step = _CTX.divide(_CTX.multiply(_CTX.subtract(hi, lo), k), BAND_COUNT)
        inner.append(quantize(_CTX.add(lo, step), scale))
    return [quantize(e0, scale)] + inner + [quantize(e10, scale)]


@dataclass(frozen=True)
class Bands:
    """Ten scored ranges [lower, upper); ``reversed`` bands give score 10 to e[0]."""
    lower: tuple
    upper: tuple

    @staticmethod
    def from_edges(edges: Sequence[Decimal | None], reverse: bool = False) -> "Bands":
        if reverse:
            lower = tuple(edges[BAND_COUNT - s] for s in range(1, BAND_COUNT + 1))
            upper = tuple(edges[BAND_COUNT + 1 - s] for s in range(1, BAND_COUNT + 1))
        else:
            lower = tuple(edges[s - 1] for s in range(1, BAND_COUNT + 1))
            upper = tuple(edges[s] for s in range(1, BAND_COUNT + 1))
        return Bands(lower, upper)

    @staticmethod
    def from_rows(rows) -> "Bands":
        """Bands from collected (score, lower_limit, upper_limit) rows."""
        by_score = {int(r["score"]): (r["lower_limit"], r["upper_limit"]) for r in rows}
        scores = range(1, BAND_COUNT + 1)
        return Bands(tuple(by_score.get(s, (None, None))[0] for s in scores),
                     tuple(by_score.get(s, (None, None))[1] for s in scores))

    def rows(self) -> list[tuple]:
        return [(s, self.lower[s - 1], self.upper[s - 1]) for s in range(1, BAND_COUNT + 1)]

    def frame(self, spark: SparkSession, limit_type) -> DataFrame:
        schema = StructType([StructField("score", IntegerType()),
                             StructField("lower_limit", limit_type),
                             StructField("upper_limit", limit_type)])
        return spark.createDataFrame(self.rows(), schema)

    def score(self, value: Column) -> Column:
        """Score of ``value``: the band with lower <= value < upper, else null.

        Ten literal comparisons inside the generated code of the stage: no
        join, no exchange, and a null limit matches nothing.
        """
        expr = None
        for s in range(1, BAND_COUNT + 1):
            lo, hi = self.lower[s - 1], self.upper[s - 1]
            if lo is None or hi is None:
                continue
            cond = (value >= F.lit(lo)) & (value < F.lit(hi))
            expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
        if expr is None:
            return F.lit(None).cast("int")
        return expr.otherwise(F.lit(None)).cast("int")
