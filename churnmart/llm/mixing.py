"""Temperature mixing: sources brought to target weights, in blocks of a fixed token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from churnmart.functions.joins import broadcast_rows_limit
from churnmart.llm.frames import read_table, unit_hash
from churnmart.session import materialize

#: No source is read more often than this many times the least repeated one.
REPEAT_LIMIT = 2.0
#: Tokens of one block of the mixture.
BLOCK_TOKENS = 1_000_000
#: Tokens of the ranges in which a source's order is summed up.
RANGE_TOKENS = 250_000
#: Each pass over the sources tries this many exponents at once.
EXPONENTS_A_PASS = 32


def word_count(text: Column) -> Column:
    """Words of a text; an empty or null one counts as one token, its end."""
    return F.coalesce(F.size(F.split(text, r"[ \t-\r]+")), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, entropy: float | None = None, repeat_limit: float | None = None,
                  tolerance: float = 1e-6) -> float:
    """The largest exponent in [0, 1] whose weights keep to the target.

    ``sources`` has one row a source with its tokens. Weights are shares to the
    power of the exponent, normalised: 1 keeps the shares, 0 makes all equal.
    ``entropy`` (nats) is the least entropy of the weights. ``repeat_limit`` is
    the most times that a source may be read for one reading of the least
    repeated source. Lower exponents raise the entropy and the repetition. With
    both, the repetition limit wins. Each pass cuts the interval into 32 parts
    and reduces the sources to one row an exponent, so the driver holds 33 rows
    however many sources there are.
    """
    positive = sources.where("tokens > 0")
    if entropy is None and repeat_limit is None:
        return 1.0

    def measured(low: float, high: float) -> list[tuple[float, float, float]]:
        steps = [low + (high - low) * i / EXPONENTS_A_PASS for i in range(EXPONENTS_A_PASS + 1)]
        each = positive.select(F.log("tokens").alias("l"), F.explode(F.array(*map(F.lit, steps))).alias("a"))
        rows = each.groupBy("a").agg(
            F.sum(F.exp(F.col("a") * F.col("l"))).alias("z"), F.sum(F.exp(F.col("a") * F.col("l")) * F.col("a") *
                                                                  F.col("l")).alias("s"),
            F.max((F.col("a") - 1) * F.col("l")).alias("most"), F.min((F.col("a") - 1) * F.col("l")).alias("least"))
        return [(r.a, r.entropy, r.repeat) for r in rows.select(
            "a", (F.log("z") - F.col("s") / F.col("z")).alias("entropy"),
            F.exp(F.col("most") - F.col("least")).alias("repeat")).orderBy("a").collect()]

    def search(holds, low: float = 0.0, high: float = 1.0, rising: bool = False) -> float:
        """The edge of the exponents for which ``holds``: an upper part if ``rising``, else a lower part."""
        while high - low > tolerance:
            found = measured(low, high)
            if not found:
                return 1.0
            good = [a for a, *values in found if holds(*values)]
            if not good:
                return high if rising else low
            edge = min(good) if rising else max(good)
            if edge == (found[0][0] if rising else found[-1][0]):
                return edge
            step = (high - low) / EXPONENTS_A_PASS
            low, high = (edge - step, edge) if rising else (edge, edge + step)
        return high if rising else low

    chosen = 1.0 if entropy is None else search(lambda e, _: e >= entropy - 1e-12)
    if repeat_limit is not None:
        least = search(lambda _, r: r <= repeat_limit * (1 + 1e-12), rising=True)
        chosen = least if entropy is None else max(chosen, least)
    return chosen


def mix_sources(docs: DataFrame, entropy: float | None = None, repeat_limit: float | None = REPEAT_LIMIT,
                block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source) as a mixture: a row for each time a document is read.

    Adds tokens, weight (of its source), repeat (0 for the first reading) and
    block. The least repeated source is read once, so every document stays.
    Others are read weight / share times as often; of a broken number the rest
    goes to documents drawn by hash. Each source has an order drawn by hash,
    and block b takes the next weight * ``block_tokens`` tokens of every
    source, so each block holds the target weights up to one document a source.
    A null source is a source of its own. Repeated rows draw alike. Columns
    with the added names are replaced.
    """
    added = ("tokens", "weight", "repeat", "block")
    docs = docs.drop(*[c for c in docs.columns if c in added])
    names = docs.columns
    rows = docs.withColumn("tokens", word_count(F.col("text")))
    sources = materialize(rows.groupBy("source").agg(F.sum("tokens").alias("source_tokens")), "source-tokens")
    exponent = find_exponent(sources.select(F.col("source_tokens").alias("tokens")), entropy, repeat_limit)
    range_count = F.greatest(F.lit(1), F.ceil(F.col("source_tokens") / RANGE_TOKENS))
    total = sources.agg(F.sum(F.pow("source_tokens", F.lit(exponent))).alias("z"),
                        F.max(F.log("source_tokens")).alias("top"), F.sum(range_count).alias("ranges")).first()
    scale, top = total.z or 1.0, total.top or 0.0
    weights = sources.select(
        F.col("source").alias("_source"), (F.pow("source_tokens", F.lit(exponent)) / scale).alias("weight"),
        # Readings against the largest source, which has the fewest.
        F.exp((exponent - 1) * (F.log("source_tokens") - top)).alias("_readings"),
        range_count.alias("_ranges"))
    place = unit_hash(F.lit(seed), "doc_id", F.col("repeat"))
    extra = F.when(unit_hash(F.lit(seed + 1), "doc_id") < F.col("_readings") - F.floor("_readings") - 1e-9, 1).otherwise(0)
    drawn = (rows.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
             .withColumn("repeat", F.explode(F.sequence(F.lit(0), (F.floor(F.col("_readings") + 1e-9) + extra - 1)
                                                        .cast("int"))))
             .withColumn("_place", place)
             .withColumn("_range", F.floor(F.col("_place") * F.col("_ranges")).cast("long")))
    # A range holds about RANGE_TOKENS tokens of one source: no window sees a whole source's documents.
    ranges = drawn.groupBy("_source", "_range").agg(F.sum("tokens").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("_source").alias("_s"), F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    if (total.ranges or 0) <= broadcast_rows_limit(docs.sparkSession):
        # Texts stay where they are, unless the caller wants their blocks.
        starts = F.broadcast(starts)
    inside = Window.partitionBy("_source", "_range").orderBy("_place", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = drawn.withColumn("_inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(
        starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")), "left")
    block = F.floor((F.col("_start") + F.col("_inside")) / (F.col("weight") * block_tokens)).cast("long")
    return placed.withColumn("block", block).select(*names, *added)


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every row of ``documents`` in the mixture: doc_id, source, tokens, weight, repeat, block."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "tokens", "weight", "repeat", "block")
