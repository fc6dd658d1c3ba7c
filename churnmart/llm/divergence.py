"""How far the sources of each language differ in their words, and in which words.

Many documents are copies of each other. Identical texts of a language are
therefore collapsed to one row that says how often each source has the text.
Each distinct text is split into words once, and its counts are weighted by
those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from churnmart.llm.frames import read_table, union_all
from churnmart.llm.words import text_slices, word_spans
from churnmart.session import materialize

#: Bytes of text that are counted at once, and counts that a task holds and adds up before they leave it.
COUNTED_BYTES, HELD_COUNTS = 16 << 20, 2_000_000
#: Documents of a language that must hold a term, and terms reported for each source.
MIN_DOCUMENTS, TOP_TERMS = 30, 50


def term_bytes() -> np.ndarray:
    """For each byte, what it counts as in a term: A-Z as a-z, other ASCII bytes than letters as 0 (no term)."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return table


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order, and for each the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    return keys[first], *[np.add.reduceat(v[order], first) if len(keys) else v for v in values]


def collapse_texts(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of a language: lang, text, and ``held``, the copies in each source.

    Copies that a task reads together are counted there, so a text that makes
    up a third of all rows is shuffled a few times only. One shuffle by
    language and text then serves both groupings.
    """
    names = ["lang", "text", "source"]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = pa.Table.from_batches([batch]).group_by(names).aggregate([([], "count_all")])
            yield from copies.select([*names, "count_all"]).rename_columns([*names, "copies"]).to_batches()

    rows = docs.select([F.coalesce(c, F.lit("")).alias(c) for c in names]).mapInArrow(
        merged, "lang string, text string, source string, copies long")
    copies = rows.repartition("lang", "text").groupBy(names).agg(F.sum("copies").alias("copies"))
    return copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("held"))


def count_terms(texts: DataFrame) -> DataFrame:
    """Partial counts of ``collapse_texts``: lang, source, term, its occurrences and the documents that hold it.

    A term is a run of letters and of characters beyond ASCII, with A-Z in
    lower case. Every task adds up its counts before they are shuffled.
    """
    keys = ["lang", "source", "term"]
    names, classes = [*keys, "occurrences", "documents"], term_bytes()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in counted(batches):
            held.append(batch)
            if sum(part.num_rows for part in held) > 2 * HELD_COUNTS:
                held = total(held)
                if sum(part.num_rows for part in held) > HELD_COUNTS:
                    yield from held
                    held = []
        yield from total(held) if len(held) > 1 else held

    def total(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(parts).group_by(keys).aggregate([("occurrences", "sum"), ("documents", "sum")])
        return sums.select([*keys, "occurrences_sum", "documents_sum"]).rename_columns(names).to_batches()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("held")
            bounds, flat = held.offsets.to_numpy(), held.flatten()
            bounds = bounds - bounds[0]
            langs, sources = batch.column("lang").dictionary_encode(), flat.field(0).dictionary_encode()
            copies, width = flat.field(1).to_numpy(), max(1, len(sources.dictionary))
            group = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(bounds)) * width + sources.indices.to_numpy()
            for row, last, part, begins in text_slices(batch.column("text"), COUNTED_BYTES):
                starts, ends, low = word_spans(part, begins, classes)
                if not len(starts):
                    continue
                offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
                words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(low[low != 0]))
                coded = words.dictionary_encode()
                size = len(coded.dictionary)
                text = np.repeat(np.arange(row, last), np.diff(np.searchsorted(starts, begins)))
                found, times = np.unique(text * size + coded.indices.to_numpy(), return_counts=True)
                text, term = found // size, found % size
                # Each count goes to every source that has the text.
                many = bounds[text + 1] - bounds[text]
                entry = np.repeat(np.arange(len(text)), many)
                place = np.repeat(bounds[text] - np.cumsum(many) + many, many) + np.arange(len(entry))
                pairs, occurrences, documents = _summed(group[place] * size + term[entry], times[entry] * copies[place], copies[place])
                of = pairs // size
                yield pa.record_batch([langs.dictionary.take(pa.array(of // width)), sources.dictionary.take(pa.array(of % width)),
                                       coded.dictionary.take(pa.array(pairs % size)), pa.array(occurrences), pa.array(documents)], names)

    return texts.select("lang", "text", "held").mapInArrow(
        added, "lang string, source string, term string, occurrences long, documents long")


def _share(count: str, total: str, terms: str) -> F.Column:
    """A term's smoothed share in billionths, rounded down, plus one; in decimals, so that no count overflows."""
    return F.expr(f"1 + (1000000000 * cast({count} + 5 as decimal(27, 0))) div cast({total} + 5 * {terms} as decimal(27, 0))")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language of ``docs`` (lang, source, text) by their shares of common terms.

    A language keeps the terms that at least ``min_documents`` of its
    documents hold. Returns lang, source, part, item, value and rank:

    * part ``pair``: for every other source of the language, the sum of the
      absolute differences of all kept terms' shares, largest first;
    * part ``term``: the ``top_terms`` terms whose share in the source exceeds
      that in the whole language most.

    Shares are whole billionths (see ``_share``), so all results are exact.
    Ties go to the smaller item. Nulls count as empty strings. A source without
    any term still has its pairs, and a language without kept terms has pairs
    of value 0; an empty table gives no rows. Terms are compared only where
    both sources of a pair have them: the rest of the sum follows from how many
    terms of a source have which count.
    """
    # One shuffle by language and term serves both groupings.
    counts = count_terms(collapse_texts(docs)).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("count"), F.sum("documents").alias("documents"))
    kept = materialize(counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "count")).alias("found"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents), "terms").select(
        "lang", "term", "found", F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total + x["count"]).alias("all_count"))
    found = kept.select("lang", "term", "all_count", F.inline("found"))

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_count").alias("all_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = materialize(groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
                         .withColumn("none", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(F.lit(0).cast("long"))), "groups")
    shares = materialize(found.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("count", "total", "terms").alias("share"),
        _share("all_count", "all_total", "terms").alias("all_share")), "shares")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select([F.col(c).alias(c if c in ("lang", "term") else f"{name}_{c}") for c in frame.columns])

    # All pairs of sources, as if no term occurred in either.
    pairs = side(groups.select("lang", "source", "terms", "none"), "a").join(
        side(groups.select("lang", "source", "none"), "b"), "lang").where("a_source != b_source")
    apart = F.abs(F.col("a_none") - F.col("b_none"))
    absent = pairs.select("lang", "a_source", "b_source", (F.col("a_terms") * apart).alias("value"))
    # What changes for the terms of one source, by how many of them have which share.
    alike = shares.groupBy("lang", "source", "none", "share").agg(F.count(F.lit(1)).alias("n"))
    other = side(groups.select("lang", "source", "none"), "b")
    changed = side(alike, "a").join(other, "lang").where("a_source != b_source").select(
        "lang", "a_source", "b_source", (F.col("a_n") * (F.abs(F.col("a_share") - F.col("b_none")) - apart)).alias("value"))
    mirrored = changed.select("lang", F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"), "value")
    # What that gets wrong for the terms that both have.
    columns = ["lang", "term", "source", "none", "share"]
    both = side(shares.select(columns), "a").join(side(shares.select(columns), "b"), ["lang", "term"]).where("a_source < b_source")
    right = (F.abs(F.col("a_share") - F.col("b_share")) - F.abs(F.col("a_share") - F.col("b_none"))
             - F.abs(F.col("a_none") - F.col("b_share")) + apart)
    common = both.groupBy("lang", "a_source", "b_source").agg(F.sum(right).alias("value"))
    common = common.union(common.select("lang", "b_source", "a_source", "value"))
    differences = union_all([absent, changed, mirrored, common]).groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pair = differences.select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), "value")
    term = shares.where("share > all_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("all_share")).alias("value"))
    return pair.withColumn("rank", F.row_number().over(order)).unionByName(
        term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language of ``documents`` differ."""
    return source_divergence(read_table(spark, folder, "documents"))


#: The same result in plain SQL, over every pair of sources and every term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT row) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
full_counts AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k ON g.lang = k.lang
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
shares AS (
  SELECT lang, source, term, n, sum(n) OVER (PARTITION BY lang, term) AS all_n,
         1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
  FROM full_counts),
against AS (
  SELECT lang, source, term, n, p,
         1 + (1000000000::HUGEINT * (all_n + 5)) // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang, source)) AS q
  FROM shares),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM against WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
