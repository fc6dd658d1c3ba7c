"""Repeated lines removed from documents, against levelled sorted runs of line hashes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnmart.llm.frames import BLANKS, LOWER, UPPER, read_table, spread_lookup, union_all
from churnmart.session import materialize, scratch_path

#: Shorter keys ("}", "Contents") repeat for good reason and stay.
LEAST_KEY_CHARS = 10
#: Runs of one level that are merged into one run of the next.
RUNS_PER_LEVEL = 3


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: no outer blanks, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_hash(line: Column) -> Column:
    """The 128-bit hash of a line's key, or null where the key is too short to be dropped."""
    key = line_key(line)
    return F.when(F.char_length(key) >= LEAST_KEY_CHARS, F.unhex(F.md5(key.cast("binary"))))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


@dataclass
class LineRuns:
    """The line hashes of all batches so far: sorted Parquet runs, each at a level.

    ``runs`` (level, path) is the whole state; keep it and pass it on to go on
    with later batches. ``folder`` must be storage that all executors share.
    """

    spark: SparkSession
    folder: str
    runs: list[tuple[int, str]] = field(default_factory=list)
    written: int = 0

    def _write(self, hashes: DataFrame, level: int) -> None:
        path = f"{self.folder.rstrip('/')}/level{level}-{self.written:06d}"
        hashes.sortWithinPartitions("hash").write.parquet(path)
        self.written += 1
        self.runs.append((level, path))

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch (doc_id, hash: each pair once); returns the pairs to drop.

        A pair is dropped if an earlier batch had the hash, or a smaller doc_id
        of this batch. A null doc_id counts as larger than all others.
        """
        counted = lines.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.count("*").alias("docs"))
        if self.runs:
            seen = union_all([self.spark.read.schema("hash binary").parquet(p) for _, p in self.runs])
            status = counted.join(seen.withColumn("seen", F.lit(True)).hint("merge"), "hash", "left")
        else:
            status = counted.withColumn("seen", F.lit(None).cast("boolean"))
        status = materialize(status, "line-status")
        repeated = status.where("seen or docs > 1").select("hash", "docs", "owner", F.coalesce("seen", F.lit(False))
                                                           .alias("seen"))
        found = spread_lookup(lines, repeated, "hash", "docs", lines.count())
        self._write(status.where("seen is null").select("hash"), 0)
        self._compact()
        return found.where(F.col("seen") | ~F.col("doc_id").eqNullSafe(F.col("owner"))).where(
            F.col("seen").isNotNull()).select("doc_id", "hash")

    def _compact(self) -> None:
        for level in range(max(x for x, _ in self.runs) + 1):
            full = [r for r in self.runs if r[0] == level]
            if len(full) >= RUNS_PER_LEVEL:
                self.runs = [r for r in self.runs if r[0] != level]
                merged = self.spark.read.schema("hash binary").parquet(*[p for _, p in full])
                self._write(merged.repartition("hash"), level + 1)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, batches: int = 4) -> DataFrame:
    """``docs`` with n_lines, n_dropped and kept (the text without repeated lines).

    Batches go by ascending doc_id, so of the documents that share a line the
    one with the smallest doc_id keeps it, however often it has the line. Lines
    known to ``runs`` from before go from all documents. Null and empty texts
    are one empty line. Rows with one doc_id count as one document.
    """
    clash = [c for c in docs.columns if c in ("n_lines", "n_dropped", "kept")]
    docs = docs.drop(*clash)
    lines = materialize(
        docs.select("doc_id", F.explode(F.array_distinct(F.transform(split_lines(F.col("text")), line_hash)))
                    .alias("hash")).where("hash is not null").distinct(), "line-hashes")
    cuts = sorted(set(lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    drops = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = F.lit(True) if low is None else (F.col("doc_id") > int(low)) | F.col("doc_id").isNull()
        inside &= F.lit(True) if high is None else F.col("doc_id") <= int(high)
        drops.append(runs.add(lines.where(inside)))
    by_doc = union_all(drops).groupBy("doc_id").agg(F.collect_set("hash").alias("_drop"))
    by_doc = by_doc.withColumnRenamed("doc_id", "_doc")
    found = docs.join(by_doc, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    split = split_lines(F.col("text"))
    kept = F.when(F.col("_drop").isNull(), split).otherwise(
        F.filter(split, lambda line: ~F.coalesce(F.array_contains("_drop", line_hash(line)), F.lit(False))))
    return (found.withColumn("_kept", kept)
            .select(*docs.columns, F.size(split).cast("long").alias("n_lines"),
                    (F.size(split) - F.size("_kept")).cast("long").alias("n_dropped"),
                    F.array_join("_kept", "\n").alias("kept")))


def clean_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each row of ``documents``: its lines, how many repeat another document's, and the hash of what stays."""
    runs = LineRuns(spark, out or scratch_path(spark, "line-runs"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, runs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
