"""Structured Streaming jobs over the order feed.

Per-order state lives in Spark's state store: a streaming aggregation keeps,
for each ``sales_order_id``, the row with the highest revision seen so far
and emits it (update mode) whenever it changes. Each micro-batch of changed
rows is written by ``foreachBatch`` as an attempt folder of that batch id
with a commit marker; a replayed batch after a restart writes another
attempt with the same rows, and readers take one committed attempt per
batch. Together with the query checkpoint this gives exactly-once results
without deleting anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnmart.session import scratch_path
from churnmart.sources.schemas import SOURCE_SCHEMAS
from churnmart.sources.tables import table_path

CURRENT_COLUMNS = ("sales_order_id", "revision_number", "customer_id", "sales_person_id", "status",
                   "order_date", "total_due", "modified_date")
COMMIT_MARKER = "_COMMITTED"


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _jvm_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def feed_location(spark: SparkSession, path: str) -> str:
    """A stream source path: a folder as is, a single file as a glob matching only it."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def latest_versions(feed: DataFrame) -> DataFrame:
    """Streaming state per order: the row with the highest revision (copies and stale versions dropped)."""
    latest = F.max_by(F.struct(*[c for c in CURRENT_COLUMNS if c != "sales_order_id"]), "revision_number")
    return feed.groupBy("sales_order_id").agg(latest.alias("_r")).select("sales_order_id", "_r.*")


class BatchCommitLog:
    """Per-batch change folders ``<root>/batch=<id>/attempt=<uuid>`` with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch={batch_id:09d}/attempt={uuid.uuid4().hex}"
        df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
        _fs(self.spark, path).create(_jvm_path(self.spark, f"{path}/{COMMIT_MARKER}")).close()

    def committed_paths(self, after: int | None = None) -> list[str]:
        """One committed attempt per batch id (the first by name; replays hold the same rows).

        With ``after``, only batches with a higher id.
        """
        fs = _fs(self.spark, self.root)
        base = _jvm_path(self.spark, self.root)
        if not fs.exists(base):
            return []
        paths = []
        for batch in sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()):
            if after is not None and _batch_id(batch) <= after:
                continue
            attempts = sorted(s.getPath().getName() for s in fs.listStatus(_jvm_path(self.spark, f"{self.root}/{batch}"))
                              if s.isDirectory())
            for attempt in attempts:
                full = f"{self.root}/{batch}/{attempt}"
                if fs.exists(_jvm_path(self.spark, f"{full}/{COMMIT_MARKER}")):
                    paths.append(full)
                    break
        return paths

    def read(self, schema: str, after: int | None = None) -> DataFrame:
        paths = self.committed_paths(after)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def last_batch(self) -> int | None:
        """The highest committed batch id, or None."""
        paths = self.committed_paths()
        return _batch_id(paths[-1].split("/")[-2]) if paths else None


def _batch_id(folder: str) -> int:
    """The batch id of a ``batch=<id>`` or ``upto=<id>`` folder name."""
    return int(folder.split("=", 1)[1])


class Compactions:
    """Compacted copies of the maintained table: ``<root>/upto=<id>/attempt=<uuid>`` with markers.

    A compaction holds, per order, the newest row of every batch up to and
    including ``upto``; readers take the newest committed compaction plus the
    batches after it, so a read lists and scans a bounded number of folders
    however long the stream has run. Nothing is deleted: earlier batch and
    compaction folders stay until a retention policy removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> tuple[int, str] | None:
        """(upto, path) of the newest committed compaction, or None."""
        fs = _fs(self.spark, self.root)
        base = _jvm_path(self.spark, self.root)
        if not fs.exists(base):
            return None
        for upto in sorted((s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()),
                           key=_batch_id, reverse=True):
            for attempt in sorted(s.getPath().getName() for s in fs.listStatus(_jvm_path(self.spark, f"{self.root}/{upto}"))
                                  if s.isDirectory()):
                full = f"{self.root}/{upto}/{attempt}"
                if fs.exists(_jvm_path(self.spark, f"{full}/{COMMIT_MARKER}")):
                    return _batch_id(upto), full
        return None

    def write(self, df: DataFrame, upto: int) -> str:
        path = f"{self.root}/upto={upto:09d}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        _fs(self.spark, path).create(_jvm_path(self.spark, f"{path}/{COMMIT_MARKER}")).close()
        return path


def _current_schema() -> str:
    fields = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMAS["sales_orders"].fields}
    return ", ".join(f"{c} {fields[c]}" for c in CURRENT_COLUMNS) + ", _batch bigint"


def read_current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: per order, the row from the latest committed batch (highest revision).

    Reads the newest compaction (if any) and the committed batches after it.
    """
    base = target.rstrip("/")
    compacted = Compactions(spark, f"{base}/compacted").latest()
    after = compacted[0] if compacted is not None else None
    changes = BatchCommitLog(spark, f"{base}/orders").read(_current_schema(), after=after)
    if compacted is not None:
        changes = spark.read.schema(_current_schema()).parquet(compacted[1]).unionByName(changes)
    latest = F.max_by(F.struct(*[c for c in CURRENT_COLUMNS if c != "sales_order_id"]),
                      F.struct("revision_number", "_batch"))
    return changes.groupBy("sales_order_id").agg(latest.alias("_r")).select("sales_order_id", "_r.*")


def compact_current_orders(spark: SparkSession, target: str) -> int | None:
    """Write the maintained table as a compaction up to the last committed batch; returns that batch id.

    Safe to run while the stream keeps writing: batches committed after the
    listing have higher ids and are read on top of this compaction. Returns
    None when there is nothing new to compact.
    """
    base = target.rstrip("/")
    upto = BatchCommitLog(spark, f"{base}/orders").last_batch()
    done = Compactions(spark, f"{base}/compacted").latest()
    if upto is None or (done is not None and done[0] >= upto):
        return None
    log = BatchCommitLog(spark, f"{base}/orders")
    changes = log.read(_current_schema(), after=done[0] if done is not None else None)
    if done is not None:
        changes = spark.read.schema(_current_schema()).parquet(done[1]).unionByName(changes)
    changes = changes.filter(F.col("_batch") <= F.lit(upto))
    latest = F.max_by(F.struct(*[c for c in CURRENT_COLUMNS if c != "sales_order_id"] + ["_batch"]),
                      F.struct("revision_number", "_batch"))
    rows = changes.groupBy("sales_order_id").agg(latest.alias("_r")).select("sales_order_id", "_r.*")
    Compactions(spark, f"{base}/compacted").write(rows.select(*CURRENT_COLUMNS, "_batch"), upto)
    return upto


def start_current_orders(spark: SparkSession, feed: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the current version of every order under ``target``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["sales_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = latest_versions(reader.parquet(feed_location(spark, feed)))
    log = BatchCommitLog(spark, f"{target.rstrip('/')}/orders")
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: log.write(df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_current_orders(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Run the order stream over ``root``'s order table until caught up; return the maintained table."""
    base = target or scratch_path(spark, "stream")
    query = start_current_orders(spark, table_path(root, "sales_orders"), base, checkpoint or f"{base}/_checkpoint")
    query.awaitTermination()
    return read_current_orders(spark, base).select(*CURRENT_COLUMNS)


def stream_customer_metrics(spark: SparkSession, root: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Customer order count, spend and last order date from the streamed per-order state.

    Corrections replace an order's earlier version in the state store, so
    sums never add a stale version; the per-customer figures are aggregated
    from the maintained current-order table.
    """
    base = target or scratch_path(spark, "stream")
    query = start_current_orders(spark, table_path(root, "sales_orders"), base, checkpoint or f"{base}/_checkpoint")
    query.awaitTermination()
    current = read_current_orders(spark, base)
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_frequency"), F.sum("total_due").alias("total_spent"),
        F.max("order_date").alias("last_order_date"))


def compact_stream_orders(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Run the order stream over ``root``'s order table, compact what it wrote, and return the table.

    The returned rows are read from the compaction alone (no batch folder
    after it), so they show what later readers start from.
    """
    base = target or scratch_path(spark, "stream")
    query = start_current_orders(spark, table_path(root, "sales_orders"), base, checkpoint or f"{base}/_checkpoint")
    query.awaitTermination()
    compact_current_orders(spark, base)
    return read_current_orders(spark, base).select(*CURRENT_COLUMNS)
