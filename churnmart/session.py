"""Session helpers: a tuned SparkSession and materialisation of reused frames."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting is the safety net for
# hot keys that the explicit salting in functions.joins does not cover.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "churnmart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None.

    ``spark.checkpoint.dir`` is read from the session; if the SparkContext has
    no checkpoint directory yet but the setting is present, it is applied.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for tables a job writes.

    Raises if the session names no checkpoint folder: written intermediate
    tables must live on shared storage that every executor can reach.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output path")
    return f"{root.rstrip('/')}/churnmart-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "frame") -> DataFrame:
    """Compute ``df`` once and cut its lineage for the frames built on it.

    The rows are written as Parquet to a new folder under the session's
    shared checkpoint directory and read back: a lost executor re-reads the
    files instead of replaying the plan, and the optimizer sees real file
    sizes (for example to broadcast a small aggregate). With no checkpoint
    folder configured the frame is persisted (memory and disk) instead,
    keeping its lineage for recovery.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        path = scratch_path(spark, name)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
