"""The order stream survives stops and restarts and ends equal to the batch result."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnmart.functions.orders import current_orders
from churnmart.operators.metrics import customer_metrics
from churnmart.plans.defaults import AS_OF
from churnmart.sources.tables import read_table
from churnmart.streaming.orders import (
    CURRENT_COLUMNS, compact_current_orders, read_current_orders, start_current_orders,
)
from helpers import assert_same_rows


def _feed_files(spark, root, folder, parts):
    """Split the order table into ``parts`` files (an even number), later versions arriving in later files.

    The first half of the files holds each order's first revision, the second
    half its later ones; copies of one version stay together.
    """
    half = parts // 2
    first = F.min("revision_number").over(Window.partitionBy("sales_order_id"))
    orders = (read_table(spark, root, "sales_orders")
              .withColumn("_part", F.pmod(F.col("sales_order_id"), F.lit(half))
                          + F.when(F.col("revision_number") > first, F.lit(half)).otherwise(F.lit(0))))
    for p in range(parts):
        orders.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:02d}")


def test_stream_with_restarts_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged, feed = f"{work}/staged", f"{work}/feed"
    _feed_files(spark, odd, staged, 6)
    os.makedirs(feed)
    target, checkpoint = f"{work}/target", f"{work}/checkpoint"
    for upto in (2, 4, 6):  # three runs: the stream stops after each and restarts from its checkpoint
        for p in range(upto - 2, upto):
            for name in os.listdir(f"{staged}/part{p:02d}"):
                if name.endswith(".parquet"):
                    os.link(f"{staged}/part{p:02d}/{name}", f"{feed}/p{p:02d}-{name}")
        start_current_orders(spark, feed, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = read_current_orders(spark, target).select(*CURRENT_COLUMNS)
    expected = current_orders(read_table(spark, odd, "sales_orders")).select(*CURRENT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "stream")
    # A replay of an already committed batch must not change the table.
    again = start_current_orders(spark, feed, target, checkpoint)
    again.awaitTermination()
    assert read_current_orders(spark, target).count() == expected.count()


def test_stream_customer_metrics_law(spark, sf001):
    from churnmart.streaming.orders import stream_customer_metrics
    got = stream_customer_metrics(spark, sf001)
    batch = customer_metrics(current_orders(read_table(spark, sf001, "sales_orders")), AS_OF) \
        .select("customer_id", "total_frequency", "total_spent", "last_order_date")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()], "metrics")


def test_compaction_keeps_the_table(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-compact-")
    staged, feed = f"{work}/staged", f"{work}/feed"
    _feed_files(spark, odd, staged, 4)
    os.makedirs(feed)
    target, checkpoint = f"{work}/target", f"{work}/checkpoint"
    compacted = []
    for p in range(4):  # one feed file per run (later revisions in the last two); compact after runs 1 and 3
        for name in os.listdir(f"{staged}/part{p:02d}"):
            if name.endswith(".parquet"):
                os.link(f"{staged}/part{p:02d}/{name}", f"{feed}/p{p:02d}-{name}")
        start_current_orders(spark, feed, target, checkpoint).awaitTermination()
        if p in (0, 2):
            compacted.append(compact_current_orders(spark, target))
            assert compact_current_orders(spark, target) is None  # nothing new since
    assert compacted[0] is not None and compacted[1] > compacted[0]
    got = read_current_orders(spark, target).select(*CURRENT_COLUMNS)
    expected = current_orders(read_table(spark, odd, "sales_orders")).select(*CURRENT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "compacted")


def test_compact_stream_orders_equals_batch(spark, odd):
    from churnmart.streaming.orders import compact_stream_orders
    got = compact_stream_orders(spark, odd)
    expected = current_orders(read_table(spark, odd, "sales_orders")).select(*CURRENT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "compact job")
