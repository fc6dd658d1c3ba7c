"""Measures kept from batches equal those computed from all orders, after every batch."""

import datetime as dt
import tempfile

from pyspark.sql import Window, functions as F

from churnmart.functions.orders import current_orders
from churnmart.operators import metrics
from churnmart.operators.scoring import ChurnScoring
from churnmart.plans.running_measures import stored_bands, stored_measures, update_customer_measures
from helpers import assert_same_rows

AS_OF = dt.date(2025, 1, 1)
NAMES = ("customer_id", "total_frequency", "total_spent", "last_order_date")


def check(spark, store, orders):
    current = current_orders(orders)
    want = metrics.customer_metrics(current, AS_OF).select(*NAMES)
    assert_same_rows(stored_measures(spark, store, "customer_measures").select(*NAMES).collect(), want.collect(), "customers")
    assert_same_rows(stored_measures(spark, store, "pair_measures").collect(), metrics.rep_frequency(current).collect(), "pairs")
    assert stored_bands(spark, store, AS_OF) == ChurnScoring(orders, AS_OF).bands


def test_batches_with_corrections_equal_a_full_computation(spark, odd):
    orders = spark.read.parquet(f"{odd}/sales_orders.parquet")
    store = tempfile.mkdtemp(prefix="measures-")
    first = orders.filter(F.col("modified_date") < "2023-06-01")
    assert update_customer_measures(spark, first, store).filter("total_frequency_before is not null").count() == 0
    check(spark, store, first)
    # Made-up corrections: the latest orders of some customers move to another customer, rep or earlier day.
    newest = F.max("order_date").over(Window.partitionBy("customer_id"))
    last = current_orders(first).withColumn("newest", newest).filter((F.col("order_date") == F.col("newest")) & (F.col("sales_order_id") % 3 == 0))
    moved = last.drop("newest").withColumn("revision_number", F.col("revision_number") + 50).withColumn(
        "customer_id", F.when(F.col("sales_order_id") % 2 == 0, F.lit(-7)).otherwise(F.col("customer_id"))).withColumn(
        "order_date", F.col("order_date") - F.expr("INTERVAL 900 DAYS")).withColumn("sales_person_id", F.lit(3).cast("bigint"))
    rest = orders.filter(F.col("modified_date") >= "2023-06-01")
    listed = update_customer_measures(spark, moved.unionByName(rest.filter("sales_order_id % 2 = 0")), store)
    assert listed.filter("customer_id = -7 and total_frequency_before is null").count() == 1
    assert listed.filter("total_frequency_after is null").count() > 0
    update_customer_measures(spark, rest, store)
    check(spark, store, orders.unionByName(moved))
    assert update_customer_measures(spark, orders.unionByName(moved), store).count() == 0
