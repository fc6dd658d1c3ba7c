"""Changes to a stored warehouse: what is written, and that the values equal those worked out independently.

All orders are those of the test tables; later versions of them are made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnmart.functions.orders import normalize_orders
from churnmart.operators import refresh
from churnmart.plans import warehouse
from churnmart.sources.schemas import WAREHOUSE_SCHEMAS
from churnmart.sources.warehouse import MOST_FOLDERS, Warehouse, part_of

TABLES = ("sales_orders", "customers", "persons")


def source(spark, root, orders):
    """A source folder with ``orders`` and the other tables of ``root``."""
    folder = tempfile.mkdtemp(prefix="source-")
    orders.write.parquet(f"{folder}/sales_orders.parquet")
    for table in TABLES[1:]:
        spark.read.parquet(f"{root}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def corrected(spark, sf001):
    """The orders before and after new ones arrived for 2024 and some of 2021 were corrected."""
    orders = spark.read.parquet(f"{sf001}/sales_orders.parquet")
    year = F.year("order_date")
    early = orders.filter(year < 2024)
    one = early.filter(year == 2021).filter(F.col("sales_order_id") % 7 == 0)
    newer = one.withColumn("revision_number", F.col("revision_number") + 10).withColumn(
        "total_due", (F.col("total_due") + 100).cast("decimal(19,4)"))
    return source(spark, sf001, early), source(spark, sf001, orders.filter(year <= 2024).unionByName(newer))


def test_append_leaves_the_files_of_other_years(spark, corrected):
    before, after = corrected
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.full_load(spark, before, root)
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    old, rows = wh.folders("fact_customer_churn"), wh.read("fact_customer_churn").count()
    new = warehouse.append_new_facts(spark, after, root)
    folders = wh.folders("fact_customer_churn")
    assert set(old) < set(folders) and {part_of(f) for f in set(folders) - set(old)} == {"2024", "undated"}
    assert wh.read("fact_customer_churn").count() == rows + new.count()
    assert warehouse.append_new_facts(spark, after, root).count() == 0


def test_corrections_rewrite_their_year_alone(spark, corrected):
    before, after = corrected
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.full_load(spark, before, root)
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    name = "fact_customer_churn"
    old = {r["fact_id"]: r for r in wh.read(name).collect()}
    folders = wh.folders(name)
    listed = {r["fact_id"]: r for r in warehouse.apply_order_corrections(spark, after, root, compare_rounded=True).collect()}
    assert {part_of(f) for f in set(folders) - set(wh.folders(name))} == {"2021"}
    fresh = {r["sales_order_id"]: r for r in warehouse.fact_customer_churn(spark, after).collect()}
    now = {r["fact_id"]: r for r in wh.read(name).collect()}
    assert listed and set(now) == set(old)
    for i, row in now.items():
        if i in listed:
            assert row["total_due"] == old[i]["total_due"] + Decimal(100) == listed[i]["total_due_after"]
            assert {**row.asDict(), "fact_id": 0} == {**fresh[row["sales_order_id"]].asDict(), "fact_id": 0}
        else:
            assert row == old[i]
    assert warehouse.apply_order_corrections(spark, after, root, compare_rounded=True).count() == 0


def test_parts_are_merged_when_they_have_many_folders(spark):
    schema = spark.createDataFrame([], "i int, y int").schema
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), {"t": schema})
    year = F.col("y").cast("string")
    wh.write("t", spark.createDataFrame([(0, 1), (1, 2)], schema))  # one folder: parts begin with the first change
    for i in range(2, MOST_FOLDERS + 4):
        wh.change_parts("t", spark.createDataFrame([(i, 1)], schema), year)
    assert sorted(r["i"] for r in wh.read("t").collect()) == list(range(MOST_FOLDERS + 4))
    assert len(wh.folders("t")) < MOST_FOLDERS
    wh.change_parts("t", spark.createDataFrame([(99, 3)], schema), year, replaced=["1"])
    assert sorted(r["i"] for r in wh.read("t").collect()) == [1, 99]
    with pytest.raises(ZeroDivisionError):
        wh.change_parts("t", spark.createDataFrame([(5, 1)], schema), year, check=lambda rows: 1 / 0)
    assert sorted(r["i"] for r in wh.read("t").collect()) == [1, 99]
    wh.change_parts("t", spark.createDataFrame([], schema), year, replaced=["2", "3"])
    assert wh.read("t").count() == 0


def test_tables_are_written_with_the_denser_compression(spark):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="dense-"))
    store.write("numbers", spark.range(10))
    assert all(".zstd." in name for name in store.read("numbers").inputFiles())


def test_orders_are_compared_with_facts_where_they_are_dealt_by_id(spark):
    feed = spark.createDataFrame([(i, 1, dt.datetime(2023, 5, i), 7, None, i) for i in (1, 2, 3, 4)],
                                 "sales_order_id long, revision_number int, order_date timestamp_ntz, customer_id long, sales_person_id long, amount int")
    amounts = [F.col("amount").cast("decimal(19,4)").alias(c) for c in ("sub_total", "tax_amt", "freight", "total_due")]
    orders = normalize_orders(feed.select("*", *amounts)).withColumn("date_id", F.when(F.col("sales_order_id") != 3, F.day("order_date").cast("long")))
    schema = WAREHOUSE_SCHEMAS["fact_customer_churn"]
    values = lambda i, due: {"fact_id": 10 + i, "date_id": i, "customer_id": 7, "sales_order_id": i, "sales_person_id": -1, "total_due": due,
                             "sub_total": i, "tax": i, "freight": i}
    facts = spark.createDataFrame([[None if (v := values(*row).get(c)) is None else Decimal(v) if c in ("total_due", "sub_total", "tax", "freight") else v
                                    for c in schema.fieldNames()] for row in ((1, 1), (2, 5), (3, 5))], schema)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many facts
    try:
        found = refresh.changed_or_new_orders(facts, orders)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Order 1 is unchanged, 3 has no date id, 4 is new.
    assert sorted((r["sales_order_id"], r["fact_id"]) for r in found.collect()) == [(2, 12), (4, None)]
    assert plan.count("Exchange hashpartitioning") == 2
