"""Load and refresh laws of the warehouse jobs on the sf0.01 tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from churnmart.plans import feed, warehouse
from churnmart.sources.schemas import WAREHOUSE_SCHEMAS
from churnmart.sources.warehouse import Warehouse
from helpers import assert_same_rows, duck


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_full_load_counts_and_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    counts = {r["table_name"]: r["row_count"] for r in warehouse.full_load(spark, sf001, root).collect()}
    con = duck(sf001)
    assert counts["dim_churn_ratio"] == 10000 and counts["dim_churn_score"] == 10
    assert counts["dim_date"] == 2192
    assert counts["dim_sales_person"] == con.execute(
        "SELECT count(DISTINCT (customer_id, coalesce(sales_person_id, -1))) FROM sales_orders").fetchone()[0]
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    first = {t: _rows(wh.read(t)) for t in warehouse.LOAD_ORDER}
    warehouse.full_load(spark, sf001, root)
    assert wh.versions("fact_customer_churn") == [1, 2]
    for t in warehouse.LOAD_ORDER:
        assert_same_rows(_rows(wh.read(t)), first[t], t)
    fact_ids = sorted(r[0] for r in wh.read("fact_customer_churn").select("fact_id").collect())
    assert fact_ids == list(range(1, len(fact_ids) + 1))


def test_refresh_twice_changes_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.refresh_warehouse(spark, sf001, root, load_previous=True)
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    once = {t: _rows(wh.read(t)) for t in warehouse.LOAD_ORDER}
    warehouse.refresh_warehouse(spark, sf001, root)
    for t in warehouse.LOAD_ORDER:
        assert_same_rows(_rows(wh.read(t)), once[t], t)
    fact = wh.read("fact_customer_churn")
    assert fact.select("sales_order_id").distinct().count() == fact.count()


def test_appended_facts_follow_the_loaded_maximum(spark, sf001):
    new = warehouse.append_new_facts(spark, sf001).orderBy("sales_order_id").collect()
    ids = [r["fact_id"] for r in new]
    assert ids == sorted(ids) and ids == list(range(ids[0], ids[0] + len(ids)))
    assert any(r["date_id"] is not None and r["date_id"] > 1826 for r in new)


def test_refresh_keeps_the_stored_calendar_start(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.full_load(spark, sf001, root, start=dt.date(2018, 1, 1))
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    before = {r["sales_order_id"]: r["date_id"] for r in wh.read("fact_customer_churn").collect()}
    warehouse.refresh_warehouse(spark, sf001, root)
    after = {r["sales_order_id"]: r["date_id"] for r in wh.read("fact_customer_churn").collect()}
    assert before and all(after[order] == day for order, day in before.items())


def test_single_refresh_steps_write_the_stored_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.full_load(spark, sf001, root)
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    for step, table in ((warehouse.refresh_score_bands, "dim_recency_score"), (warehouse.merge_dim_customer, "dim_customer"),
                        (warehouse.refresh_churn_ratio_grid, "dim_churn_ratio")):
        rows = _rows(wh.read(table))
        step(spark, sf001, warehouse=root)
        assert wh.versions(table) == [1, 2]
        assert_same_rows(_rows(wh.read(table)), rows, table)
    assert warehouse.list_facts(spark, "/no/such/folder", warehouse=root).count() == wh.read("fact_customer_churn").count()


def test_purge_keeps_all_versions_of_lower_ids(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/sales_orders.parquet")
    cut = orders.agg(F.min("sales_order_id")).first()[0] + 50
    assert feed.purge_orders(spark, sf001, cut).count() == orders.filter(F.col("sales_order_id") < cut).count()


def test_generated_orders_have_no_gaps(spark, sf001):
    root = tempfile.mkdtemp(prefix="orders-") + "/sales_orders"
    assert feed.sample_order_batch(spark, sf001, n=60, target=root).count() == 60
    written = spark.read.parquet(root)
    for column in ("territory_id", "bill_to_address_id", "ship_to_address_id", "rowguid"):
        assert written.filter(F.col(column).isNull()).count() == 0


def test_ingest_laws(spark, odd):
    out = feed.ingest_sales_orders(spark, odd)
    assert out.select("sales_order_id").distinct().count() == out.count()
    quarantine = spark.read.parquet(out.inputFiles()[0].rsplit("/current_orders", 1)[0] + "/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_key_stats_together_equal_separately(spark):
    from churnmart.operators.constraints import key_stats, key_stats_many
    a = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 3), (None, 3), (4, 4)], "k int, j int")
    b = spark.createDataFrame([(i % 5,) for i in range(23)], "k int")
    empty = spark.createDataFrame([], "k int")
    checks = {"a": (a, ["k", "j"]), "a_k": (a, ["k"]), "b": (b, ["k"]), "empty": (empty, ["k"])}
    many = key_stats_many(checks)
    for label, (df, keys) in checks.items():
        assert many[label] == key_stats(df, keys), label
    assert many["a"] == (2, 3, 6) and many["empty"] == (0, 0, 0)


def test_rejected_load_commits_no_table(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.full_load(spark, sf001, root)
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    build = warehouse.build_star(spark, sf001)
    frames = {t: build.table(t) for t in warehouse.LOAD_ORDER}
    # A repeated customer row breaks the dimension key; the other nine tables are fine.
    frames["dim_customer"] = frames["dim_customer"].unionByName(frames["dim_customer"].limit(1))
    try:
        wh.write_many(frames, check=warehouse._key_check)
        raise AssertionError("the load should have been stopped")
    except warehouse.constraints.ConstraintViolation as err:
        assert "dim_customer unique(customer_id)=1" in str(err)
    for t in warehouse.LOAD_ORDER:
        assert wh.versions(t) == [1], t
        assert wh.versions(t, committed=False) == [1, 2], t


def test_create_warehouse_recreates_empty_typed_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse.full_load(spark, sf001, root)
    rows = warehouse.create_warehouse(spark, sf001, root).collect()
    assert [r["table_name"] for r in rows] == list(warehouse.LOAD_ORDER)
    wh = Warehouse(spark, root, WAREHOUSE_SCHEMAS)
    for r in rows:
        assert r["row_count"] == 0 and wh.read(r["table_name"]).count() == 0
        assert r["table_schema"] == WAREHOUSE_SCHEMAS[r["table_name"]].simpleString()
        assert wh.versions(r["table_name"]) == [1, 2]
