"""Properties of the building blocks on small frames built here, with odd rows (ties, nulls, repeats)."""

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from churnmart.functions.bands import Bands, QuartileLimits, equal_width_edges, quartile_limits, quartile_limits_many
from churnmart.functions.joins import lookup_join
from churnmart.functions.ranking import exact_rank, ntile_of_rank, value_at_rank
from churnmart.operators.constraints import ConstraintViolation, enforce, table_rules
from churnmart.operators.merge import overwrite_merge, type1_merge
from churnmart.operators.stores import apply_store_changes
from churnmart.sources.schemas import SOURCE_SCHEMAS


def test_exact_rank_matches_sort_for_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), i) for i in range(700)]  # many ties on the first key
    expected = {key: pos + 1 for pos, key in enumerate(sorted(rows))}
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
        got = exact_rank(df, ["a", "b"], ranges=40).collect()
        assert {(r["a"], r["b"]): r["rank"] for r in got} == expected


def test_exact_rank_start_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    assert sorted(r["rank"] for r in exact_rank(df, ["k"], start=101, ranges=2000).collect()) == \
        list(range(101, 111))


@pytest.mark.parametrize("k", [4, 10])
def test_ntile_formula_matches_sql_ntile(spark, k):
    con = duckdb.connect()
    for n in range(1, 60):
        expected = [r[0] for r in con.execute(
            f"SELECT ntile({k}) OVER (ORDER BY i) FROM range({n}) t(i) ORDER BY i").fetchall()]
        df = spark.range(1, n + 1).select(ntile_of_rank(F.col("id"), n, k).alias("t")).orderBy(F.col("t"))
        assert [r["t"] for r in df.collect()] == sorted(expected), n


def test_value_at_rank_with_many_ranges(spark):
    rnd = random.Random(5)
    values = [rnd.randint(-50, 50) for _ in range(500)] + [7] * 300  # one value on a third of the rows
    df = spark.createDataFrame([(v,) for v in values], "v int")
    ordered = sorted(values)
    for rank in (1, 2, 200, 400, 800):
        assert value_at_rank(df, "v", rank, rows_per_range=10) == ordered[rank - 1]
    assert value_at_rank(df, "v", 801) is None


def test_quartile_limits_together_equal_separately(spark):
    df = spark.createDataFrame([(i % 13, Decimal(i) / 7) for i in range(90)], "a int, b decimal(20,4)")
    many = quartile_limits_many({"a": (df, "a"), "b": (df, "b")})
    assert many["a"] == quartile_limits(df, "a")
    assert many["b"] == quartile_limits(df, "b")


def test_band_edge_cases(spark):
    empty = equal_width_edges(QuartileLimits(0, None, None, None), 2)
    assert empty == [None] * 11
    one = equal_width_edges(QuartileLimits(1, 5, None, 5), 2)
    assert one[0] == Decimal("5.00") and one[10] == Decimal("6.00") and one[1:10] == [None] * 9
    bands = Bands.from_edges(one)
    df = spark.createDataFrame([(5,)], "v int").select(bands.score(F.col("v")).alias("s"))
    assert df.first()["s"] is None  # one value: no band holds it
    same = equal_width_edges(QuartileLimits(3, 4, 4, 4), 2)
    scores = spark.createDataFrame([(4,), (4,), (4,)], "v int").select(
        Bands.from_edges(same).score(F.col("v")).alias("s")).collect()
    assert {r["s"] for r in scores} == {10}
    reversed_scores = spark.createDataFrame([(4,)], "v int").select(
        Bands.from_edges(same, reverse=True).score(F.col("v")).alias("s")).first()["s"]
    assert reversed_scores == 1


def test_salted_lookup_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)], "k int, id int")  # key 1 is hot
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 300)], "k int, v string")
    hot = spark.createDataFrame([(1,)], "k int")
    spark.conf.set("churnmart.broadcastRows", "0")
    try:
        salted = lookup_join(big, small, ["k"], "left", small_rows=300, hot=hot, salt_col="id", salt_buckets=8)
        got = sorted(tuple(r) for r in salted.select("k", "id", "v").collect())
    finally:
        spark.conf.unset("churnmart.broadcastRows")
    plain = sorted(tuple(r) for r in big.join(small, "k", "left").select("k", "id", "v").collect())
    assert got == plain


def test_rows_without_a_key_are_spread_in_a_shuffled_join(spark):
    big = spark.createDataFrame([(None if i % 3 == 0 else i, i) for i in range(3000)], "k int, id int")  # a third has no key
    small = spark.createDataFrame([(k, f"v{k}") for k in range(3000)], "k int, v string")
    changed = {"churnmart.broadcastRows": "0", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        joined = lookup_join(big, small, ["k"], "left", small_rows=3000, hot=spark.createDataFrame([(1,)], "k int"), salt_col="id")
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((r.id, r.v) for r in rows) == [(i, None if i % 3 == 0 else f"v{i}") for i in range(3000)]
    per_task = Counter(r.task for r in rows)
    assert len(per_task) > 1 and max(per_task.values()) < 2 * 3000 / len(per_task)


def test_type1_merge_semantics(spark):
    schema = "k int, a string, b int"
    target = spark.createDataFrame([(1, "x", 1), (2, "y", None), (3, "z", 3), (4, "w", 4)], schema)
    source = spark.createDataFrame([(1, "x", 1), (2, "y", 5), (3, "Z", 3), (5, "new", 0)], schema)
    merged = {r["k"]: tuple(r) for r in type1_merge(target, source, ["k"], ["a", "b"]).collect()}
    assert merged == {1: (1, "x", 1), 2: (2, "y", None), 3: (3, "Z", 3), 4: (4, "w", 4), 5: (5, "new", 0)}
    safe = {r["k"]: tuple(r) for r in type1_merge(target, source, ["k"], ["a", "b"], null_safe=True).collect()}
    assert safe[2] == (2, "y", 5)
    over = {r["k"]: tuple(r) for r in overwrite_merge(target, source, ["k"]).collect()}
    assert over[1] == (1, "x", 1) and over[4] == (4, "w", 4) and over[5] == (5, "new", 0) and len(over) == 5


def _fold_changes(stores, changes):
    """Brute-force sequential application of the store change feed."""
    state = {s[0]: {"name": s[1], "rep": s[2], "modified": s[5]} for s in stores}
    for change_id, store, kind, name, rep, at in sorted(changes, key=lambda c: (c[5], c[0])):
        if store in state:
            state[store]["name"] = name
            state[store]["modified"] = at
            if rep is not None:
                state[store]["rep"] = rep
        elif kind == "insert":
            state[store] = {"name": name, "rep": rep, "modified": at}
    return {k: (v["name"], v["rep"], v["modified"]) for k, v in state.items()}


def test_apply_store_changes_equals_sequential_fold(spark):
    t = lambda h: dt.datetime(2025, 1, 1, h)
    stores = [(1, "One", 10, None, "g1", t(0)), (2, "Two", None, None, "g2", t(0))]
    # Made-up change feed: renames, an insert of a new id, a rename before that insert, an insert of an
    # existing id, a rename of an unknown id and a rep-less rename.
    changes = [(1, 1, "rename", "One A", None, t(5)), (2, 1, "rename", "One B", 11, t(3)),
               (3, 3, "rename", "Early", 12, t(1)), (4, 3, "insert", "Three", None, t(2)),
               (5, 3, "rename", "Three B", None, t(4)), (6, 2, "insert", "Two B", 13, t(6)),
               (7, 9, "rename", "Ghost", 14, t(7)), (8, 4, "insert", "Four", 15, t(8))]
    got = apply_store_changes(spark.createDataFrame(stores, SOURCE_SCHEMAS["stores"]),
                              spark.createDataFrame(changes, SOURCE_SCHEMAS["store_changes"])).collect()
    assert {r["business_entity_id"]: (r["name"], r["sales_person_id"], r["modified_date"]) for r in got} == \
        _fold_changes(stores, changes)


def test_constraint_violation_stops_the_load(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "k int, v int")
    report = table_rules("t", df, ["k"])
    counts = {r["rule"]: r["violations"] for r in report.collect()}
    assert counts == {"unique": 1, "not_null": 1}
    with pytest.raises(ConstraintViolation):
        enforce(report)
