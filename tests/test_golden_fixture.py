"""A 16-order fixture whose bands, scores, ratios and fact ids were worked out by hand.

The customers, reps and orders below are made up for the test. as_of is
2015-01-10 and the calendar 2011-01-01..2014-12-31; customer 6 has no
person, customer 9 no orders, and customer 3 and rep 902 no middle name.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnmart.operators import refresh, star
from churnmart.operators.scoring import ChurnScoring
from churnmart.sources.schemas import SOURCE_SCHEMAS
from helpers import plan_of

AS_OF = dt.date(2015, 1, 10)
START, END = dt.date(2011, 1, 1), dt.date(2014, 12, 31)

# order id, customer, rep, date, total due
ORDERS = [
    (1, 1, 901, "2011-06-01", "1000.0000"), (2, 1, 901, "2012-06-01", "2000.0000"),
    (3, 1, 901, "2013-12-31", "3000.0000"), (4, 1, 901, "2014-12-30", "2000.0000"),
    (5, 1, 901, "2014-12-30", "2000.0000"), (6, 2, None, "2013-03-15", "100.1250"),
    (7, 2, None, "2014-09-30", "200.0000"), (8, 2, 902, "2014-06-30", "300.0000"),
    (9, 3, 902, "2012-02-29", "50.0000"), (10, 4, None, "2014-03-31", "4000.0000"),
    (11, 4, 901, "2013-01-10", "500.0000"), (12, 5, None, "2013-12-31", "750.0000"),
    (13, 6, 902, "2014-01-15", "1200.0000"), (14, 7, None, "2015-01-02", "80.0000"),
    (15, 8, 902, "2012-08-01", "2500.0000"), (16, 8, 902, "2014-05-20", "2500.0000"),
]
# Expected per order: recency, (frequency, recency, spend, rep) scores, ratio, churn score.
EXPECTED = {
    1: (11, (10, 10, 10, 10), "1.000", 10), 2: (11, (10, 10, 10, 10), "1.000", 10),
    3: (11, (10, 10, 10, 10), "1.000", 10), 4: (11, (10, 10, 10, 10), "1.000", 10),
    5: (11, (10, 10, 10, 10), "1.000", 10), 6: (102, (6, 10, 1, 3), "0.500", 5),
    7: (102, (6, 10, 1, 3), "0.500", 5), 8: (102, (6, 10, 1, 1), "0.450", 3),
    9: (1046, (1, 1, 1, 1), "0.100", 1), 10: (285, (3, 9, 5, 1), "0.450", 3),
    11: (285, (3, 9, 5, 1), "0.450", 3), 12: (375, (1, 8, 1, 1), "0.275", 1),
    13: (360, (1, 8, 1, 1), "0.275", 1), 14: (8, (1, 10, 1, 1), "0.325", 1),
    15: (235, (3, 9, 5, 3), "0.500", 5), 16: (235, (3, 9, 5, 3), "0.500", 5),
}
EDGES = {
    "frequency": ["1.00", "1.40", "1.80", "2.20", "2.60", "3.00", "3.40", "3.80", "4.20", "4.60", "6.00"],
    "recency": ["8.00", "196.40", "290.80", "385.20", "479.60", "574.00", "668.40", "762.80", "857.20",
                "951.60", "1320.00"],
    "spend": ["50.0000", "1540.1125", "2480.1000", "3420.0875", "4360.0750", "5300.0625", "6240.0500",
              "7180.0375", "8120.0250", "9060.0125", "10001.0000"],
    "rep_frequency": ["1.00", "1.40", "1.80", "2.20", "2.60", "3.00", "3.40", "3.80", "4.20", "4.60", "6.00"],
}


@pytest.fixture(scope="module")
def fixture(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    rows = []
    for oid, cust, rep, day, total in ORDERS:
        d = ts(day)
        rows.append((oid, 1, d, d, d, 5, rep is None, cust, rep, 1, 1, 1, 1, None, Decimal(total), Decimal(0),
                     Decimal(0), Decimal(total), None, f"guid-{oid}", d))
    orders = spark.createDataFrame(rows, SOURCE_SCHEMAS["sales_orders"])
    customers = spark.createDataFrame(
        [(c, None if c == 6 else 100 + c, None, 1, f"AC{c}", f"g{c}", ts("2010-01-01")) for c in range(1, 10)],
        SOURCE_SCHEMAS["customers"])
    people = [(100 + c, "IN", None, f"First{c}", None if c == 3 else "M", f"Last{c}", None, 0, ts("2010-01-01"))
              for c in range(1, 10) if c != 6]
    people += [(901, "SP", None, "Rep", "A", "One", None, 0, ts("2010-01-01")),
               (902, "SP", None, "Rep", None, "Two", None, 0, ts("2010-01-01"))]
    persons = spark.createDataFrame(people, SOURCE_SCHEMAS["persons"])
    return ChurnScoring(orders, AS_OF), customers, persons


def test_band_edges(fixture):
    sc, _, _ = fixture
    for band, edges in EDGES.items():
        got = getattr(sc.bands, band)
        if band == "recency":
            lower = [edges[10 - s] for s in range(1, 11)]
            upper = [edges[11 - s] for s in range(1, 11)]
        else:
            lower, upper = edges[:10], edges[1:]
        assert [str(v) for v in got.lower] == lower, band
        assert [str(v) for v in got.upper] == upper, band


def test_order_scores_ratios_and_churn_scores(fixture):
    sc, _, _ = fixture
    rows = {r["sales_order_id"]: r for r in sc.order_scores().collect()}
    assert len(rows) == 16
    for oid, (recency, scores, ratio, churn) in EXPECTED.items():
        r = rows[oid]
        assert r["recency"] == recency, oid
        got = (r["total_frequency_score"], r["recency_score"], r["total_spent_score"],
               r["sales_person_frequency_score"])
        assert got == scores, oid
        assert r["churn_ratio"] == Decimal(ratio), oid
        assert r["churn_score"] == churn, oid


def test_order_scores_shuffle_the_orders_once(spark, fixture):
    sc, _, _ = fixture
    columns = ("sales_order_id", "recency", "total_spent", "sales_person_frequency", "churn_ratio", "churn_score")
    expected = sorted(sc.order_scores().select(*columns).collect())
    changed = {"churnmart.broadcastRows": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        scored = sc.order_scores().select(*columns)
        plan, found = plan_of(scored), sorted(scored.collect())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert found == expected
    assert len([line for line in plan.splitlines() if "SortMergeJoin" in line and "_salt" in line]) == 1


def test_dimensions_and_fact(fixture):
    sc, customers, persons = fixture
    assert star.dim_customer(sc, customers, persons).count() == 7
    reps = star.dim_sales_person(sc, persons).collect()
    assert len(reps) == 10
    assert {(r["sales_person_id"], r["middle_name"]) for r in reps if r["sales_person_id"] != -1} == \
        {(901, "A"), (902, "Unknown")}
    fact = star.fact_customer_churn(sc, customers, persons, START, END).orderBy("fact_id").collect()
    assert [r["sales_order_id"] for r in fact] == [1, 9, 2, 15, 11, 6, 3, 12, 10, 16, 8, 7, 4, 5]
    assert [r["fact_id"] for r in fact] == list(range(1, 15))
    by_order = {r["sales_order_id"]: r for r in fact}
    assert by_order[12]["churn_ratio"] == Decimal("0.28")
    assert by_order[12]["churn_score"] == 1
    assert by_order[6]["total_due"] == Decimal("100.13")


def test_facts_without_numbers_are_those_of_the_fact_table(fixture):
    sc, customers, persons = fixture
    numbered = star.fact_customer_churn(sc, customers, persons, START, END).drop("fact_id")
    found = star.unnumbered_facts(sc, customers, persons, START, END).select(*numbered.columns)
    assert sorted(found.collect(), key=str) == sorted(numbered.collect(), key=str)


def test_one_join_finds_changed_and_new_facts(fixture):
    sc, customers, persons = fixture
    fact = star.fact_customer_churn(sc, customers, persons, START, END)
    # Order 1 is not loaded yet, and order 3 was loaded with another amount.
    stored = fact.filter("sales_order_id != 1").withColumn(
        "total_due", F.when(F.col("sales_order_id") == 3, F.lit(1)).otherwise(F.col("total_due")).cast("decimal(20,2)"))
    fresh = star.scored_fact_rows(sc, customers, persons, START, END)
    found = {r["sales_order_id"]: r for r in refresh.changed_or_new_facts(stored, fresh, compare_rounded=True).collect()}
    assert sorted(found) == [1, 3]
    assert found[1]["fact_id"] is None and found[1]["before"] is None
    assert found[3]["fact_id"] is not None and found[3]["before"]["total_due"] == 1 and found[3]["total_due"] == 3000
