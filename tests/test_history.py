"""Jobs over several years: each against plain SQL, and the laws that tie them together."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnmart.operators import history, lapse_model
from churnmart.plans import history as jobs, reference_sql as ref
from helpers import assert_same_rows, duck, plan_of

CASES = {
    "churn_level_history": (jobs.churn_level_history, ref.CHURN_LEVEL_HISTORY_SQL),
    "churn_backtest": (jobs.churn_backtest, ref.CHURN_BACKTEST_SQL),
    "revenue_at_risk": (jobs.revenue_at_risk, ref.REVENUE_AT_RISK_SQL),
    "retention_call_list": (jobs.retention_call_list, ref.RETENTION_CALL_LIST_SQL),
    "cohort_retention": (jobs.cohort_retention, ref.COHORT_RETENTION_SQL),
    "customer_order_rhythm": (jobs.customer_order_rhythm, ref.CUSTOMER_ORDER_RHYTHM_SQL),
}


def rounded(rows):
    """Sums of doubles depend on their order in the last digits."""
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    expected = duck(root).execute(sql).fetchall()
    assert expected
    assert_same_rows(rounded(job(spark, root).collect()), rounded(expected), name)


def orders(spark, rows):
    """Made-up orders: id, customer, rep, date, amount."""
    return spark.createDataFrame([(i, c, r, dt.datetime.fromisoformat(d), Decimal(a)) for i, c, r, d, a in rows],
                                 "sales_order_id bigint, customer_id bigint, sales_person_id bigint, order_date timestamp_ntz, total_due decimal(19,4)")


def test_states_add_up_over_the_years(spark):
    rows = [(1, 1, None, "2015-06-01", 5), (2, 1, 7, "2020-12-31 23:59:59", 10), (3, 1, 7, "2022-01-01", 20), (4, 2, 7, "2023-05-05", 1)]
    states = history.customer_states(history.yearly_activity(orders(spark, rows)), 2019, 2022).orderBy("year").collect()
    assert [(s.customer_id, s.year, s.total_frequency, s.total_spent, s.year_orders, s.recency, s.pair_frequency) for s in states] == [
        (1, 2019, 1, 5, 0, (dt.date(2020, 1, 1) - dt.date(2015, 6, 1)).days, 1), (1, 2020, 2, 15, 1, 1, 1), (1, 2021, 2, 15, 0, 366, 1),
        (1, 2022, 3, 35, 1, 365, 2)]


def test_rhythm_counts_days_not_orders(spark):
    rows = [(1, 1, 7, "2024-01-01 08:00:00", 1), (2, 1, 7, "2024-01-01 20:00:00", 1), (3, 1, 7, "2024-01-11", 1), (4, 1, 7, "2024-01-31", 1),
            (5, 2, 7, "2024-01-01", 1), (6, 2, 7, "2024-01-01 01:00:00", 1), (7, 1, 7, "2024-03-01", 1)]
    row, = history.order_rhythm(orders(spark, rows), dt.date(2024, 3, 1)).collect()
    assert tuple(row) == (1, 3, 15.0, 20, dt.date(2024, 1, 31), 30, 2.0)


def test_jobs_on_no_orders(spark):
    none = orders(spark, []).withColumn("revision_number", F.lit(1))
    activity = history.yearly_activity(none)
    assert history.year_end_scores(activity, 2019, 2020).count() == 0
    assert history.cohort_retention(none).count() == history.order_rhythm(none, dt.date(2024, 1, 1)).count() == 0
    states = history.customer_states(activity, 2019, 2020).withColumn("lapsed", F.lit(True))
    known = history.customer_states(history.yearly_activity(orders(spark, [(1, 1, 7, "2019-01-01", 1)])), 2019, 2019)
    assert [r.probability for r in lapse_model.lapse_probability(states, known).collect()] == [0.5]


def test_lapses_are_foreseen(spark, sf001):
    rows = jobs.predict_lapsed_customers(spark, sf001).collect()
    gone, stayed = [[r.probability for r in rows if r.lapsed is kind] for kind in (True, False)]
    won = sum((g > s) + (g == s) / 2 for g in gone for s in stayed)
    assert won >= 0.75 * len(gone) * len(stayed)
    assert abs(sum(gone + stayed) / len(rows) - len(gone) / len(rows)) <= 0.05
    assert sorted(rows) == sorted(jobs.predict_lapsed_customers(spark, sf001).collect())


def test_later_orders_do_not_change_the_forecast(spark, sf001, tmp_path):
    later = F.col("order_date") >= F.lit(dt.date(2024, 1, 1))
    orders_now = jobs._current(spark, sf001)
    orders_now.filter(~later).write.parquet(str(tmp_path / "sales_orders.parquet"))
    full, cut = ({r.customer_id: r.probability for r in jobs.predict_lapsed_customers(spark, root).collect()} for root in (sf001, str(tmp_path)))
    assert full == cut


def test_cells_to_learn_from_are_not_counted_in_one_task(spark, monkeypatch):
    states = spark.createDataFrame([(i, 10 * i, 2 + i, 1, 400 + 10 * i, i % 2 == 0) for i in range(40)],
                                   "customer_id long, recency long, total_frequency long, year_orders long, first_age long, lapsed boolean")
    plans, cache = [], type(states).cache
    monkeypatch.setattr(type(states), "cache", lambda df: plans.append(plan_of(df)) or cache(df))
    assert all(0 <= r.probability <= 1 for r in lapse_model.lapse_probability(states, states).collect())
    assert plans and "Coalesce 1" not in plans[0]
