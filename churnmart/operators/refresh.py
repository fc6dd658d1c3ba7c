"""Refresh steps: band limits, calendar extension, changed and new facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.calendar import calendar, date_id_of, in_calendar
from churnmart.functions.ranking import exact_rank
from churnmart.operators.merge import differs, update_by_key
from churnmart.operators.star import FACT_COLUMNS, stored_fact_columns
from churnmart.session import materialize
from churnmart.sources.schemas import AMOUNT


def refresh_band_limits(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """New limits for a stored band table, matched by score; ids kept, no rows added."""
    return update_by_key(target, fresh.select("score", "lower_limit", "upper_limit"), ["score"],
                         ["lower_limit", "upper_limit"])


def refresh_ratio_grid(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """New ratios for a stored grid, matched on the four scores; ids kept."""
    keys = ["total_frequency_score", "recency_score", "total_spent_score", "sales_person_freq_score"]
    return update_by_key(target, fresh.select(*keys, "churn_ratio"), keys, ["churn_ratio"])


def refresh_churn_bands(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """New limits and levels for stored churn score bands, matched by churn score."""
    return update_by_key(target, fresh, ["churn_score"], ["lower_limit", "upper_limit", "churn_level"])


def extend_dim_date(dim: DataFrame, latest: dt.datetime | dt.date | None) -> DataFrame:
    """Days after the calendar's last day through 31 December of ``latest``'s year.

    Returns only the new rows; ids continue from the last id. The last day is
    rebuilt from the parts of the row with the highest id. An empty calendar
    gets nothing, and nothing is back-filled.
    """
    spark = dim.sparkSession
    last = dim.orderBy(F.col("date_id").desc()).limit(1).collect()
    empty = dim.limit(0)
    if not last or latest is None:
        return empty
    row = last[0]
    last_day = dt.date(row["year"], row["month"], row["day"])
    end = dt.date(latest.year, 12, 31)
    if end <= last_day:
        return empty
    return calendar(spark, last_day + dt.timedelta(days=1), end, first_id=int(row["date_id"]) + 1)


AMOUNT_PAIRS = (("sub_total", "sub_total"), ("tax", "tax_amt"), ("freight", "freight"),
                ("total_due", "total_due"))


# What a rewritten fact's earlier values are kept of.
BEFORE_COLUMNS = ("date_id", "customer_id", "sales_person_id", *[stored for stored, _ in AMOUNT_PAIRS], "churn_ratio")


def _change(old: Callable[[str], Column], new: Callable[[str], Column], compare_rounded: bool) -> Column:
    """Whether a fact's stored values differ from the fresh ones of its order."""
    compared = [(c, new(c)) for c in ("date_id", "customer_id", "sales_person_id")]
    compared += [(dst, new(src).cast(AMOUNT) if compare_rounded else new(src)) for dst, src in AMOUNT_PAIRS]
    return reduce(lambda a, b: a | b, [differs(old(c), value) for c, value in compared])


def update_changed_facts(fact: DataFrame, fresh: DataFrame, compare_rounded: bool = False) -> DataFrame:
    """Rewrite facts whose date, customer, rep or amounts changed, keeping their ids.

    ``fresh`` is scored order rows (four-decimal amounts) that have a date id.
    By default stored two-decimal amounts are compared with the fresh
    four-decimal ones, so sub-cent digits count as a change; with
    ``compare_rounded`` the fresh amounts are rounded first. Scores are not
    part of the test, so unchanged orders keep their old scores. Returns the
    whole fact.
    """
    columns = [c for c in FACT_COLUMNS if c not in ("fact_id", "sales_order_id")]
    raw = ("date_id", "customer_id", "sales_person_id", *[src for _, src in AMOUNT_PAIRS])
    rows = stored_fact_columns(fresh.filter(F.col("date_id").isNotNull()), F.struct(*raw).alias("_raw")).select(
        "sales_order_id", F.struct(*columns).alias("_new"), "_raw")
    # One join finds the changes and brings the new values.
    joined = fact.join(rows, "sales_order_id", "left").withColumn(
        "_changed", _change(F.col, lambda c: F.col("_raw")[c], compare_rounded))
    return joined.select(*[F.when(F.col("_changed"), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in columns
                           else F.col(c) for c in FACT_COLUMNS])


def changed_or_new_orders(fact: DataFrame, orders: DataFrame, compare_rounded: bool = False) -> DataFrame:
    """The current orders whose facts ``update_changed_facts`` rewrites, and those that ``fact`` lacks.

    Scores are not part of the test, so only the orders found need to be
    scored. They keep their columns, among them ``date_id``, and get the id of
    their fact (null for new ones) and BEFORE_COLUMNS of its old row as struct
    ``before``. Orders without a date id change no fact.
    """
    old = fact.select("fact_id", "sales_order_id", F.struct(*BEFORE_COLUMNS).alias("before"))
    change = F.col("date_id").isNotNull() & _change(lambda c: F.col("before")[c], F.col, compare_rounded)
    return orders.join(old, "sales_order_id", "left").filter(F.col("fact_id").isNull() | change)


def fact_rows(scored: DataFrame) -> DataFrame:
    """The new fact rows of scored orders from ``changed_or_new_orders``, with ``before``."""
    return stored_fact_columns(scored, F.col("fact_id"), F.col("before")).select(*FACT_COLUMNS, "before")


def changed_or_new_facts(fact: DataFrame, fresh: DataFrame, compare_rounded: bool = False) -> DataFrame:
    """``changed_or_new_orders`` of orders that are scored already, as fact rows."""
    return fact_rows(changed_or_new_orders(fact, fresh, compare_rounded))


def append_new_facts(fact: DataFrame, fresh: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows for fresh orders absent from ``fact``, ids after its maximum in order-id order.

    Orders outside the calendar [start, end] are kept with a null date id.
    """
    new = (fresh.join(fact.select("sales_order_id"), "sales_order_id", "left_anti")
           .withColumn("date_id", F.when(in_calendar(F.col("order_date"), start, end),
                                         date_id_of(F.col("order_date"), start))))
    return number_new_facts(fact, materialize(stored_fact_columns(new)))


def number_new_facts(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with fact ids after the maximum of ``fact``, in order-id order."""
    max_id = fact.agg(F.max("fact_id")).first()[0] or 0
    return exact_rank(rows, ["sales_order_id"], rank_col="fact_id", start=int(max_id) + 1).select(*FACT_COLUMNS)
