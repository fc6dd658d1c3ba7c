"""Calendar rows generated from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar(spark: SparkSession, start: dt.date, end: dt.date, first_id: int = 1) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (empty if end < start).

    ``date_id`` counts days from ``start`` plus ``first_id``. Days come from
    ``spark.range``, so the calendar is generated in parallel, not on the driver.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.createDataFrame([], "date_id bigint, day int, month int, year int, quarter int")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(0, days, numPartitions=max(1, min(64, days // 100000 + 1)))
            .select((F.col("id") + F.lit(first_id)).cast("bigint").alias("date_id"), d.alias("_d"))
            .select("date_id",
                    F.dayofmonth("_d").alias("day"), F.month("_d").alias("month"),
                    F.year("_d").alias("year"), F.quarter("_d").alias("quarter")))


def order_span(orders: DataFrame, least_share: float = 0.01) -> tuple[dt.date, dt.date]:
    """First and last day of the years that hold orders.

    Years with less than ``least_share`` of the dated orders are typing errors.
    Without orders the span ends before it starts.
    """
    years = {r[0]: r[1] for r in orders.filter(F.col("order_date").isNotNull()).groupBy(F.year("order_date")).count()
             .orderBy(F.desc("count")).limit(int(1 / least_share)).collect()}
    total = sum(years.values())
    real = [y for y, n in years.items() if n >= least_share * total]
    return (dt.date(min(real), 1, 1), dt.date(max(real), 12, 31)) if real else (dt.date(2000, 1, 1), dt.date(1999, 12, 31))


def first_day(calendar_rows: DataFrame) -> dt.date | None:
    """The day that has date id 1 in a stored calendar (None if it is empty)."""
    row = calendar_rows.agg(F.min_by(F.struct("date_id", "year", "month", "day"), "date_id")).first()[0]
    return dt.date(row["year"], row["month"], row["day"]) - dt.timedelta(days=row["date_id"] - 1) if row else None


def date_id_of(ts: Column, start: dt.date) -> Column:
    """Calendar id of a timestamp's date: days since ``start`` plus one."""
    return (F.datediff(F.to_date(ts), F.lit(start)) + 1).cast("bigint")


def in_calendar(ts: Column, start: dt.date, end: dt.date) -> Column:
    """True when the timestamp's date lies in [start, end]."""
    d = F.to_date(ts)
    return (d >= F.lit(start)) & (d <= F.lit(end))
