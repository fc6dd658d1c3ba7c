"""How customers stood at the end of each year, and what they did afterwards.

The orders are read once, to one row per customer, rep and calendar year. The
state of every year-end is a sum of those rows, so many years cost hardly more
than one, and a customer with a third of all orders is still a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from churnmart.functions.bands import limits_of_counts
from churnmart.functions.orders import rep_or_unknown
from churnmart.operators.scoring import ScoreBands, bands_of_limits, churn_level, default_churn_bands, ratio_of
from churnmart.session import materialize

SPEND = DecimalType(29, 4)
#: The measures that score bands are taken from: their columns in a year-end state, and types.
CUSTOMER_MEASURES = {"frequency": ("total_frequency", LongType()), "recency": ("recency", IntegerType()),
                     "spend": ("total_spent", SPEND), "first_age": ("first_age", IntegerType())}


def yearly_activity(current: DataFrame) -> DataFrame:
    """Per customer, rep (missing: -1) and calendar year: orders, spend, first date and latest order."""
    return (current.groupBy("customer_id", rep_or_unknown().alias("sales_person_id"), F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("spent"), F.min("order_date").alias("first_date"),
                 F.max(F.struct("order_date", "sales_order_id")).alias("latest")))


def _pair_states(activity: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``activity`` summed up to the end of each year; earlier orders count from ``first_year`` on."""
    years = F.sequence(F.greatest("order_year", F.lit(first_year)), F.lit(last_year))
    return (activity.filter(F.col("order_year") <= last_year).withColumn("year", F.explode(years))
            .groupBy("customer_id", "sales_person_id", "year")
            .agg(F.sum("orders").alias("pair_frequency"), F.sum("spent").alias("spent"), F.min("first_date").alias("first_date"),
                 F.max("latest").alias("latest"),
                 F.sum(F.when(F.col("order_year") == F.col("year"), F.col("orders")).otherwise(0)).alias("year_orders")))


def _customer_states(pairs: DataFrame) -> DataFrame:
    """One row per customer and year-end, with the order count of the pair that has its latest order."""
    as_of = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    return (pairs.groupBy("customer_id", "year")
            .agg(F.sum("pair_frequency").alias("total_frequency"), F.sum("spent").cast(SPEND).alias("total_spent"),
                 F.sum("year_orders").alias("year_orders"), F.min("first_date").alias("_first"),
                 F.max(F.struct("latest", "pair_frequency")).alias("_last"))
            .select("customer_id", "year", "total_frequency", "total_spent", "year_orders",
                    F.datediff(as_of, F.to_date("_last.latest.order_date")).alias("recency"),
                    F.datediff(as_of, F.to_date("_first")).alias("first_age"),
                    F.col("_last.pair_frequency").alias("pair_frequency")))


def customer_states(activity: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Measures of each customer at the end of each year from its first order on."""
    return _customer_states(_pair_states(activity, first_year, last_year))


def _bands(pairs: DataFrame, states: DataFrame, years: range) -> dict[int, ScoreBands]:
    """The score bands of every year-end, from one table of how often each value occurs."""
    def tagged(name: str, column: str) -> Column:
        return F.struct(F.lit(name).alias("name"), F.col(column).cast("decimal(38,4)").alias("value"))

    values = states.select("year", F.inline(F.array(*[tagged(name, column) for name, (column, _) in CUSTOMER_MEASURES.items()])))
    values = values.unionByName(pairs.select("year", F.inline(F.array(tagged("rep_frequency", "pair_frequency")))))
    counts = values.groupBy(F.concat_ws(" ", "year", "name").alias("measure"), "value").agg(F.count(F.lit(1)).alias("n"))
    types = {name: kind for name, (_, kind) in CUSTOMER_MEASURES.items()} | {"rep_frequency": LongType()}
    limits = limits_of_counts(materialize(counts, "values"), {f"{year} {name}": kind for year in years for name, kind in types.items()})
    return {year: bands_of_limits({name: limits[f"{year} {name}"] for name in types}) for year in years}


def year_end_scores(activity: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Churn ratio, score and level of each customer's latest order at the end of each year.

    Bands are those of the orders up to that day, measured as of the day
    after. A customer has a row for every year from its first order on.
    """
    years = range(first_year, last_year + 1)
    pairs = materialize(_pair_states(activity, first_year, last_year), "pair-states")
    states = materialize(_customer_states(pairs), "customer-states")
    bands = _bands(pairs, states, years)

    def score(kind: str, column: str) -> Column:
        return F.coalesce(*[F.when(F.col("year") == year, getattr(bands[year], kind).score(F.col(column))) for year in years])

    ratio = ratio_of(score("frequency", "total_frequency"), score("recency", "recency"), score("spend", "total_spent"),
                     score("rep_frequency", "pair_frequency"))
    return (states.select("customer_id", "year", ratio.alias("churn_ratio"))
            .withColumn("churn_score", default_churn_bands(activity.sparkSession).score(F.col("churn_ratio")))
            .withColumn("churn_level", churn_level(F.col("churn_score"))))


def yearly_spend(activity: DataFrame) -> DataFrame:
    """Spend of each customer in each calendar year with an order."""
    return activity.groupBy("customer_id", F.col("order_year").alias("year")).agg(F.sum("spent").cast("decimal(38,4)").alias("spend"))


def lapse_backtest(scores: DataFrame, activity: DataFrame) -> DataFrame:
    """Per year-end and churn ratio: customers, those without an order in the next year, and what the others spent."""
    following = yearly_spend(activity).select("customer_id", (F.col("year") - 1).alias("year"), F.col("spend").alias("_next"))
    return (scores.join(following, ["customer_id", "year"], "left")
            .groupBy("year", "churn_ratio", "churn_level")
            .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("_next").isNull(), 1)).alias("lapsed"),
                 F.coalesce(F.sum("_next"), F.lit(0)).cast("decimal(38,4)").alias("next_year_spend"))
            .select("year", "churn_ratio", "churn_level", "customers", "lapsed",
                    (F.col("lapsed") / F.col("customers")).alias("lapsed_share"), "next_year_spend"))


def cohort_retention(current: DataFrame) -> DataFrame:
    """Per quarter of first order and quarters since: customers still buying, and their spend."""
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    per_customer = current.groupBy("customer_id", quarter.alias("_quarter")).agg(F.sum("total_due").alias("_spent"))
    # A customer has at most one row a quarter here, and a cohort at most one row a quarter below.
    cohort = F.min("_quarter").over(Window.partitionBy("customer_id"))
    cells = (per_customer.withColumn("_cohort", cohort)
             .groupBy("_cohort", (F.col("_quarter") - F.col("_cohort")).alias("quarters_since"))
             .agg(F.count(F.lit(1)).alias("active"), F.sum("_spent").cast("decimal(38,4)").alias("total_due")))
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("active"))).over(Window.partitionBy("_cohort"))
    return cells.withColumn("customers", size).select(
        F.floor(F.col("_cohort") / 4).cast("int").alias("cohort_year"), (F.col("_cohort") % 4 + 1).alias("cohort_quarter"),
        "quarters_since", "customers", "active", (F.col("active") / F.col("customers")).alias("active_share"), "total_due")


def order_rhythm(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Median and longest gap between a customer's order days before ``as_of``, and the present silence in such gaps.

    Customers with fewer than two order days have no gap and no row.
    """
    days = (current.filter(F.col("order_date") < F.lit(as_of))
            .select("customer_id", F.to_date("order_date").alias("_day")).distinct())
    # The days of a customer are distinct dates, so their number is bound by the calendar.
    before = F.lag("_day").over(Window.partitionBy("customer_id").orderBy("_day"))
    return (days.withColumn("_gap", F.datediff("_day", before))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_days"), F.median("_gap").alias("usual_gap"), F.max("_gap").alias("longest_gap"),
                 F.max("_day").alias("last_order_day"))
            .filter(F.col("order_days") >= 2)
            .withColumn("days_since", F.datediff(F.lit(as_of), "last_order_day"))
            .withColumn("silence", F.col("days_since") / F.col("usual_gap")))
