"""Star-schema tables: calendar, customer and rep dimensions, and the order fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.calendar import date_id_of, in_calendar
from churnmart.functions.joins import broadcast_rows_limit, hot_keys, lookup_join
from churnmart.functions.ranking import exact_rank
from churnmart.operators.scoring import ChurnScoring
from churnmart.session import materialize
from churnmart.sources.schemas import AMOUNT, STORED_RATIO

UNKNOWN_NAME = "Unknown"


def customers_with_person(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Customers whose person_id names a persons row, with that person's names."""
    people = persons.select(F.col("business_entity_id").alias("person_id"),
                            "first_name", "middle_name", "last_name")
    return (customers.filter(F.col("person_id").isNotNull())
            .select("customer_id", "person_id")
            .join(people, "person_id", "inner")
            .drop("person_id")
            .dropDuplicates(["customer_id"]))


def dim_customer(scoring: ChurnScoring, customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Customer dimension: names plus current recency, order count and spend with their scores.

    Only customers with an order and a person record. Spend is scored at
    four decimals and stored at two.
    """
    named = customers_with_person(customers, persons)
    return (scoring.customer_scores().join(named, "customer_id", "inner")
            .select("customer_id", "first_name", "middle_name", "last_name",
                    F.col("recency").alias("current_recency"),
                    F.col("recency_score").alias("current_recency_score"),
                    F.col("total_frequency").alias("current_total_freq"),
                    F.col("total_frequency_score").alias("current_total_freq_score"),
                    F.col("total_spent").cast(AMOUNT).alias("current_total_spent"),
                    F.col("total_spent_score").alias("current_total_spent_score")))


def rep_names(reps: DataFrame, persons: DataFrame) -> DataFrame:
    """Name parts of each rep id in ``reps``; a missing row or part is 'Unknown'."""
    people = persons.select(F.col("business_entity_id").alias("sales_person_id"),
                            "first_name", "middle_name", "last_name")
    return (reps.join(people, "sales_person_id", "left")
            .select("sales_person_id",
                    *[F.coalesce(F.col(c), F.lit(UNKNOWN_NAME)).alias(c)
                      for c in ("first_name", "middle_name", "last_name")])
            .dropDuplicates(["sales_person_id"]))


def dim_sales_person(scoring: ChurnScoring, persons: DataFrame) -> DataFrame:
    """Rep dimension at (rep, customer) grain with the pair's order count, score and rep name.

    Rep names are resolved for the distinct reps first (a small table), then
    attached to the pairs with a size-checked lookup join, so a rep serving
    many customers never concentrates a shuffle.
    """
    pairs = scoring.pair_scores()
    reps = pairs.select("sales_person_id").distinct()
    bound = scoring.bands.pairs  # there are no more reps than pairs
    if bound > broadcast_rows_limit(pairs.sparkSession):
        reps = materialize(reps, "reps")
        bound = reps.count()
    names = rep_names(reps, persons)
    per_rep = pairs.groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("_pairs"))
    hot = hot_keys(per_rep, ["sales_person_id"], "_pairs", scoring.bands.pairs)
    joined = lookup_join(pairs, names, ["sales_person_id"], "left", small_rows=bound,
                         hot=hot, salt_col="customer_id")
    return joined.select(
        "sales_person_id", "first_name", "middle_name", "last_name", "customer_id",
        F.col("sales_person_frequency").alias("current_sales_person_frequency"),
        F.col("sales_person_frequency_score").alias("current_sales_person_frequency_score"))


def scored_fact_rows(scoring: ChurnScoring, customers: DataFrame, persons: DataFrame,
                     start: dt.date, end: dt.date | None, members: DataFrame | None = None,
                     orders: DataFrame | None = None) -> DataFrame:
    """Scored current orders of dimension customers, with their calendar id.

    ``members`` are the dimension's customers, if not all that have a person;
    ``orders`` are some of the current orders, whose further columns are kept.

    With an ``end`` date only orders dated in [start, end] are kept; with
    ``end=None`` every order is kept and ``date_id`` is left for the caller.
    The dimension membership travels with the customer scores, so the orders
    are joined to customer-grain data once.
    """
    eligible = customers_with_person(customers, persons) if members is None else members
    eligible = eligible.select("customer_id").withColumn("_in_dim", F.lit(True))
    lookup = scoring.customer_scores().join(eligible, "customer_id", "left")
    orders = scoring.orders if orders is None else orders
    if end is not None:
        orders = orders.filter(in_calendar(F.col("order_date"), start, end))
    scored = scoring.order_scores(orders, lookup).filter(F.col("_in_dim")).drop("_in_dim")
    if end is None:
        return scored
    return scored.withColumn("date_id", date_id_of(F.col("order_date"), start))


def fact_preview(scoring: ChurnScoring, customers: DataFrame, persons: DataFrame,
                 start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows before storage: no fact id, amounts at four decimals, ratio at three."""
    return scored_fact_rows(scoring, customers, persons, start, end).select(
        "date_id", "customer_id", "sales_order_id", "sales_person_id", "total_due", "total_spent",
        "sales_person_frequency", "sales_person_frequency_score", "total_spent_score",
        "total_frequency", "total_frequency_score", "recency", "recency_score",
        "churn_ratio", "churn_score")


def stored_fact_columns(scored: DataFrame, *more: Column) -> DataFrame:
    """Round a scored order frame to the fact table's storage types (no id); ``more`` columns come last."""
    return scored.select(
        "date_id", "customer_id", "sales_order_id", "sales_person_id",
        F.col("sub_total").cast(AMOUNT).alias("sub_total"),
        F.col("tax_amt").cast(AMOUNT).alias("tax"),
        F.col("freight").cast(AMOUNT).alias("freight"),
        F.col("total_due").cast(AMOUNT).alias("total_due"),
        F.col("total_spent").cast(AMOUNT).alias("total_spent"),
        "sales_person_frequency", "sales_person_frequency_score",
        F.col("total_spent_score").cast("double").alias("total_spent_score"),
        "total_frequency", "total_frequency_score", "recency", "recency_score",
        F.col("churn_ratio").cast(STORED_RATIO).alias("churn_ratio"),
        "churn_score", *more)


FACT_COLUMNS = ("fact_id", "date_id", "customer_id", "sales_order_id", "sales_person_id",
                "sub_total", "tax", "freight", "total_due", "total_spent",
                "sales_person_frequency", "sales_person_frequency_score", "total_spent_score",
                "total_frequency", "total_frequency_score", "recency", "recency_score",
                "churn_ratio", "churn_score")


def unnumbered_facts(scoring: ChurnScoring, customers: DataFrame, persons: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The rows of ``fact_customer_churn`` without their ids, which take a sort of all rows."""
    return stored_fact_columns(scored_fact_rows(scoring, customers, persons, start, end))


def fact_customer_churn(scoring: ChurnScoring, customers: DataFrame, persons: DataFrame,
                        start: dt.date, end: dt.date, first_id: int = 1) -> DataFrame:
    """The order fact: one row per eligible order, ids dense in (date_id, sales_order_id) order.

    The churn score is looked up with the three-decimal ratio before the
    ratio is stored at two decimals. Ids come from the distributed exact rank,
    so numbering never gathers the fact into one partition.
    """
    rows = unnumbered_facts(scoring, customers, persons, start, end)
    # Range partitioning samples the rows before it deals them out, so compute them once.
    rows = materialize(rows, "fact_rows")
    ranked = exact_rank(rows, ["date_id", "sales_order_id"], rank_col="fact_id", start=first_id)
    return ranked.select(*FACT_COLUMNS)
