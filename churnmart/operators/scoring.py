"""Score bands, churn ratio, churn score and risk level.

Polarity: a high ratio or score means a loyal customer; churn score 1 is
the highest risk.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.functions.bands import (
    BAND_COUNT, Bands, QuartileLimits, equal_width_edges, quartile_limits_many,
)
from churnmart.functions.joins import broadcast_rows_limit, hot_keys, lookup_join
from churnmart.functions.orders import normalize_orders
from churnmart.functions.ranking import ntile_of_rank
from churnmart.operators.metrics import customer_measures_from_pairs, pair_measures
from churnmart.session import materialize
from churnmart.sources.schemas import LIMIT, RATIO, SPEND_LIMIT

# Risk level names from the highest churn risk to the lowest.
LEVEL_NAMES = ("Very High", "High", "Medium", "Low", "Very Low")
RATIO_STEP = Decimal("0.025")  # one score point over 40


def frequency_edges(limits: QuartileLimits):
    return equal_width_edges(limits, scale=2)


def spend_edges(limits: QuartileLimits):
    return equal_width_edges(limits, scale=4)


def recency_edges(limits: QuartileLimits, newest_age, oldest_age):
    """Recency edges: outer edges are the ages of the newest and oldest order of all."""
    last = None if oldest_age is None else int(oldest_age) + 1
    return equal_width_edges(limits, scale=2, first=newest_age, last=last)


def churn_level(score: Column, quantiles: int = 10, levels: int = 5) -> Column:
    """Risk level of a churn score: the first j with score <= quantiles*j div levels."""
    expr = None
    for j in range(1, levels):
        cond = score <= F.lit((quantiles * j) // levels)
        name = F.lit(LEVEL_NAMES[min(j - 1, len(LEVEL_NAMES) - 2)])
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    last = F.lit(LEVEL_NAMES[-1])
    expr = last if expr is None else expr.otherwise(last)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr)


def ratio_of(*scores: Column) -> Column:
    """Sum of the scores over 40 as decimal(4,3); null when any score is null."""
    total = scores[0]
    for s in scores[1:]:
        total = total + s
    return (total.cast("decimal(4,0)") * F.lit(RATIO_STEP)).cast(RATIO)


SCORE_COLUMNS = ("total_frequency_score", "recency_score", "total_spent_score", "sales_person_freq_score")


def churn_ratio_grid(spark: SparkSession, bands: Sequence[DataFrame] | None = None) -> DataFrame:
    """All combinations of the scores of the four band tables with their ratio.

    ``bands`` are the frequency, recency, spend and rep band tables, ten rows
    each; without them every table is taken to hold the scores 1 to 10. Ids
    follow the scores ascending; the top combination gets ratio 2.000.
    """
    full = list(range(1, BAND_COUNT + 1))
    held = [sorted(r["score"] for r in table.select("score").distinct().collect()) for table in bands] if bands else [full] * 4
    grid = spark.range(1)
    for name, scores in zip(SCORE_COLUMNS, held):
        grid = grid.withColumn(name, F.explode(F.array(*map(F.lit, scores))))
    place, size = F.lit(0), 1
    for name, scores in reversed(list(zip(SCORE_COLUMNS, held))):
        place = place + (F.array_position(F.array(*map(F.lit, scores)), F.col(name)) - 1) * size
        size *= len(scores)
    top = F.lit(True)
    for name in SCORE_COLUMNS:
        top = top & (F.col(name) == BAND_COUNT)
    return grid.select((place + 1).cast("bigint").alias("churn_ratio_id"), *SCORE_COLUMNS, F.when(
        top, F.lit(Decimal("2.000")).cast(RATIO)).otherwise(ratio_of(*map(F.col, SCORE_COLUMNS))).alias("churn_ratio"))


def churn_score_bands(grid: DataFrame, quantiles: int = 10, levels: int = 5) -> DataFrame:
    """Quantile limits of the ratio grid with risk levels.

    Tile t's lower limit is its smallest ratio (0 for the first tile) and its
    upper limit the next tile's lower limit; the last upper limit is the
    largest ratio plus 1. The grid has a fixed 10,000 rows, so one ordered
    window over it is cheap and independent of the data.
    """
    n_grid = BAND_COUNT ** 4
    w = Window.orderBy("churn_ratio", "churn_ratio_id")
    tiles = (grid.withColumn("_rank", F.row_number().over(w))
             .withColumn("churn_score", ntile_of_rank(F.col("_rank"), n_grid, quantiles))
             .groupBy("churn_score").agg(F.min("churn_ratio").alias("_min"), F.max("churn_ratio").alias("_max")))
    nxt = Window.orderBy("churn_score")
    top = grid.agg(F.max("churn_ratio")).first()[0]
    return (tiles.withColumn("lower_limit", F.when(F.col("churn_score") == 1, F.lit(Decimal("0")))
                             .otherwise(F.col("_min")).cast(RATIO))
            .withColumn("upper_limit", F.coalesce(F.lead("_min").over(nxt),
                                                  F.lit(top + 1)).cast(RATIO))
            .withColumn("churn_level", churn_level(F.col("churn_score"), quantiles, levels))
            .select("churn_score", "lower_limit", "upper_limit", "churn_level")
            .orderBy("churn_score"))


_CHURN_BAND_CACHE: dict[tuple[int, int], Bands] = {}


def default_churn_bands(spark: SparkSession, quantiles: int = 10, levels: int = 5) -> Bands:
    """Churn score bands of the ratio grid, collected once (ten rows)."""
    key = (quantiles, levels)
    if key not in _CHURN_BAND_CACHE:
        rows = churn_score_bands(churn_ratio_grid(spark), quantiles, levels).collect()
        _CHURN_BAND_CACHE[key] = Bands.from_rows(
            [{"score": r["churn_score"], "lower_limit": r["lower_limit"], "upper_limit": r["upper_limit"]}
             for r in rows])
    return _CHURN_BAND_CACHE[key]


@dataclass
class ScoreBands:
    """The four customer band sets of one order set at one as-of date."""
    frequency: Bands
    recency: Bands
    spend: Bands
    rep_frequency: Bands
    customers: int
    pairs: int
    orders: int

    def frame(self, spark: SparkSession, band: str) -> DataFrame:
        limit_type = SPEND_LIMIT if band == "spend" else LIMIT
        return getattr(self, band).frame(spark, limit_type)


def bands_of_limits(limits: dict[str, QuartileLimits]) -> ScoreBands:
    """The band sets from the limits of the measures frequency, recency, spend, rep_frequency and first_age.

    ``first_age`` is the age of each customer's first order; only its maximum counts.
    """
    freq, rec, spend, rep = (limits[k] for k in ("frequency", "recency", "spend", "rep_frequency"))
    return ScoreBands(
        frequency=Bands.from_edges(frequency_edges(freq)),
        # The outer limits are the ages of the newest and the oldest order of all.
        recency=Bands.from_edges(recency_edges(rec, rec.min_value, limits["first_age"].hi), reverse=True),
        spend=Bands.from_edges(spend_edges(spend)),
        rep_frequency=Bands.from_edges(frequency_edges(rep)),
        customers=freq.n, pairs=rep.n, orders=int(rep.total or 0))


class ChurnScoring:
    """Measures, bands and scores of one set of orders at one as-of date.

    ``orders`` is the raw order table (all versions); current versions are
    taken here, optionally limited to those dated ``before`` a cut-off. The
    orders are aggregated once to (customer, rep) pairs, which is written
    out and rolled up to customers; both small aggregates feed the bands,
    the dimensions and the fact's lookups. The order rows themselves are
    read again only to build order-grain results.
    """

    def __init__(self, orders: DataFrame, as_of: dt.date, *, before: dt.date | None = None,
                 persist_orders: bool = False):
        self.spark = orders.sparkSession
        self.as_of = as_of
        current = normalize_orders(orders)
        if before is not None:
            # The state of the feed at an earlier cut-off: current versions dated before it.
            current = current.filter(F.col("order_date") < F.lit(before))
        self.orders = materialize(current, "orders") if persist_orders else current
        pairs = materialize(pair_measures(self.orders), "pairs")
        self.customers = materialize(customer_measures_from_pairs(pairs, as_of), "customers")
        self.pairs = pairs.select("customer_id", "sales_person_id", "sales_person_frequency")
        self._bands: ScoreBands | None = None

    @property
    def bands(self) -> ScoreBands:
        if self._bands is None:
            c = self.customers
            first_age = c.select(F.datediff(F.lit(self.as_of), F.to_date("first_order_date")).alias("first_age"))
            limits = quartile_limits_many({"frequency": (c, "total_frequency"), "recency": (c, "recency"),
                                           "spend": (c, "total_spent"),
                                           "rep_frequency": (self.pairs, "sales_person_frequency"),
                                           "first_age": (first_age, "first_age")})
            self._bands = bands_of_limits(limits)
        return self._bands

    def churn_bands(self) -> Bands:
        return default_churn_bands(self.spark)

    def customer_scores(self) -> DataFrame:
        """One row per customer with its three measures and scores."""
        b = self.bands
        return self.customers.select(
            "customer_id", "last_order_date", "total_frequency",
            b.frequency.score(F.col("total_frequency")).alias("total_frequency_score"),
            "recency", b.recency.score(F.col("recency")).alias("recency_score"),
            "total_spent", b.spend.score(F.col("total_spent")).alias("total_spent_score"))

    def pair_scores(self) -> DataFrame:
        """One row per (customer, rep) with the pair's order count and score."""
        b = self.bands
        return self.pairs.withColumn(
            "sales_person_frequency_score", b.rep_frequency.score(F.col("sales_person_frequency")))

    def order_scores(self, orders: DataFrame | None = None, customers: DataFrame | None = None) -> DataFrame:
        """Per current order: customer and pair measures, four scores, ratio, churn score and level.

        ``orders`` are some of the current orders, by default all; ``customers``
        defaults to the customer scores and may carry extra columns (such as a
        dimension flag). The orders are shuffled at most once, by pair and salted
        on hot pairs: customers too many to be broadcast are joined to the pairs.
        """
        orders = self.orders if orders is None else orders
        customers = self.customer_scores() if customers is None else customers
        b = self.bands
        pairs, many = self.pair_scores(), b.customers > broadcast_rows_limit(self.spark)
        if many:
            pairs = pairs.join(customers, "customer_id", "left")
        hot_pairs = hot_keys(self.pairs, ["customer_id", "sales_person_id"], "sales_person_frequency", b.orders)
        scored = lookup_join(orders, pairs, ["customer_id", "sales_person_id"], "left",
                             small_rows=b.pairs, hot=hot_pairs, salt_col="sales_order_id")
        if not many:
            scored = lookup_join(scored, customers, ["customer_id"], "left", small_rows=b.customers)
        churn = self.churn_bands()
        ratio = ratio_of(F.col("total_frequency_score"), F.col("recency_score"),
                         F.col("total_spent_score"), F.col("sales_person_frequency_score"))
        return (scored.withColumn("churn_ratio", ratio)
                .withColumn("churn_score", churn.score(F.col("churn_ratio")))
                .withColumn("churn_level", churn_level(F.col("churn_score"))))
