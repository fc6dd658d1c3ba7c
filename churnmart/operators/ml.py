"""Segmentation and churn-probability models over order-grain fact rows (MLlib).

Rows stay on the executors: feature statistics are single-row aggregates,
models are fitted with MLlib, and only centres, trees and summary numbers
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnmart.functions.joins import hot_keys, lookup_join
from churnmart.session import materialize

CHURN_THRESHOLD = Decimal("0.50")
SEGMENT_FEATURES = ("total_spent", "total_frequency", "current_recency_score", "churn_flag")


def model_frame(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, *,
                customer_rows: int | None = None, fact_rows: int | None = None) -> DataFrame:
    """Fact rows joined to their customer and calendar rows (inner joins).

    The customer join goes through ``lookup_join``: broadcast when the
    dimension is small, salted on customers with many orders otherwise.
    ``customer_rows`` and ``fact_rows`` are known upper bounds of the two row
    counts (for example from the aggregates that built the tables); they
    are counted when not given.
    """
    customers = dim_customer.select("customer_id", "current_recency_score", "current_total_freq")
    n_customers = customers.count() if customer_rows is None else customer_rows
    total = fact.count() if fact_rows is None else fact_rows
    hot = hot_keys(customers, ["customer_id"], "current_total_freq", total)
    with_customer = lookup_join(fact, customers.drop("current_total_freq"), ["customer_id"], "inner",
                                small_rows=n_customers, hot=hot, salt_col="fact_id")
    dates = dim_date.select("date_id", "year")
    joined = lookup_join(with_customer, dates, ["date_id"], "inner", small_rows=dates.count())
    return joined.select("fact_id", "customer_id", "sales_order_id", "year", "total_spent", "total_frequency",
                         "recency_score", "churn_ratio", "current_recency_score")


def fill_numeric_nulls(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric nulls filled with 0 (decimals keep their type), but for the columns in ``keep``."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name)
                       if isinstance(f.dataType, NumericType) and f.name not in keep else F.col(f.name) for f in df.schema.fields])


def churn_flag(frame: DataFrame, threshold: Decimal = CHURN_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric nulls filled with 0 (but for the columns in ``keep``), then ``churn_flag`` = 1 when the stored ratio <= threshold."""
    filled = fill_numeric_nulls(frame, keep)
    return filled.withColumn("churn_flag", F.when(F.col("churn_ratio") <= F.lit(threshold), 1).otherwise(0))


def column_moments(df: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def standardize(df: DataFrame, cols=SEGMENT_FEATURES) -> DataFrame:
    """Adds ``z_<col>`` = (x - mean) / population std; a constant column gives 0."""
    moments = column_moments(df, cols)
    out = df
    for c in cols:
        mean, std = moments[c]
        z = ((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)) if std > 0 else F.lit(0.0)
        out = out.withColumn(f"z_{c}", z.cast("double"))
    return out


# Seeding of successive k-means restarts.
INIT_MODES = ("random", "k-means||")


def kmeans_segments(features: DataFrame, k: int = 2, seed: int = 42, restarts: int = 3,
                    cols=tuple(f"z_{c}" for c in SEGMENT_FEATURES)) -> DataFrame:
    """k-means clusters of the standardized features, numbered by rising mean churn flag.

    Order rows of one customer share spend, order count and recency score,
    so the same feature vector repeats many times. Identical vectors are
    merged into one point weighted by its row count (a grouped count with
    map-side partial aggregation, so a customer holding a large share of the
    rows never lands in one task as rows). Weighted k-means over the distinct
    points minimises the same within-cluster sum of squares as over all
    rows, on far fewer points. Seeding does not see the weights, so
    k-means|| seeding over distinct points favours rare outlying vectors;
    restarts therefore alternate random and k-means|| seeding (seeds
    ``seed``, ``seed + 1``, ...) and the run with the lowest weighted cost
    is kept. Every row is then assigned its nearest centre in a map-only
    pass.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="_features")
    points = materialize(assembler.transform(
        features.groupBy(*cols, "churn_flag").agg(F.count(F.lit(1)).cast("double").alias("_weight")))
        .select("churn_flag", "_weight", "_features"), "kmeans_points")
    best = None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, featuresCol="_features", predictionCol="_cluster", weightCol="_weight",
                       initMode=INIT_MODES[r % len(INIT_MODES)], maxIter=100, tol=1e-8).fit(points)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    rates = (best[1].transform(points).groupBy("_cluster")
             .agg((F.sum(F.col("churn_flag") * F.col("_weight")) / F.sum("_weight")).alias("_rate"))
             .collect())  # k rows
    order = {r["_cluster"]: i for i, r in enumerate(sorted(rates, key=lambda r: (r["_rate"], r["_cluster"])))}
    mapping = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    predicted = best[1].transform(assembler.transform(features.select("fact_id", *cols)))
    return predicted.select("fact_id", mapping[F.col("_cluster")].cast("int").alias("cluster"))


def segment_churn_rate(flagged: DataFrame, segment_col: str) -> DataFrame:
    """Rows and mean churn flag per segment (a null segment is its own group)."""
    return flagged.groupBy(segment_col).agg(F.count(F.lit(1)).alias("rows"),
                                            F.avg(F.col("churn_flag").cast("double")).alias("churn_rate"))


def flag_segments(flagged: DataFrame) -> DataFrame:
    """Export rows whose cluster label is the churn flag itself."""
    return flagged.select("fact_id", "customer_id", "total_spent", "total_frequency", "churn_flag",
                          F.col("churn_flag").alias("cluster"))


def segment_sizes(segments: DataFrame, segment_col: str = "cluster") -> DataFrame:
    return segments.groupBy(segment_col).agg(F.count(F.lit(1)).alias("rows"))


def max_normalize(frame: DataFrame, keep: tuple[str, ...] = ("fact_id",)) -> DataFrame:
    """Order count and spend divided by their maxima over all rows (null when a maximum is 0), after the columns in ``keep``."""
    filled = fill_numeric_nulls(frame)
    row = filled.agg(F.max("total_frequency").alias("f"), F.max("total_spent").alias("s")).first()

    def ratio(col: str, top) -> F.Column:
        if top is None or float(top) == 0:
            return F.lit(None).cast("double")
        return F.col(col).cast("double") / F.lit(float(top))
    return filled.select(*keep, ratio("total_frequency", row["f"]).alias("norm_frequency"),
                         ratio("total_spent", row["s"]).alias("norm_spent"))


def heuristic_churn_probability(normalized: DataFrame) -> DataFrame:
    """0.5 * (1 - norm_frequency) + 0.5 * (1 - norm_spent): a formula, not observed churn."""
    return normalized.withColumn(
        "churn_probability",
        F.lit(0.5) * (F.lit(1.0) - F.col("norm_frequency")) + F.lit(0.5) * (F.lit(1.0) - F.col("norm_spent")))


# Ranges of hash values whose rows are counted to find where the test rows end: 2 ** HASH_BITS.
HASH_BITS = 12


def is_test_row(frame: DataFrame, test: float = 0.2, seed: int = 42, key: str = "fact_id") -> Column:
    """Condition on ``key`` that holds for exactly ceil(test * n) rows of ``frame``: those first by a seeded hash.

    The hashes are spread evenly. So the rows are counted by ranges of them,
    and only the range in which the test rows end is sorted. The rows
    themselves are never shuffled, and the split depends only on the seed and
    the keys, which must be unique.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    rows = frame.select(key, hashed.alias("_h")).withColumn("_range", F.shiftright("_h", 64 - HASH_BITS))
    counts = sorted(tuple(r) for r in rows.groupBy("_range").count().collect())  # one row a range
    place = math.ceil(test * sum(n for _, n in counts) - 1e-9)
    if place <= 0:
        return F.lit(False)
    for last_range, n in counts:
        if place <= n:
            break
        place -= n
    last = rows.filter(F.col("_range") == last_range).orderBy("_h", key).offset(place - 1).first()
    return (hashed < last["_h"]) | ((hashed == last["_h"]) & (F.col(key) <= last[key]))


def train_test_split(frame: DataFrame, test: float = 0.2, seed: int = 42, key: str = "fact_id") -> DataFrame:
    """``is_test`` of every key; see ``is_test_row``."""
    keys = materialize(frame.select(key))
    return keys.select(key, is_test_row(keys, test, seed, key).alias("is_test"))


FOREST_FEATURES = ("norm_frequency", "norm_spent")


BOOTSTRAP_UNITS = 16


def fit_churn_forest(train: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = 10, max_bins: int = 128,
                     key: str = "fact_id", units: int = BOOTSTRAP_UNITS):
    """Random forest regressor of ``churn_probability`` on the two normalized features.

    Order rows of one customer share their features and label. Identical
    training rows are merged into at most ``units`` weighted rows per feature
    vector (by a hash of the row key), so the forest trains on far fewer rows
    while a frequent feature vector still counts as many bootstrap units and
    is never dropped from a tree as a whole.

    With two features a node's split histogram is a few kilobytes, so a
    1 GB aggregation budget lets one pass over the rows grow the whole
    frontier of all trees, and cached node ids spare re-routing every row
    from the root at each level (they are checkpointed to the session's
    checkpoint folder). Neither changes the fitted model.
    """
    grouped = (train.withColumn("_unit", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(units)))
               .groupBy(*FOREST_FEATURES, "churn_probability", "_unit")
               .agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    assembled = VectorAssembler(inputCols=list(FOREST_FEATURES), outputCol="_features").transform(grouped)
    forest = RandomForestRegressor(featuresCol="_features", labelCol="churn_probability", predictionCol="prediction",
                                   weightCol="_weight", numTrees=trees, seed=seed, maxDepth=max_depth,
                                   maxBins=max_bins, featureSubsetStrategy="all", maxMemoryInMB=1024,
                                   cacheNodeIds=True)
    return forest.fit(assembled)


def predict(model, rows: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(FOREST_FEATURES), outputCol="_features").transform(rows)
    return model.transform(assembled).drop("_features")


def regression_mse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Mean squared error and row count over ``df``."""
    return df.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
                  F.count(F.lit(1)).alias("rows"))


def long_series(df: DataFrame, cols) -> DataFrame:
    """(series, value) rows for the given columns."""
    return df.unpivot([], list(cols), "series", "value").select("series", F.col("value").cast("double"))


def probability_histogram(values: DataFrame, bins: int = 20) -> DataFrame:
    """Density histogram per series: ``bins`` equal bins from min to max, the last closed.

    density = count / (n * width); a constant series has one bin of zero
    width and a null density. Every bin is reported, empty ones with 0.
    """
    stats = values.groupBy("series").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                         F.count("value").alias("n"))
    # One row per (series, bin): the series count times ``bins``.
    frame = (stats.withColumn("bin", F.explode(F.sequence(
                F.lit(1), F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1)))))
             .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
             .withColumn("bin_low", F.col("lo") + (F.col("bin") - 1) * F.col("width"))
             .withColumn("bin_high", F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * F.col("width"))
                         .otherwise(F.col("hi"))))
    binned = (values.join(F.broadcast(stats), "series")
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                  F.least(F.lit(bins), (F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins) + 1)
                          .cast("int"))))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count")))
    return (frame.join(binned, ["series", "bin"], "left")
            .select("series", "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.when(F.col("width") > 0, F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("width")))
                    .cast("double").alias("density")))


def probability_density(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per series at ``points`` evenly spaced points from min to max.

    Bandwidth h = s * n^(-1/5) with the sample standard deviation s. Values
    are first reduced to (value, count); each task then sums the kernels of
    its distinct values at every point, so only ``points`` rows a series and
    task are left to add up. A constant series has no rows.
    """
    stats = values.groupBy("series").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                         F.count("value").alias("n"), F.stddev_samp("value").alias("s"))
    stats = (stats.filter((F.col("hi") > F.col("lo")) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    counts = values.filter(F.col("value").isNotNull()).groupBy("series", "value").agg(F.count(F.lit(1)).alias("c"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, rows in batch.groupby(["series", "lo", "hi", "h", "n"]):
                _, lo, hi, h, _ = key
                x = _grid(lo, hi, points)
                total = sums.setdefault(key, np.zeros(points))
                for i in range(0, len(rows), 1000):
                    part = rows.iloc[i:i + 1000]
                    total += part["c"].to_numpy(float) @ np.exp(-((x - part["value"].to_numpy()[:, None]) / h) ** 2 / 2)
        for (series, lo, hi, h, n), total in sums.items():
            yield pd.DataFrame({"series": series, "point": np.arange(1, points + 1), "x": _grid(lo, hi, points), "k": total,
                                "norm": n * h * math.sqrt(2 * math.pi)})

    parts = counts.join(F.broadcast(stats), "series").select("series", "value", "c", "lo", "hi", "h", "n").mapInPandas(
        summed, "series string, point int, x double, k double, norm double")
    return parts.groupBy("series", "point", "x", "norm").agg(F.sum("k").alias("_k")).select(
        "series", "point", "x", (F.col("_k") / F.col("norm")).alias("density"))


def _grid(lo: float, hi: float, points: int) -> np.ndarray:
    """``points`` evenly spaced values from ``lo`` to exactly ``hi``."""
    x = lo + np.arange(points) * ((hi - lo) / (points - 1))
    x[-1] = hi
    return x
