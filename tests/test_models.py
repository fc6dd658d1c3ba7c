"""Laws of the segmentation and prediction jobs on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnmart.operators import ml
from helpers import plan_of


def test_split_takes_the_first_hashes_without_a_shuffle_of_the_rows(spark):
    rows = spark.range(0, 30_000, 3).withColumnRenamed("id", "fact_id")
    split = ml.train_test_split(rows)
    hashed = rows.select(F.xxhash64(F.lit(42), "fact_id").alias("hash"), "fact_id").collect()
    assert {r.fact_id for r in split.filter("is_test").collect()} == {r.fact_id for r in sorted(hashed)[:2000]}
    assert split.count() == 10_000
    assert "Exchange" not in plan_of(split)
    assert ml.train_test_split(rows.limit(0)).count() == 0


def test_counts_and_spend_are_divided_by_their_maxima(spark):
    rows = [(1, 4, 50.0), (2, 1, 200.0), (3, None, None)]
    frame = spark.createDataFrame(rows, "fact_id long, total_frequency int, total_spent double")
    found = ml.heuristic_churn_probability(ml.max_normalize(frame)).orderBy("fact_id").collect()
    assert [tuple(r) for r in found] == [(1, 1.0, 0.25, 0.375), (2, 0.25, 1.0, 0.375), (3, 0.0, 0.0, 1.0)]


def test_density_does_not_multiply_the_values(spark):
    values = spark.range(100).select(F.lit("a").alias("series"), F.col("id").cast("double").alias("value"))
    assert "Generate" not in plan_of(ml.probability_density(values))
