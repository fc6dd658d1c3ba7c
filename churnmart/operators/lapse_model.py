"""A model of which customers place no order in the coming year, learnt from what earlier ones did."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of each feature: powers of two up to 2 ** CLASSES, so the cells to learn from are bounded.
CLASSES = 16


def _class(value: Column) -> Column:
    """0 for values below 1, else one more than the whole part of the binary logarithm."""
    return F.least(F.floor(F.log2(F.greatest(value, F.lit(0)) + 0.5)) + 1, F.lit(CLASSES - 1)).cast("int")


def _classes(states: DataFrame) -> DataFrame:
    """Days since the latest order, orders ever and in the last year, and silence in quarters of the usual gap."""
    gap = (F.col("first_age") - F.col("recency")) / F.greatest(F.col("total_frequency") - 1, F.lit(1))
    return states.withColumns({
        "_recency": _class(F.col("recency")), "_orders": _class(F.col("total_frequency")), "_recent": _class(F.col("year_orders")),
        "_silence": _class(4 * F.col("recency") / F.greatest(gap, F.lit(1.0)))})


FEATURES = ("_recency", "_orders", "_recent", "_silence")


def lapse_probability(past: DataFrame, present: DataFrame) -> DataFrame:
    """``present`` with ``probability``, the chance of ``lapsed`` as learnt from ``past``.

    Both hold the columns of ``history.customer_states``. ``past`` is counted
    by classes of its features. That table has at most CLASSES ** 4 * 2 rows
    whatever the number of customers, so the fit runs on one sorted partition
    and always gives the same model. The cells are shuffled to it: one task
    that counted all of them would hold the memory of every partition at once.
    Without any past the chance is one half.
    """
    cells = (_classes(past).groupBy(*FEATURES, F.col("lapsed").cast("double").alias("_label"))
             .agg(F.count(F.lit(1)).cast("double").alias("_weight")).repartition(1).sortWithinPartitions(*FEATURES, "_label").cache())
    try:
        if cells.isEmpty():
            return present.withColumn("probability", F.lit(0.5))
        coded = [f"{name}_coded" for name in FEATURES]
        model = Pipeline(stages=[
            OneHotEncoder(inputCols=list(FEATURES), outputCols=coded, handleInvalid="keep"),
            VectorAssembler(inputCols=coded, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", regParam=1e-3,
                               probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw")]).fit(cells)
    finally:
        cells.unpersist()
    scored = model.transform(_classes(present)).withColumn("probability", vector_to_array("_probability")[1])
    return scored.select(*present.columns, "probability")
