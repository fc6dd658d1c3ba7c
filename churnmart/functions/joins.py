"""Joining order-grain rows to keyed lookups without hot-key stragglers.

Order rows are joined to customer- or pair-grain measures many times. A
single customer can hold a large share of all orders, so a plain shuffle
join would send that share to one task. ``lookup_join`` therefore:

1. broadcasts the lookup when its row count, which callers know from the
   aggregate that built it, is under ``broadcast_rows``;
2. otherwise salts the hot keys: keys whose order count exceeds a fixed
   share of all rows (a bounded list, since at most 1/share keys can) are
   spread over ``salt_buckets`` tasks on the big side, and their lookup rows
   are replicated once per bucket. Cold keys keep salt 0, so the join stays
   exact and one-to-one. Rows with a null key match nothing and are spread too.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 64
# A key is hot when it holds more than this share of the big side.
HOT_SHARE = 0.002


def broadcast_rows_limit(spark) -> int:
    """Row limit under which a lookup is broadcast (``churnmart.broadcastRows``)."""
    return int(spark.conf.get("churnmart.broadcastRows", str(DEFAULT_BROADCAST_ROWS)))


def hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str, total: int,
             share: float = HOT_SHARE) -> DataFrame:
    """Keys whose ``count_col`` exceeds ``share`` of ``total`` (at most 1/share rows)."""
    return counts.filter(F.col(count_col) > F.lit(max(1, int(total * share)))).select(*keys).distinct()


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left", *,
                small_rows: int, hot: DataFrame | None = None, salt_col: str | None = None,
                salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``on``) without shuffling the big side by hot keys.

    ``small_rows`` is the checked size of ``small``. ``hot`` lists the hot keys
    (see ``hot_keys``); ``salt_col`` is a column of ``big`` that spreads a hot
    key's rows, and those without a key (for example the order id).
    """
    on = list(on)
    if small_rows <= broadcast_rows_limit(big.sparkSession):
        return big.join(F.broadcast(small), on, how)
    if hot is None or salt_col is None:
        return big.join(small, on, how)
    # The hot-key list is bounded by 1 / HOT_SHARE rows, so broadcasting it is safe.
    flagged_hot = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    spread = F.col("_hot")
    for key in on:
        spread = spread | F.col(key).isNull()
    salted_big = (big.join(flagged_hot, on, "left")
                  .withColumn("_salt", F.when(spread, F.pmod(F.xxhash64(F.col(salt_col)),
                                                                F.lit(salt_buckets))).otherwise(F.lit(0)).cast("int"))
                  .drop("_hot"))
    salted_small = (small.join(flagged_hot, on, "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
