"""Keyed merges that produce the next version of a table.

Each merge is a pure function (target, source) -> merged rows, written as a
new table version by the caller. A match marker decides which side a row
comes from, so a null in the chosen side replaces a value.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differs(left: Column, right: Column, null_safe: bool = False) -> Column:
    """Change test: SQL ``<>`` (a change to or from null is missed) or null-safe."""
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def type1_merge(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str],
                null_safe: bool = False) -> DataFrame:
    """Type-1 upsert: changed keys take the source row, new keys are inserted, none deleted.

    A key in both sides takes the source row when any ``compare`` column
    differs; otherwise the target row stays. One full outer join on the key.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    joined = t.join(s, keys, "full_outer")
    changed = reduce(lambda a, b: a | b,
                     [differs(F.col(f"_t_{c}"), F.col(f"_s_{c}"), null_safe) for c in compare], F.lit(False))
    take_source = F.col("_in_s") & (F.col("_in_t").isNull() | changed)
    return joined.select(*keys, *[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
                                  for c in cols])


def overwrite_merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that takes the source row for every matched key, even when nothing differs."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def update_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update_cols: Sequence[str]) -> DataFrame:
    """Set ``update_cols`` from ``source`` where the key matches; keep every target row and id.

    The source is unique on the key; unmatched target rows are unchanged and
    nothing is inserted.
    """
    keys = list(keys)
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in update_cols], F.lit(True).alias("_matched"))
    joined = target.join(s, keys, "left")
    return joined.select(*[F.when(F.col("_matched"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
                           if c in update_cols else F.col(c) for c in target.columns])
