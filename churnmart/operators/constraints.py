"""Key and reference rules on warehouse and source tables."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised when a load breaks a key or not-null rule."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(key values occurring more than once, each counted once; rows with a null key part).

    ``key_stats`` also returns the row count.

    One grouped aggregation by the key, then one global aggregate of it.
    """
    duplicates, nulls, _ = key_stats(df, keys)
    return duplicates, nulls


def key_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, int, int]:
    """(duplicated key values, rows with a null key part, rows) in one grouped aggregation."""
    return key_stats_many({"key": (df, keys)})["key"]


def key_stats_many(checks: dict[str, tuple[DataFrame, Sequence[str]]]) -> dict[str, tuple[int, int, int]]:
    """``key_stats`` of several (frame, key) checks, computed in one query.

    Each frame is grouped by its own key (map-side partial counts, so a hot
    key value never travels as many rows). The per-key counts are tagged
    with the check's label and stacked, and one small aggregation by label
    gives every check's figures: the groupings run as stages of one query
    instead of a chain of jobs per check. A frame without rows reports zeros.
    """
    parts = []
    for label, (df, keys) in checks.items():
        keys = list(keys)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        parts.append(df.groupBy(*keys)
                     .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(any_null, 1)).alias("_nulls"))
                     .select(F.lit(label).alias("_check"), "_n", "_nulls"))
    rows = (reduce(DataFrame.unionByName, parts).groupBy("_check")
            .agg(F.count(F.when(F.col("_n") > 1, 1)).alias("duplicates"),
                 F.sum("_nulls").alias("nulls"), F.sum("_n").alias("rows"))
            .collect())  # one row per check
    stats = {label: (0, 0, 0) for label in checks}
    stats.update({r["_check"]: (int(r["duplicates"] or 0), int(r["nulls"] or 0), int(r["rows"] or 0))
                  for r in rows})
    return stats


def table_rules(table: str, df: DataFrame, key: Sequence[str],
                not_null: Sequence[str] = (), unique: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Rows (table_name, rule, column_names, violations) for one table's rules.

    The unique rule counts key values seen more than once; the not-null
    rule counts rows with a null in the key (or in a listed column).
    """
    parts = []
    for cols in [list(key), *[list(u) for u in unique]]:
        duplicates, nulls = key_violations(df, cols)
        label = ", ".join(cols)
        parts.append((table, "unique", label, duplicates))
        if cols == list(key) or cols[0] in not_null:
            parts.append((table, "not_null", label, nulls))
    return df.sparkSession.createDataFrame(
        parts, "table_name string, rule string, column_names string, violations bigint")


def enforce(report: DataFrame) -> DataFrame:
    """Raise ConstraintViolation if any rule of ``report`` has violations; return it otherwise."""
    bad = report.filter(F.col("violations") != 0).collect()
    if bad:
        detail = "; ".join(f"{r['table_name']} {r['rule']}({r['column_names']})={r['violations']}" for r in bad)
        raise ConstraintViolation(f"load stopped: {detail}")
    return report


def validate_sources(orders: DataFrame, customers: DataFrame, persons: DataFrame,
                     sales_people: DataFrame, stores: DataFrame) -> DataFrame:
    """Count violations of the source key and reference rules, one row per rule.

    Reference checks are anti joins on distinct keys; orders are reduced to
    distinct (order, customer) and (order, rep) pairs before joining, so the
    hot customer contributes one row per order at most.
    """
    def dup(df: DataFrame, key: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count(F.when(F.col("_n") > 1, 1)).alias("v")))

    cust_ids = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    rep_ids = sales_people.select(F.col("business_entity_id").alias("sales_person_id")).distinct()
    person_ids = persons.select(F.col("business_entity_id").alias("person_id")).distinct()

    order_customers = orders.select("sales_order_id", "customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    unknown_customer = (order_customers.join(cust_ids, "customer_id", "left_anti")
                        .agg(F.count_distinct("sales_order_id").alias("v")))
    order_reps = orders.select("sales_order_id", "sales_person_id").filter(F.col("sales_person_id").isNotNull()).distinct()
    unknown_rep = (order_reps.join(rep_ids, "sales_person_id", "left_anti")
                   .agg(F.count_distinct("sales_order_id").alias("v")))
    unknown_person = (customers.filter(F.col("person_id").isNotNull())
                      .join(person_ids, "person_id", "left_anti").agg(F.count(F.lit(1)).alias("v")))
    store_rep = (stores.filter(F.col("sales_person_id").isNotNull())
                 .join(rep_ids, "sales_person_id", "left_anti").agg(F.count(F.lit(1)).alias("v")))
    null_customer = orders.agg(F.count(F.when(F.col("customer_id").isNull(), 1)).alias("v"))

    rules = [
        ("customers_key_dup", dup(customers, "customer_id")),
        ("persons_key_dup", dup(persons, "business_entity_id")),
        ("stores_key_dup", dup(stores, "business_entity_id")),
        ("orders_null_customer", null_customer),
        ("orders_unknown_customer", unknown_customer),
        ("orders_unknown_rep", unknown_rep),
        ("customers_unknown_person", unknown_person),
        ("stores_unknown_rep", store_rep),
    ]
    frames = [df.select(F.lit(name).alias("rule"), F.col("v").cast("bigint").alias("violations")) for name, df in rules]
    return (reduce(DataFrame.unionByName, frames)
            .withColumn("passed", F.col("violations") == 0))


KEY_RULES = ("customers_key_dup", "persons_key_dup", "stores_key_dup")


def enforce_source_keys(report: DataFrame) -> DataFrame:
    """Stop the load if a key rule of ``validate_sources`` fails."""
    bad = report.filter(F.col("rule").isin(*KEY_RULES) & ~F.col("passed")).collect()
    if bad:
        raise ConstraintViolation("source key rule failed: " + ", ".join(r["rule"] for r in bad))
    return report
