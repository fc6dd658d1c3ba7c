"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("sales_orders", "customers", "persons", "sales_people", "stores", "store_changes",
                 "entity_addresses", "addresses", "person_cards", "state_provinces", "territories", "address_types")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return d.normalize() if d != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows, label: str = "") -> None:
    a, b = norm_rows(spark_rows), norm_rows(sql_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark {only_a}; only in SQL {only_b}")


def plan_of(df) -> str:
    """The physical plan of a frame as text."""
    return df._jdf.queryExecution().executedPlan().toString()
