"""Warehouse jobs: create, load, check, list and refresh the churn star schema.

Jobs take ``(spark, root)`` where ``root`` holds the source tables. Jobs that
write take a ``warehouse`` folder; when it is not given they write to a new
folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions.bands import BAND_COUNT, Bands
from churnmart.functions.calendar import calendar, date_id_of, first_day, in_calendar, order_span
from churnmart.operators import constraints, merge, refresh, scoring, star
from churnmart.operators.metrics import latest_activity_date as latest_activity
from churnmart.plans.defaults import (
    AS_OF, CALENDAR_END, CALENDAR_START, PREVIOUS_CALENDAR_END, PREVIOUS_CUTOFF,
)
from churnmart.session import materialize, scratch_path
from churnmart.sources.schemas import (
    LIMIT, SNAPSHOT_TABLES, SPEND_LIMIT, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS,
)
from churnmart.sources.tables import read_table
from churnmart.sources.warehouse import Warehouse

BAND_TABLES = {
    # table: (band attribute, id column, ids descending by score, limit type)
    "dim_total_freq_score": ("frequency", "total_freq_score_id", False, LIMIT),
    "dim_recency_score": ("recency", "recency_score_id", True, LIMIT),
    "dim_total_spent_score": ("spend", "total_spent_score_id", False, SPEND_LIMIT),
    "dim_sales_person_freq_score": ("rep_frequency", "sales_person_freq_score_id", False, LIMIT),
}
BAND_NAMES = {"dim_total_freq_score": "frequency", "dim_recency_score": "recency",
              "dim_total_spent_score": "spend", "dim_sales_person_freq_score": "rep_frequency"}
FACT = "fact_customer_churn"
LOAD_ORDER = ("dim_total_freq_score", "dim_recency_score", "dim_total_spent_score",
              "dim_sales_person_freq_score", "dim_churn_ratio", "dim_churn_score", "dim_date",
              "dim_customer", "dim_sales_person", "fact_customer_churn")


def band_table(spark: SparkSession, bands: Bands, id_col: str, descending: bool, limit_type) -> DataFrame:
    """A stored band table: surrogate id, score and limits."""
    rows = [((BAND_COUNT + 1 - s) if descending else s, s, lo, hi) for s, lo, hi in bands.rows()]
    schema = f"{id_col} bigint, score int, lower_limit {limit_type.simpleString()}, upper_limit {limit_type.simpleString()}"
    return spark.createDataFrame(rows, schema)


@dataclass
class StarBuild:
    """The ten warehouse tables of one order state, built on demand."""
    spark: SparkSession
    scoring: scoring.ChurnScoring
    customers: DataFrame
    persons: DataFrame
    start: dt.date
    end: dt.date
    _cache: dict = field(default_factory=dict)

    def builders(self) -> dict[str, Callable[[], DataFrame]]:
        sc, spark = self.scoring, self.spark
        out: dict[str, Callable[[], DataFrame]] = {}
        for table, (attr, id_col, desc, ltype) in BAND_TABLES.items():
            out[table] = (lambda a=attr, i=id_col, d=desc, t=ltype:
                          band_table(spark, getattr(sc.bands, a), i, d, t))
        out["dim_churn_ratio"] = lambda: scoring.churn_ratio_grid(spark)
        out["dim_churn_score"] = lambda: (scoring.churn_score_bands(scoring.churn_ratio_grid(spark))
                                          .withColumn("churn_score_id", F.col("churn_score").cast("bigint")))
        out["dim_date"] = lambda: calendar(spark, self.start, self.end)
        out["dim_customer"] = lambda: star.dim_customer(sc, self.customers, self.persons)
        out["dim_sales_person"] = lambda: star.dim_sales_person(sc, self.persons)
        out["fact_customer_churn"] = lambda: star.fact_customer_churn(
            sc, self.customers, self.persons, self.start, self.end)
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.builders()[name]()
        return self._cache[name]

    def fact_preview(self) -> DataFrame:
        return star.fact_preview(self.scoring, self.customers, self.persons, self.start, self.end)


def build_star(spark: SparkSession, root: str, as_of: dt.date = AS_OF, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END, before: dt.date | None = None) -> StarBuild:
    """The warehouse of the orders in ``root`` (those dated before ``before`` if given)."""
    orders = read_table(spark, root, "sales_orders")
    sc = scoring.ChurnScoring(orders, as_of, before=before)
    return StarBuild(spark, sc, read_table(spark, root, "customers"), read_table(spark, root, "persons"),
                     start, end)


def _previous_star(spark: SparkSession, root: str) -> StarBuild:
    return build_star(spark, root, as_of=PREVIOUS_CUTOFF, start=CALENDAR_START,
                      end=PREVIOUS_CALENDAR_END, before=PREVIOUS_CUTOFF)


def _key_check(tables: dict[str, DataFrame]) -> dict[str, int]:
    """A commit check: each table's key is unique and not null (for the fact, the order id too).

    All tables are checked in one query. Raises ConstraintViolation on any
    violation; returns the row count of every table otherwise.
    """
    checks = {(table, ", ".join(WAREHOUSE_KEYS[table])): (df, WAREHOUSE_KEYS[table]) for table, df in tables.items()}
    if "fact_customer_churn" in tables:
        checks[("fact_customer_churn", "sales_order_id")] = (tables["fact_customer_churn"], ["sales_order_id"])
    labels = {f"{table}:{cols}": (table, cols) for table, cols in checks}
    stats = constraints.key_stats_many({label: checks[key] for label, key in labels.items()})
    bad = []
    for label, (table, cols) in labels.items():
        duplicates, nulls, _ = stats[label]
        bad += [f"{table} {rule}({cols})={v}" for rule, v in (("unique", duplicates), ("not_null", nulls)) if v]
    if bad:
        raise constraints.ConstraintViolation("load stopped: " + "; ".join(bad))
    return {table: stats[f"{table}:{', '.join(WAREHOUSE_KEYS[table])}"][2] for table in tables}


def _table_key_check(table: str):
    """``_key_check`` of one table, as a check for ``Warehouse.write``."""
    return lambda written: _key_check({table: written})[table]


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or scratch_path(spark, "warehouse"), WAREHOUSE_SCHEMAS)


def fact_year(start: dt.date) -> Column:
    """The part of the fact table that a row belongs to: the year of its order in a calendar from ``start``."""
    year = F.year(F.date_add(F.lit(start), F.col("date_id").cast("int") - 1))
    return F.coalesce(year.cast("string"), F.lit("undated"))


def load_star(build: StarBuild, wh: Warehouse) -> dict[str, int]:
    """Write the ten tables in dependency order and commit them together once every key holds.

    The keys of all ten written tables are checked in one query; a
    violation leaves every table at its previous version. Returns the row
    count of every written table.
    """
    return wh.write_many({table: build.table(table) for table in LOAD_ORDER}, check=_key_check, parts={FACT: fact_year(build.start)})


def full_load(spark: SparkSession, root: str, warehouse: str | None = None, as_of: dt.date = AS_OF,
              start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Rebuild all ten warehouse tables; returns each table's row count.

    The order table is de-duplicated and aggregated to (customer, rep) pairs
    once; the pair and customer aggregates feed the four band tables, both
    dimensions and the fact. Fact ids are dense from 1 in (date_id,
    sales_order_id) order.
    """
    wh = _warehouse(spark, warehouse)
    counts = load_star(build_star(spark, root, as_of, start, end), wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def create_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Drop and recreate the ten empty typed tables (a new empty version of each, committed together).

    The tables are read back and counted in one stacked query.
    """
    wh = _warehouse(spark, warehouse)
    wh.write_many({t: spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]) for t in LOAD_ORDER}, parts={FACT: fact_year(CALENDAR_START)})
    tables = {t: wh.read(t) for t in LOAD_ORDER}
    counts = reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("row_count"))
                                            .select(F.lit(t).alias("table_name"), "row_count")
                                            for t, df in tables.items()]).collect()  # one row per table
    rows = {r["table_name"]: r["row_count"] for r in counts}
    return spark.createDataFrame([(t, rows[t], tables[t].schema.simpleString()) for t in LOAD_ORDER],
                                 "table_name string, row_count bigint, table_schema string")


def snapshot_tables(spark: SparkSession, root: str, target: str | None = None,
                    suffix: str = "2") -> DataFrame:
    """Replace full copies of the source tables as ``<name><suffix>``; row counts of the copies."""
    out = target or scratch_path(spark, "snapshot")
    rows = []
    for name in SNAPSHOT_TABLES:
        path = f"{out.rstrip('/')}/{name}{suffix}.parquet"
        read_table(spark, root, name).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def overwrite_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Empty a table and reload it, rounding to its declared types; returns it read back.

    Example table (sales_order_id bigint, total_due decimal(20,2), ratio
    decimal(3,2)), loaded from current orders with ratio = total_due /
    (total_due + 1) at three decimals. The casts to the declared types round
    half up; the earlier contents are replaced.
    """
    from churnmart.functions.orders import current_orders
    path = target or f"{scratch_path(spark, 'overwrite')}/orders_ratio"
    schema = "sales_order_id bigint, total_due decimal(20,2), ratio decimal(3,2)"
    declared = spark.createDataFrame([], schema).schema
    # Earlier contents that the reload must replace.
    spark.createDataFrame([(-1, Decimal("0.00"), Decimal("0.00"))], schema).write.mode("overwrite").parquet(path)
    cur = current_orders(read_table(spark, root, "sales_orders"))
    ratio = F.try_divide(F.col("total_due"), F.col("total_due") + F.lit(1)).cast("decimal(4,3)")
    rows = cur.select("sales_order_id", "total_due", ratio.alias("ratio"))
    rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]) \
        .write.mode("overwrite").parquet(path)
    return spark.read.schema(declared).parquet(path)


def warehouse_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """The key and not-null rules of the loaded warehouse, one row per table and rule."""
    def unique(table: str, cols: list[str]) -> DataFrame:
        df = tables[table]
        v = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.count(F.when(F.col("_n") > 1, 1)).alias("violations")))
        return v.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                        F.lit(", ".join(cols)).alias("column_names"), "violations")

    def not_null(table: str, col: str) -> DataFrame:
        v = tables[table].agg(F.count(F.when(F.col(col).isNull(), 1)).alias("violations"))
        return v.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                        F.lit(col).alias("column_names"), "violations")

    parts = [unique("dim_customer", ["customer_id"]),
             unique("dim_sales_person", ["sales_person_id", "customer_id"]),
             unique("fact_customer_churn", ["fact_id"]),
             not_null("fact_customer_churn", "sales_order_id"),
             unique("dim_date", ["date_id"])]
    return reduce(DataFrame.unionByName, parts).withColumn("violations", F.col("violations").cast("bigint"))


def check_constraints(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the warehouse, then report its key and not-null rules; raises on any violation."""
    wh = _warehouse(spark, warehouse)
    load_star(build_star(spark, root), wh)
    rows = warehouse_rules({t: wh.read(t) for t in LOAD_ORDER}).collect()  # five rule rows
    report = spark.createDataFrame(rows, "table_name string, rule string, column_names string, violations bigint")
    return constraints.enforce(report)


def dim_date(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The calendar from ``start`` to ``end``; by default the years that hold orders."""
    first, last = order_span(read_table(spark, root, "sales_orders")) if start is None or end is None else (start, end)
    return calendar(spark, start or first, end or last)


def list_dates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The calendar, newest day first; that of a loaded ``warehouse`` if given."""
    days = _warehouse(spark, warehouse).read("dim_date") if warehouse else dim_date(spark, root)
    return days.orderBy(F.col("date_id").desc())


def dim_customer(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return build_star(spark, root, as_of).table("dim_customer")


def list_customers(spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse: str | None = None) -> DataFrame:
    """The customer dimension, newest customer first; that of a loaded ``warehouse`` if given."""
    rows = _warehouse(spark, warehouse).read("dim_customer") if warehouse else dim_customer(spark, root, as_of)
    return rows.orderBy(F.col("customer_id").desc())


def dim_sales_person(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return build_star(spark, root, as_of).table("dim_sales_person")


def list_sales_people(spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse: str | None = None) -> DataFrame:
    """The salesperson dimension; that of a loaded ``warehouse`` if given."""
    return _warehouse(spark, warehouse).read("dim_sales_person") if warehouse else dim_sales_person(spark, root, as_of)


def fact_customer_churn(spark: SparkSession, root: str, warehouse: str | None = None,
                        as_of: dt.date = AS_OF, start: dt.date = CALENDAR_START,
                        end: dt.date = CALENDAR_END) -> DataFrame:
    """Build the fact, write it (rejected if fact_id or sales_order_id repeats or is null), read it back."""
    wh = _warehouse(spark, warehouse)
    build = build_star(spark, root, as_of, start, end)
    wh.write_many({FACT: build.table(FACT)}, check=_key_check, parts={FACT: fact_year(start)})
    return wh.read(FACT)


def fact_preview(spark: SparkSession, root: str, as_of: dt.date = AS_OF, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    return build_star(spark, root, as_of, start, end).fact_preview()


def list_facts(spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse: str | None = None) -> DataFrame:
    """The order facts, newest first; those of a loaded ``warehouse`` if given."""
    name = "fact_customer_churn"
    fact = _warehouse(spark, warehouse).read(name) if warehouse else build_star(spark, root, as_of).table(name)
    return (fact.select("fact_id", "date_id", "customer_id", "sales_order_id", "sales_person_id",
                        "total_due", "churn_ratio", "churn_score")
            .orderBy(F.col("fact_id").desc()))


# ----------------------------------------------------------------------------- refresh

def _loaded(spark: SparkSession, root: str, warehouse: str | None, tables: tuple[str, ...]) -> Warehouse:
    """The given warehouse, or a new one with ``tables`` as a load at the earlier cut-off leaves them."""
    wh = _warehouse(spark, warehouse)
    if warehouse is None:
        before = _previous_star(spark, root)
        wh.write_many({t: before.table(t) for t in tables}, check=_key_check, parts={FACT: fact_year(before.start)})
    return wh


def refresh_score_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF, warehouse: str | None = None) -> DataFrame:
    """Write new limits of the four stored band tables, ids and scores kept; returns them as read back."""
    wh = _loaded(spark, root, warehouse, tuple(BAND_TABLES))
    fresh = build_star(spark, root, as_of)
    wh.write_many({t: refresh.refresh_band_limits(wh.read(t), fresh.table(t)) for t in BAND_TABLES}, check=_key_check)
    return reduce(DataFrame.unionByName, [
        wh.read(t).select(F.lit(BAND_NAMES[t]).alias("band"), "score", F.col("lower_limit").cast(SPEND_LIMIT).alias("lower_limit"),
                          F.col("upper_limit").cast(SPEND_LIMIT).alias("upper_limit")) for t in BAND_TABLES])


def refresh_churn_ratio_grid(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write new ratios of the stored grid, from the stored band tables; returns it as read back."""
    wh = _loaded(spark, root, warehouse, (*BAND_TABLES, "dim_churn_ratio"))
    bands = ("dim_total_freq_score", "dim_recency_score", "dim_total_spent_score", "dim_sales_person_freq_score")
    fresh = scoring.churn_ratio_grid(spark, [wh.read(t) for t in bands])
    wh.write("dim_churn_ratio", refresh.refresh_ratio_grid(wh.read("dim_churn_ratio"), fresh),
             check=_table_key_check("dim_churn_ratio"))
    return wh.read("dim_churn_ratio")


def refresh_churn_score_bands(spark: SparkSession, root: str, quantiles: int = 10, levels: int = 5,
                              warehouse: str | None = None) -> DataFrame:
    """Write new limits and levels of the stored churn bands, from the stored grid; returns them as read back."""
    wh = _loaded(spark, root, warehouse, ("dim_churn_ratio", "dim_churn_score"))
    fresh = scoring.churn_score_bands(wh.read("dim_churn_ratio"), quantiles, levels)
    wh.write("dim_churn_score", refresh.refresh_churn_bands(wh.read("dim_churn_score"), fresh),
             check=_table_key_check("dim_churn_score"))
    return wh.read("dim_churn_score").select("churn_score", "lower_limit", "upper_limit", "churn_level")


def _latest_activity(spark: SparkSession, root: str):
    return latest_activity(read_table(spark, root, "sales_orders")).first()["latest"]


def extend_dim_date(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append the days through the latest activity's year to the stored calendar; returns it as read back."""
    wh = _loaded(spark, root, warehouse, ("dim_date",))
    dates = wh.read("dim_date")
    wh.write("dim_date", dates.unionByName(refresh.extend_dim_date(dates, _latest_activity(spark, root))),
             check=_table_key_check("dim_date"))
    return wh.read("dim_date")


CUSTOMER_COMPARE = ("first_name", "middle_name", "last_name", "current_recency", "current_recency_score",
                    "current_total_freq", "current_total_freq_score", "current_total_spent",
                    "current_total_spent_score")
REP_COMPARE = ("first_name", "middle_name", "last_name", "current_sales_person_frequency",
               "current_sales_person_frequency_score")


def merge_dim_customer(spark: SparkSession, root: str, null_safe: bool = False, warehouse: str | None = None) -> DataFrame:
    """Type-1 upsert of the stored customer dimension; returns it as read back."""
    wh = _loaded(spark, root, warehouse, ("dim_customer",))
    source = build_star(spark, root).table("dim_customer")
    wh.write("dim_customer", merge.type1_merge(wh.read("dim_customer"), source, ["customer_id"], CUSTOMER_COMPARE, null_safe),
             check=_table_key_check("dim_customer"))
    return wh.read("dim_customer")


def merge_dim_sales_person(spark: SparkSession, root: str, null_safe: bool = False,
                           warehouse: str | None = None) -> DataFrame:
    """Type-1 upsert of the stored rep dimension on (rep, customer); returns it as read back."""
    wh = _loaded(spark, root, warehouse, ("dim_sales_person",))
    source = build_star(spark, root).table("dim_sales_person")
    merged = merge.type1_merge(wh.read("dim_sales_person"), source, ["sales_person_id", "customer_id"], REP_COMPARE, null_safe)
    wh.write("dim_sales_person", merged, check=_table_key_check("dim_sales_person"))
    return wh.read("dim_sales_person").select("sales_person_id", "customer_id", *REP_COMPARE)


def _dated(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``orders`` with their date id in the calendar from ``start`` to ``end``, null outside."""
    return orders.withColumn("date_id", F.when(in_calendar(F.col("order_date"), start, end), date_id_of(F.col("order_date"), start)))


def _fresh_rows(build: StarBuild, start: dt.date, end: dt.date | None) -> DataFrame:
    rows = star.scored_fact_rows(build.scoring, build.customers, build.persons, start, None)
    if end is None:
        return rows.withColumn("date_id", date_id_of(F.col("order_date"), start))
    return _dated(rows, start, end)


def update_changed_facts(spark: SparkSession, root: str, compare_rounded: bool = False) -> DataFrame:
    """The fact loaded at the earlier cut-off with changed orders rewritten from current data.

    Fresh rows are scored now and dated against the calendar as extended to
    the latest activity; only rows with a date id can update a fact.
    """
    fact = _previous_star(spark, root).table("fact_customer_churn")
    latest = _latest_activity(spark, root)
    end = max(PREVIOUS_CALENDAR_END, dt.date(latest.year, 12, 31)) if latest else PREVIOUS_CALENDAR_END
    fresh = _fresh_rows(build_star(spark, root), CALENDAR_START, end)
    return refresh.update_changed_facts(fact, fresh, compare_rounded)


def _stored_span(wh: Warehouse) -> tuple[dt.date, dt.date]:
    """First and last day of the stored calendar; an empty one ends before it starts."""
    dates = wh.read("dim_date")
    start, last = first_day(dates) or CALENDAR_START, dates.agg(F.max("date_id")).first()[0] or 0
    return start, start + dt.timedelta(days=last - 1)


def _change_facts(wh: Warehouse, start: dt.date, changed: DataFrame | None, appended: DataFrame | None = None) -> None:
    """Commit a fact version with the rows of ``changed`` in place of their ``before``, and those of ``appended``.

    Only years that lose rows are written anew; a year that only gains some
    gets one more folder, and all other years keep their files.
    """
    year, rows, years = fact_year(start), appended, []
    if changed is not None:
        new = changed.drop("before")
        old = changed.select("before.date_id").select(year.alias("year")).distinct()
        years = [row["year"] for row in old.collect()]  # one row a year
        kept = wh.read_parts(FACT, years) if wh.folders(FACT) is not None else wh.read(FACT).filter(year.isin(*years))
        same = kept.join(changed.select("fact_id"), "fact_id", "left_anti")
        if 2 * changed.count() > kept.count():
            # The unchanged facts are the fewer ones: find their ids first, so that not all facts are shuffled whole.
            ids = kept.select("fact_id").join(changed.select("fact_id"), "fact_id", "left_anti")
            same = kept.join(materialize(ids, "unchanged"), "fact_id", "left_semi")
        rows = same.unionByName(new)
        rows = rows if appended is None else rows.unionByName(appended)
    wh.change_parts(FACT, rows, year, years, check=_table_key_check(FACT))


def append_new_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append current orders that the stored fact lacks; returns the appended rows as read back.

    The stored calendar is extended first. Ids continue after the loaded
    maximum in order-id order; orders outside the calendar get no date id.
    Only the new rows are written: the files of all earlier facts stay.
    """
    wh = _loaded(spark, root, warehouse, ("dim_date", FACT))
    extend_dim_date(spark, root, wh.root)
    start, end = _stored_span(wh)
    fact, fresh = wh.read(FACT), build_star(spark, root)
    loaded = fact.agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
    rows = star.scored_fact_rows(fresh.scoring, fresh.customers, fresh.persons, start, None)
    _change_facts(wh, start, None, refresh.append_new_facts(fact, rows, start, end))
    return wh.read(FACT).filter(F.col("fact_id") > loaded).select("fact_id", "sales_order_id", "customer_id", "date_id")


def apply_order_corrections(spark: SparkSession, root: str, warehouse: str, as_of: dt.date = AS_OF,
                            compare_rounded: bool = False) -> DataFrame:
    """Bring corrected orders into the facts of a stored warehouse and list the facts they changed.

    The stored band limits are renewed first, as the rewritten facts are
    scored by them. Facts keep their ids, none is added or removed, and only
    the years that hold changed facts are written. An order whose customer
    isn't in the stored dimension, or whose date isn't in the stored calendar,
    leaves its fact as it is. Returns one row for each fact whose stored date,
    customer, rep or amounts are different now; a second run returns none.
    """
    wh = _warehouse(spark, warehouse)
    fresh = build_star(spark, root, as_of)
    wh.write_many({t: refresh.refresh_band_limits(wh.read(t), fresh.table(t)) for t in BAND_TABLES}, check=_key_check)
    start, end = _stored_span(wh)
    found = refresh.changed_or_new_orders(wh.read(FACT), _dated(fresh.scoring.orders, start, end), compare_rounded)
    rows = star.scored_fact_rows(fresh.scoring, fresh.customers, fresh.persons, start, None, wh.read("dim_customer"),
                                 found.filter("fact_id IS NOT NULL"))
    changed = materialize(refresh.fact_rows(rows), "corrections")
    if not changed.isEmpty():
        _change_facts(wh, start, changed)
    stored = ("date_id", "customer_id", "sales_person_id", "sub_total", "tax", "freight", "total_due")
    moved = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col("before")[c]) for c in stored])
    pairs = [column for c in ("customer_id", "sales_person_id", "total_due", "churn_ratio")
             for column in (F.col("before")[c].alias(f"{c}_before"), F.col(c).alias(f"{c}_after"))]
    return changed.filter(moved).select("fact_id", "sales_order_id", *pairs)


def rescore_stored_customers(spark: SparkSession, root: str, warehouse: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rescore the customers of a stored warehouse without a full refresh and list those whose scores moved.

    Renews the limits of the three customer band tables, then merges the
    customer dimension; all other tables stay. Returns the new customers and
    those with another score, with the scores before and after.
    """
    wh, fresh = _warehouse(spark, warehouse), build_star(spark, root, as_of)
    bands = ("dim_total_freq_score", "dim_recency_score", "dim_total_spent_score")
    old = wh.read("dim_customer")
    changed = {t: refresh.refresh_band_limits(wh.read(t), fresh.table(t)) for t in bands}
    changed["dim_customer"] = merge.type1_merge(old, fresh.table("dim_customer"), ["customer_id"], CUSTOMER_COMPARE)
    wh.write_many(changed, check=_key_check)
    scores = {"current_total_freq_score": "frequency_score", "current_recency_score": "recency_score", "current_total_spent_score": "spent_score"}
    before = old.select("customer_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"{name}_before") for c, name in scores.items()])
    after = wh.read("dim_customer").select("customer_id", *[F.col(c).alias(f"{name}_after") for c, name in scores.items()])
    moved = reduce(lambda a, b: a | b, [~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in scores.values()])
    return after.join(before, "customer_id", "left").filter(F.col("_known").isNull() | moved).select(
        "customer_id", F.col("_known").isNull().alias("is_new"), *[f"{name}_{side}" for name in scores.values() for side in ("before", "after")])


def report_stored_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Facts, customers, money and flagged facts by quarter and churn level, from the stored tables alone."""
    wh = _warehouse(spark, warehouse)
    facts = wh.read(FACT).select("date_id", "churn_score", "customer_id", "total_due", "churn_ratio")
    named = facts.join(wh.read("dim_date").select("date_id", "year", "quarter"), "date_id", "left").join(
        wh.read("dim_churn_score").select("churn_score", "churn_level"), "churn_score", "left")
    low = F.coalesce("churn_ratio", F.lit(0)) <= Decimal("0.5")
    return named.groupBy("year", "quarter", "churn_level").agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("customer_id").alias("customers"),
        F.sum("total_due").cast("decimal(38,2)").alias("total_due"), F.count_if(low).alias("flagged"))


def compare_with_reload(spark: SparkSession, root: str, warehouse: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How far the stored facts have drifted from those that a reload would write, column by column.

    Refreshes leave old scores on facts that they don't rewrite. Orders are
    matched by id; their row counts the orders that only one side has. Nothing
    is written to the warehouse.
    """
    wh = _warehouse(spark, warehouse)
    start, end = _stored_span(wh)
    build = build_star(spark, root, as_of, start, end)
    # Fact ids aren't compared, so the reloaded facts need no numbers.
    fresh = star.unnumbered_facts(build.scoring, build.customers, build.persons, start, end)
    reload = wh.conform(FACT, fresh.withColumn("fact_id", F.lit(None)))
    columns = [c for c in WAREHOUSE_SCHEMAS[FACT].fieldNames() if c not in ("fact_id", "sales_order_id")]
    side = lambda facts, name: facts.select("sales_order_id", F.struct(*columns).alias(name))
    both = side(wh.read(FACT), "stored").join(side(reload, "fresh"), "sales_order_id", "full")
    matched = F.col("stored").isNotNull() & F.col("fresh").isNotNull()
    row = both.agg(F.count(F.lit(1)).alias("orders"), F.count_if(matched).alias("matched"),
                   *[F.count_if(matched & ~F.col("stored")[c].eqNullSafe(F.col("fresh")[c])).alias(c) for c in columns]).first()
    rows = [("sales_order_id", row["orders"], row["orders"] - row["matched"])] + [(c, row["matched"], row[c]) for c in columns]
    return spark.createDataFrame([(*r, r[2] / r[1] if r[1] else None) for r in rows],
                                 "column_name string, compared bigint, differing bigint, differing_share double")


def refresh_warehouse(spark: SparkSession, root: str, warehouse: str | None = None,
                      as_of: dt.date = AS_OF, compare_rounded: bool = False,
                      null_safe: bool = False, load_previous: bool | None = None) -> DataFrame:
    """Bring a loaded warehouse up to date with the sources.

    A given ``warehouse`` is refreshed as it stands. Without one, a new
    warehouse is first loaded from the orders before the earlier cut-off, as a
    stand-in for yesterday's load; ``load_previous`` overrides either. Then, in
    order: band limits, ratio grid and churn bands are updated by key; the
    calendar is extended; both dimensions are merged; changed facts are
    rewritten and new ones appended; years without changes keep their files.
    Returns each table's number of rows before and after the refresh.
    """
    wh = _warehouse(spark, warehouse)
    if load_previous if load_previous is not None else warehouse is None:
        load_star(_previous_star(spark, root), wh)
    fresh = build_star(spark, root, as_of)
    before = {table: wh.read(table).count() for table in LOAD_ORDER}
    # Every table but the fact depends only on its own previous version and the
    # fresh build, so the nine are written and checked together.
    updated = {table: refresh.refresh_band_limits(wh.read(table), fresh.table(table)) for table in BAND_TABLES}
    updated["dim_churn_ratio"] = refresh.refresh_ratio_grid(wh.read("dim_churn_ratio"),
                                                            fresh.table("dim_churn_ratio"))
    updated["dim_churn_score"] = refresh.refresh_churn_bands(wh.read("dim_churn_score"),
                                                             fresh.table("dim_churn_score").drop("churn_score_id"))
    dates = wh.read("dim_date")
    updated["dim_date"] = dates.unionByName(refresh.extend_dim_date(dates, _latest_activity(spark, root)))
    updated["dim_customer"] = merge.type1_merge(wh.read("dim_customer"), fresh.table("dim_customer"),
                                                ["customer_id"], CUSTOMER_COMPARE, null_safe)
    updated["dim_sales_person"] = merge.type1_merge(wh.read("dim_sales_person"), fresh.table("dim_sales_person"),
                                                    ["sales_person_id", "customer_id"], REP_COMPARE, null_safe)
    after = wh.write_many(updated, check=_key_check)
    # Date ids count from the stored calendar's own first day.
    start, end = _stored_span(wh)
    # The current orders are compared once, where they are already dealt by id: those with a date id may update facts,
    # all may be appended. Only what is found is scored.
    fact = wh.read(FACT)
    found = refresh.changed_or_new_orders(fact, _dated(fresh.scoring.orders, start, end), compare_rounded)
    found = star.scored_fact_rows(fresh.scoring, fresh.customers, fresh.persons, start, None,
                                  orders=found.withColumn("before", F.struct("before.date_id")))
    found = materialize(refresh.fact_rows(found), "changed")
    # Rewriting keeps every fact id and order id, so new orders are found against the previous version.
    new = found.filter("fact_id IS NULL").drop("fact_id", "before")
    _change_facts(wh, start, found.filter("fact_id IS NOT NULL"), refresh.number_new_facts(fact, new))
    after[FACT] = wh.read(FACT).count()
    return spark.createDataFrame([(t, before[t], after[t]) for t in LOAD_ORDER], "table_name string, rows_before bigint, rows_after bigint")
