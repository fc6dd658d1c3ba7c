"""Store analytics: purchases reached through a customer's salesperson, shares and store dimension."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions.bands import Bands, QuartileLimits, equal_width_edges, quartile_limits
from churnmart.functions.joins import hot_keys, lookup_join
from churnmart.operators.merge import overwrite_merge
from churnmart.operators.reports import _store_fanout
from churnmart.operators.scoring import churn_level
from churnmart.session import materialize
from churnmart.sources.schemas import LIMIT


def _rep_counts(current: DataFrame) -> DataFrame:
    return materialize(current.groupBy("customer_id", "sales_person_id").agg(F.count(F.lit(1)).alias("_c")))


def store_counts(counts: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders ``_c`` per customer and rep as ``store_count`` per customer and store.

    An order counts once for each store of its rep, and for the null store when there is none.
    """
    total = counts.agg(F.sum("_c")).first()[0] or 0
    return (_store_fanout(counts, stores, "_c", total)
            .groupBy("customer_id", "store_id").agg(F.sum("_c").alias("store_count")))


def store_share(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Share of each customer's orders per store reached through the rep, half up to two decimals.

    The rounding is done in integers, floor((200a + b) / 2b) / 100, so it is
    exact; shares of one customer may add to more than 1.
    """
    per_rep = _rep_counts(current)
    totals = per_rep.groupBy("customer_id").agg(F.sum("_c").alias("_total"))
    counts = store_counts(per_rep, stores).join(totals, "customer_id", "inner")
    hundredths = F.expr("(200 * store_count + _total) div (2 * _total)")
    return counts.select("customer_id", "store_id",
                         (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(LIMIT).alias("share"))


def store_share_bands(shares: DataFrame) -> DataFrame:
    """Ten equal-width bands over the shares; the top edge is the maximum share itself."""
    rows = materialize(shares.select("share"))
    limits = quartile_limits(rows, "share")
    edges = equal_width_edges(limits, scale=2, pad=0)
    return Bands.from_edges(edges).frame(shares.sparkSession, LIMIT)


def store_churn_levels(bands: DataFrame, quantiles: int = 10, levels: int = 5) -> DataFrame:
    """Risk level per store share score: scores tiled into as many tiles as there are scores.

    With one tile per distinct score the tile is the score's rank, and the
    level follows the churn level rule. The band table has ten rows.
    """
    scores = bands.select(F.col("score").alias("store_freq_score")).distinct()
    w = Window.orderBy("store_freq_score")
    return (scores.withColumn("_tile", F.row_number().over(w))
            .select("store_freq_score", churn_level(F.col("_tile"), quantiles, levels).alias("churn_level")))


def dim_store(stores: DataFrame, entity_addresses: DataFrame, addresses: DataFrame,
              state_provinces: DataFrame) -> DataFrame:
    """One row per store with its rep, lowest-id address, postal code, country and province."""
    first_address = (entity_addresses.groupBy("business_entity_id")
                     .agg(F.min("address_id").alias("address_id")))
    provinces = state_provinces.select("state_province_id", "country_region_code",
                                       F.col("name").alias("state_name"))
    return (stores.select("business_entity_id", "sales_person_id", F.col("name").alias("store_name"))
            .join(first_address, "business_entity_id", "left")
            .join(addresses.select("address_id", "address_line1", "address_line2", "postal_code",
                                   "state_province_id"), "address_id", "left")
            .join(provinces, "state_province_id", "left")
            .select("business_entity_id", "sales_person_id", "store_name", "address_line1",
                    "address_line2", "postal_code", "country_region_code", "state_name"))


def apply_store_changes(stores: DataFrame, changes: DataFrame) -> DataFrame:
    """The store table after the change feed, applied in (changed_at, change_id) order.

    An 'insert' adds a store unless the id exists, when it acts as a rename;
    a 'rename' of an existing id sets the name and modified date, and the rep
    when the change names one; renames of unknown ids are ignored. Each id's
    changes fold into one row with ordered aggregates (last name, last
    non-null rep), then replace or extend the store rows.
    """
    seq = F.struct("changed_at", "change_id")
    known = stores.select("business_entity_id", F.lit(True).alias("_existing"))
    first_insert = (changes.filter(F.col("change_type") == "insert")
                    .groupBy("business_entity_id").agg(F.min(seq).alias("_first_insert")))
    applicable = (changes.withColumn("_seq", seq)
                  .join(known, "business_entity_id", "left")
                  .join(first_insert, "business_entity_id", "left")
                  .filter(F.col("_existing") | (F.col("_seq") >= F.col("_first_insert"))))
    folded = applicable.groupBy("business_entity_id").agg(
        F.max_by("name", "_seq").alias("_name"),
        F.max("_seq").getField("changed_at").alias("_changed_at"),
        F.max_by("sales_person_id", F.when(F.col("sales_person_id").isNotNull(), F.col("_seq"))).alias("_rep"),
        F.max("_existing").alias("_existing"))
    updated = (stores.join(folded, "business_entity_id", "left")
               .select("business_entity_id",
                       F.when(F.col("_name").isNotNull(), F.col("_name")).otherwise(F.col("name")).alias("name"),
                       F.coalesce(F.col("_rep"), F.col("sales_person_id")).alias("sales_person_id"),
                       "demographics", "rowguid",
                       F.coalesce(F.col("_changed_at"), F.col("modified_date")).alias("modified_date")))
    inserted = (folded.filter(F.col("_existing").isNull())
                .select("business_entity_id", F.col("_name").alias("name"), F.col("_rep").alias("sales_person_id"),
                        F.lit(None).cast("string").alias("demographics"), F.lit(None).cast("string").alias("rowguid"),
                        F.col("_changed_at").alias("modified_date")))
    return updated.unionByName(inserted)


def upsert_dim_store(target: DataFrame, source: DataFrame) -> DataFrame:
    """Store dimension refresh: every source key overwrites its target row; new keys are added."""
    return overwrite_merge(target, source, ["business_entity_id"])


def store_places(stores: DataFrame, entity_addresses: DataFrame, addresses: DataFrame, state_provinces: DataFrame,
                 address_types: DataFrame) -> DataFrame:
    """Each store with its addresses, their provinces and types; one row with nulls for a store without any."""
    store_rows = stores.select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store_name"))
    provinces = state_provinces.select("state_province_id", "country_region_code", F.col("name").alias("state_province_name"), "territory_id")
    located = (entity_addresses.select(F.col("business_entity_id").alias("store_id"), "address_id", "address_type_id")
               .join(store_rows, "store_id", "left_semi")
               .join(addresses.select("address_id", "address_line1", "address_line2", "state_province_id"), "address_id", "left")
               .join(provinces, "state_province_id", "left")
               .join(address_types.select("address_type_id", F.col("name").alias("address_type_name")), "address_type_id", "left"))
    return store_rows.join(located, "store_id", "left")


def store_purchase_geography(current: DataFrame, stores: DataFrame, entity_addresses: DataFrame,
                             addresses: DataFrame, state_provinces: DataFrame,
                             address_types: DataFrame) -> DataFrame:
    """Purchases per customer and store address with province, country, territory and address type.

    Orders are reduced to (customer, rep) counts before fanning out to the
    rep's stores and each store's addresses; an order counts once per store
    address. Missing matches give nulls, which group together. The places are
    put together per store first, so that counts without a store, which may be
    a third of them, go through one join and are spread in it. Equal places of
    a store are one row that says how many they are, so the joined rows are
    the result and the many texts in them are never shuffled.
    """
    counts = _rep_counts(current)
    total = counts.agg(F.sum("_c")).first()[0] or 0
    reached = store_counts(counts, stores).withColumnRenamed("store_count", "_c")
    places = store_places(stores, entity_addresses, addresses, state_provinces, address_types)
    place = ["store_id", "store_name", "address_line1", "address_line2", "country_region_code",
             "state_province_name", "territory_id", "address_type_id", "address_type_name"]
    places = materialize(places.groupBy(*place).agg(F.count(F.lit(1)).alias("_times")), "places")
    hot = hot_keys(reached.groupBy("store_id").agg(F.sum("_c").alias("_c")), ["store_id"], "_c", total)
    geo = lookup_join(reached, places, ["store_id"], "left", small_rows=places.count(), hot=hot, salt_col="customer_id")
    times = F.coalesce("_times", F.lit(1))  # none: no such store
    return geo.select("customer_id", *place, (F.col("_c") * times).cast("bigint").alias("purchase_count"))
