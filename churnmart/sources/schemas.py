"""Declared schemas of the source extract and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(19, 4)
AMOUNT = DecimalType(20, 2)
SPEND_LIMIT = DecimalType(20, 4)
LIMIT = DecimalType(10, 2)
RATIO = DecimalType(4, 3)
STORED_RATIO = DecimalType(3, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S, T, B = LongType(), IntegerType(), StringType(), TimestampNTZType(), BooleanType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    "sales_orders": _schema(
        ("sales_order_id", L), ("revision_number", I), ("order_date", T), ("due_date", T),
        ("ship_date", T), ("status", I), ("online_order_flag", B), ("customer_id", L),
        ("sales_person_id", L), ("territory_id", L), ("bill_to_address_id", L),
        ("ship_to_address_id", L), ("ship_method_id", I), ("credit_card_id", L),
        ("sub_total", MONEY), ("tax_amt", MONEY), ("freight", MONEY), ("total_due", MONEY),
        ("comment", S), ("rowguid", S), ("modified_date", T)),
    "customers": _schema(
        ("customer_id", L), ("person_id", L), ("store_id", L), ("territory_id", L),
        ("account_number", S), ("rowguid", S), ("modified_date", T)),
    "persons": _schema(
        ("business_entity_id", L), ("person_type", S), ("title", S), ("first_name", S),
        ("middle_name", S), ("last_name", S), ("suffix", S), ("email_promotion", I),
        ("modified_date", T)),
    "sales_people": _schema(
        ("business_entity_id", L), ("territory_id", L), ("sales_quota", MONEY), ("bonus", MONEY),
        ("commission_pct", DecimalType(10, 4)), ("sales_ytd", MONEY), ("modified_date", T)),
    "stores": _schema(
        ("business_entity_id", L), ("name", S), ("sales_person_id", L), ("demographics", S),
        ("rowguid", S), ("modified_date", T)),
    "store_changes": _schema(
        ("change_id", L), ("business_entity_id", L), ("change_type", S), ("name", S),
        ("sales_person_id", L), ("changed_at", T)),
    "entity_addresses": _schema(
        ("business_entity_id", L), ("address_id", L), ("address_type_id", L), ("modified_date", T)),
    "addresses": _schema(
        ("address_id", L), ("address_line1", S), ("address_line2", S), ("city", S),
        ("state_province_id", L), ("postal_code", S), ("modified_date", T)),
    "person_cards": _schema(
        ("business_entity_id", L), ("credit_card_id", L), ("modified_date", T)),
    "state_provinces": _schema(
        ("state_province_id", L), ("state_province_code", S), ("country_region_code", S),
        ("name", S), ("territory_id", L), ("is_only_state_province_flag", B), ("modified_date", T)),
    "territories": _schema(
        ("territory_id", L), ("name", S), ("country_region_code", S), ("group_name", S),
        ("modified_date", T)),
    "address_types": _schema(("address_type_id", L), ("name", S), ("modified_date", T)),
}

# Source tables copied by the snapshot job, in the order they are written.
SNAPSHOT_TABLES = (
    "sales_orders", "customers", "persons", "sales_people", "stores", "person_cards",
    "entity_addresses", "addresses", "state_provinces", "territories",
)

BAND_SCHEMA = _schema(("score", I), ("lower_limit", LIMIT), ("upper_limit", LIMIT))
SPEND_BAND_SCHEMA = _schema(("score", I), ("lower_limit", SPEND_LIMIT), ("upper_limit", SPEND_LIMIT))

# The ten warehouse tables, with the keys that must be unique and not null.
WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_total_freq_score": _schema(("total_freq_score_id", L), ("score", I),
                                    ("lower_limit", LIMIT), ("upper_limit", LIMIT)),
    "dim_recency_score": _schema(("recency_score_id", L), ("score", I),
                                 ("lower_limit", LIMIT), ("upper_limit", LIMIT)),
    "dim_total_spent_score": _schema(("total_spent_score_id", L), ("score", I),
                                     ("lower_limit", SPEND_LIMIT), ("upper_limit", SPEND_LIMIT)),
    "dim_sales_person_freq_score": _schema(("sales_person_freq_score_id", L), ("score", I),
                                           ("lower_limit", LIMIT), ("upper_limit", LIMIT)),
    "dim_churn_ratio": _schema(
        ("churn_ratio_id", L), ("total_frequency_score", I), ("recency_score", I),
        ("total_spent_score", I), ("sales_person_freq_score", I), ("churn_ratio", RATIO)),
    "dim_churn_score": _schema(
        ("churn_score_id", L), ("churn_score", I), ("lower_limit", RATIO), ("upper_limit", RATIO),
        ("churn_level", S)),
    "dim_date": _schema(("date_id", L), ("day", I), ("month", I), ("year", I), ("quarter", I)),
    "dim_customer": _schema(
        ("customer_id", L), ("first_name", S), ("middle_name", S), ("last_name", S),
        ("current_recency", I), ("current_recency_score", I), ("current_total_freq", L),
        ("current_total_freq_score", I), ("current_total_spent", AMOUNT),
        ("current_total_spent_score", I)),
    "dim_sales_person": _schema(
        ("sales_person_id", L), ("first_name", S), ("middle_name", S), ("last_name", S),
        ("customer_id", L), ("current_sales_person_frequency", L),
        ("current_sales_person_frequency_score", I)),
    "fact_customer_churn": _schema(
        ("fact_id", L), ("date_id", L), ("customer_id", L), ("sales_order_id", L),
        ("sales_person_id", L), ("sub_total", AMOUNT), ("tax", AMOUNT), ("freight", AMOUNT),
        ("total_due", AMOUNT), ("total_spent", AMOUNT), ("sales_person_frequency", L),
        ("sales_person_frequency_score", I), ("total_spent_score", DoubleType()),
        ("total_frequency", L), ("total_frequency_score", I), ("recency", I),
        ("recency_score", I), ("churn_ratio", STORED_RATIO), ("churn_score", I)),
}

WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_total_freq_score": ("total_freq_score_id",),
    "dim_recency_score": ("recency_score_id",),
    "dim_total_spent_score": ("total_spent_score_id",),
    "dim_sales_person_freq_score": ("sales_person_freq_score_id",),
    "dim_churn_ratio": ("churn_ratio_id",),
    "dim_churn_score": ("churn_score_id",),
    "dim_date": ("date_id",),
    "dim_customer": ("customer_id",),
    "dim_sales_person": ("sales_person_id", "customer_id"),
    "fact_customer_churn": ("fact_id",),
}

# Measures that are kept up to date from batches of order rows.
MEASURE_SCHEMAS: dict[str, StructType] = {
    "order_versions": _schema(
        ("sales_order_id", L), ("revision_number", I), ("customer_id", L), ("sales_person_id", L), ("order_date", T),
        ("total_due", DecimalType(19, 4))),
    "customer_measures": _schema(
        ("customer_id", L), ("total_frequency", L), ("total_spent", DecimalType(29, 4)), ("last_order_date", T)),
    "pair_measures": _schema(("customer_id", L), ("sales_person_id", L), ("sales_person_frequency", L)),
    # How many customers, pairs or orders have each value of a measure.
    "measure_values": _schema(("measure", S), ("value", DecimalType(38, 4)), ("n", L)),
}

# Store tables of the store analytics (not part of the ten-table warehouse).
STORE_SCHEMAS: dict[str, StructType] = {
    "dim_store": _schema(
        ("business_entity_id", L), ("sales_person_id", L), ("store_name", S),
        ("address_line1", S), ("address_line2", S), ("postal_code", S),
        ("country_region_code", S), ("state_name", S)),
    "dim_store_freq_score": BAND_SCHEMA,
    "dim_store_churn_score": _schema(("store_freq_score", I), ("churn_level", S)),
}
