"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on the odd-data copy."""

import pytest

from churnmart.plans import feed, measures, reference_sql as ref, reports, stores, warehouse
from helpers import assert_same_rows, duck

CASES = {
    "read_source": (measures.read_source, ref.READ_SOURCE_SQL),
    "normalize_orders": (measures.normalize_orders, ref.NORMALIZE_ORDERS_SQL),
    "customer_frequency": (measures.customer_frequency, ref.CUSTOMER_FREQUENCY_SQL),
    "customer_spend": (measures.customer_spend, ref.CUSTOMER_SPEND_SQL),
    "customer_recency": (measures.customer_recency, ref.CUSTOMER_RECENCY_SQL),
    "customer_metrics": (measures.customer_metrics, ref.CUSTOMER_METRICS_SQL),
    "rep_frequency": (measures.rep_frequency, ref.REP_FREQUENCY_SQL),
    "rep_purchase_counts": (measures.rep_purchase_counts, ref.REP_PURCHASE_COUNTS_SQL),
    "latest_activity_date": (measures.latest_activity_date, ref.LATEST_ACTIVITY_DATE_SQL),
    "exact_ntile": (measures.exact_ntile, ref.EXACT_NTILE_SQL),
    "upper_quartile_limits": (measures.upper_quartile_limits, ref.UPPER_QUARTILE_LIMITS_SQL),
    "frequency_bands": (measures.frequency_bands, ref.FREQUENCY_BANDS_SQL),
    "recency_bands": (measures.recency_bands, ref.RECENCY_BANDS_SQL),
    "spend_bands": (measures.spend_bands, ref.SPEND_BANDS_SQL),
    "rep_frequency_bands": (measures.rep_frequency_bands, ref.REP_FREQUENCY_BANDS_SQL),
    "customer_scores": (measures.customer_scores, ref.CUSTOMER_SCORES_SQL),
    "churn_ratio": (measures.churn_ratio, ref.CHURN_RATIO_SQL),
    "churn_level": (measures.churn_level, ref.CHURN_LEVEL_SQL),
    "churn_score_distribution": (measures.churn_score_distribution, ref.CHURN_SCORE_DISTRIBUTION_SQL),
    "churn_score_bands": (measures.churn_score_bands, ref.CHURN_SCORE_BANDS_SQL),
    "churn_ratio_grid": (measures.churn_ratio_grid, ref.CHURN_RATIO_GRID_SQL),
    "assign_surrogate_keys": (measures.assign_surrogate_keys, ref.ASSIGN_SURROGATE_KEYS_SQL),
    "dim_date": (warehouse.dim_date, ref.DIM_DATE_SQL),
    "dim_customer": (warehouse.dim_customer, ref.DIM_CUSTOMER_SQL),
    "dim_sales_person": (warehouse.dim_sales_person, ref.DIM_SALES_PERSON_SQL),
    "fact_preview": (warehouse.fact_preview, ref.FACT_PREVIEW_SQL),
    "fact_customer_churn": (warehouse.fact_customer_churn, ref.FACT_CUSTOMER_CHURN_SQL),
    "yearly_customer_frequency": (reports.yearly_customer_frequency, ref.YEARLY_CUSTOMER_FREQUENCY_SQL),
    "yearly_customer_spend": (reports.yearly_customer_spend, ref.YEARLY_CUSTOMER_SPEND_SQL),
    "yearly_frequency_summary": (reports.yearly_frequency_summary, ref.YEARLY_FREQUENCY_SUMMARY_SQL),
    "yearly_spend_summary": (reports.yearly_spend_summary, ref.YEARLY_SPEND_SUMMARY_SQL),
    "yearly_frequency_quartiles": (reports.yearly_frequency_quartiles, ref.YEARLY_FREQUENCY_QUARTILES_SQL),
    "yearly_spend_quartiles": (reports.yearly_spend_quartiles, ref.YEARLY_SPEND_QUARTILES_SQL),
    "latest_order": (reports.latest_order, ref.LATEST_ORDER_SQL),
    "latest_order_by_horizon": (reports.latest_order_by_horizon, ref.LATEST_ORDER_BY_HORIZON_SQL),
    "yearly_store_frequency": (reports.yearly_store_frequency, ref.YEARLY_STORE_FREQUENCY_SQL),
    "store_frequency_summary": (reports.store_frequency_summary, ref.STORE_FREQUENCY_SUMMARY_SQL),
    "store_share": (stores.store_share, ref.STORE_SHARE_SQL),
    "dim_store": (stores.dim_store, ref.DIM_STORE_SQL),
    "store_purchase_geography": (stores.store_purchase_geography, ref.STORE_PURCHASE_GEOGRAPHY_SQL),
    "enrich_orders": (feed.enrich_orders, ref.ENRICH_ORDERS_SQL),
    "order_version_audit": (reports.order_version_audit, ref.ORDER_VERSION_AUDIT_SQL),
    "validate_sources": (feed.validate_sources, ref.VALIDATE_SOURCES_SQL),
    "territory_churn_summary": (reports.territory_churn_summary, ref.TERRITORY_CHURN_SUMMARY_SQL),
    "rep_churn_exposure": (reports.rep_churn_exposure, ref.REP_CHURN_EXPOSURE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, root).collect()]
    expected = duck(root).execute(sql).fetchall()
    if name == "validate_sources":
        got = [r[:2] for r in got]
    assert_same_rows(got, expected, name)
