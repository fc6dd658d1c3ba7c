"""Store reports on small made-up tables: right counts, and no shuffle of the rows that a rep's stores multiply."""

import datetime as dt
from decimal import Decimal

import pytest

from churnmart.operators import stores as store_ops
from helpers import plan_of


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(i, i % 3, [7, 8, None, 99][i % 4], dt.datetime(2020 + i % 2, 5, 1), Decimal(1)) for i in range(24)]
    return spark.createDataFrame(rows, "sales_order_id long, customer_id long, sales_person_id long, order_date timestamp_ntz, total_due decimal(19,4)")


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, "c", 8), (4, "d", None)], "business_entity_id long, name string, sales_person_id long")


def counted(orders, served):
    """Orders per (customer, store, year), where ``served`` has the stores of each rep."""
    expected = {}
    for r in orders.collect():
        for store in served.get(r.sales_person_id, [None]):
            key = r.customer_id, store, r.order_date.year
            expected[key] = expected.get(key, 0) + 1
    return expected


def test_places_of_a_store_are_joined_without_a_shuffle_of_their_texts(spark, orders, stores):
    places = [(1, 10, 1), (1, 11, 1), (1, 12, 2), (2, 10, 1)]  # two addresses of store 1 read the same
    addresses = [(10, "x", None, 5), (11, "x", None, 5), (12, "y", "z", 6)]
    found = store_ops.store_purchase_geography(
        orders, stores, spark.createDataFrame(places, "business_entity_id long, address_id long, address_type_id long"),
        spark.createDataFrame(addresses, "address_id long, address_line1 string, address_line2 string, state_province_id long"),
        spark.createDataFrame([(5, "US", "P", 1)], "state_province_id long, country_region_code string, name string, territory_id long"),
        spark.createDataFrame([(1, "Home")], "address_type_id long, name string"))
    counts = {(r.store_id, r.address_line1): 0 for r in found.collect()}
    for r in found.collect():
        counts[r.store_id, r.address_line1] += r.purchase_count
    assert counts == {(1, "x"): 12, (1, "y"): 6, (2, "x"): 6, (3, None): 6, (None, None): 12}
    assert not [line for line in plan_of(found).splitlines() if "Exchange hashpartitioning" in line and "address_line1" in line]
