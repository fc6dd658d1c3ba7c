"""Synthetic order batches in a stored order table."""

from pyspark.sql import functions as F

from churnmart.plans import feed
from churnmart.sources.schemas import SOURCE_SCHEMAS
from churnmart.sources.tables import read_table
from churnmart.sources.warehouse import Warehouse
from helpers import assert_same_rows, duck


def test_a_new_batch_replaces_the_earlier_one(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    feed.store_orders(spark, odd, store)
    source = read_table(spark, odd, "sales_orders")
    from_id = source.agg(F.max("sales_order_id")).first()[0] + 1
    first = feed.replace_order_batch(spark, odd, store, from_id, n=300, seed=1).collect()
    second = feed.replace_order_batch(spark, odd, store, from_id, n=200, seed=2)
    rows = second.collect()
    assert len(first) == 300 and sorted(r.sales_order_id for r in rows) == list(range(from_id, from_id + 200))
    assert not {r.rowguid for r in first} & {r.rowguid for r in rows} and len({r.rowguid for r in rows}) == 200
    wh = Warehouse(spark, store, SOURCE_SCHEMAS)
    assert_same_rows(wh.read("sales_orders").filter(F.col("sales_order_id") < from_id).collect(), source.collect())
    again = feed.replace_order_batch(spark, odd, store, from_id, n=200, seed=2)
    assert sorted(again.collect()) == sorted(rows)

    nulls = {name for row in rows for name, value in row.asDict().items() if value is None}
    assert nulls <= {"credit_card_id", "comment"}
    latest = duck(odd).execute("SELECT greatest(max(order_date), max(due_date), max(ship_date), max(modified_date)) FROM sales_orders").fetchone()[0]
    assert min(r.order_date for r in rows) > latest and all(r.modified_date == r.ship_date for r in rows)
    con = duck(odd)
    customers = {c: (t, p, s) for c, t, p, s in con.execute("SELECT customer_id, territory_id, person_id, store_id FROM customers").fetchall()}
    cards = set(con.execute("SELECT business_entity_id, credit_card_id FROM person_cards").fetchall())
    places = set(con.execute("SELECT business_entity_id, address_id FROM entity_addresses").fetchall())
    for r in rows:
        territory, person, shop = customers[r.customer_id]
        assert r.territory_id == territory and r.bill_to_address_id == r.ship_to_address_id
        assert (person if shop is None else shop, r.bill_to_address_id) in places
        assert (person, r.credit_card_id) in cards if r.credit_card_id is not None else person not in {p for p, _ in cards}


def test_parts_with_smaller_ids_are_not_written_again(spark, odd, tmp_path, monkeypatch):
    from churnmart.functions import orders
    for module in (orders, feed):
        monkeypatch.setattr(module, "ORDERS_PER_PART", 100)
    store = str(tmp_path / "store")
    feed.store_orders(spark, odd, store)
    wh = Warehouse(spark, store, SOURCE_SCHEMAS)
    before = wh.folders("sales_orders")
    from_id = read_table(spark, odd, "sales_orders").agg(F.max("sales_order_id")).first()[0] + 1
    feed.replace_order_batch(spark, odd, store, from_id, n=10)
    gone = set(before) - set(wh.folders("sales_orders"))
    assert len(before) > 2 and all(int(folder.split("part=")[1]) >= from_id // 100 for folder in gone)
