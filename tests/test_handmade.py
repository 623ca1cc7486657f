"""Hand-made edge cases of the sheet, the feed and the repair (all rows made up for the test)."""

from decimal import Decimal

import pytest

from rows import EAV, TS, frame, tables, value

from shoplake.operators import feed, sheet
from shoplake.operators.eav import attribute_ids
from shoplake.operators.repair import (
    RepairOptions,
    order_children,
    quote_children,
    repair_audit,
    repair_order,
    select_orders,
)


def _sheet_tables(spark, extra_values, products=None):
    products = products or [{"entity_id": 1, "sku": "A", "type_id": "simple"}]
    varchar = [value(1, 71, 0, "Mug")]
    text = [value(1, 72, 0, "Red")]
    dec = [value(1, 75, 0, "10.0000"), value(1, 76, 0, "8.0000")]
    for row in extra_values:
        {"varchar": varchar, "text": text, "decimal": dec}[row.pop("table")].append(row)
    return tables(
        spark,
        catalog_product_entity=products,
        eav_attribute=EAV,
        catalog_product_entity_varchar=varchar,
        catalog_product_entity_text=text,
        catalog_product_entity_decimal=dec,
    )


def test_sheet_defaults_without_overrides(spark):
    rows = sheet.attribute_sheet(_sheet_tables(spark, [])).collect()
    assert [tuple(r) for r in rows] == [("A", "Mug", "Red", Decimal("10.0000"), Decimal("8.0000"))]


def test_sheet_store_price_and_literal_name(spark):
    extra = [dict(value(1, 71, 1, "Tasse"), table="varchar"), dict(value(1, 75, 1, "9.5"), table="decimal")]
    t = _sheet_tables(spark, extra)
    assert sheet.attribute_sheet(t).collect()[0]["price"] == Decimal("9.5000")
    literal = sheet.attribute_sheet_literal(t).collect()[0]
    assert literal["price"] == "Tasse" and literal["special_price"] == "8.0000"


def test_sheet_description_override_without_store_name(spark):
    t = _sheet_tables(spark, [dict(value(1, 72, 1, "Blau"), table="text")])
    assert sheet.attribute_sheet(t).collect()[0]["description"] == "Blau"
    assert sheet.attribute_sheet_literal(t).collect()[0]["description"] is None


def test_sheet_null_store_name_wins(spark):
    t = _sheet_tables(spark, [dict(value(1, 71, 1, None), table="varchar")])
    assert sheet.attribute_sheet(t).collect()[0]["name"] is None


def test_sheet_requires_default_rows_but_not_values(spark):
    products = [{"entity_id": 1, "sku": "A"}, {"entity_id": 2, "sku": "B"}, {"entity_id": 3, "sku": "C"}]
    extra = []
    for e in (2, 3):
        extra += [
            dict(value(e, 71, 0, "n"), table="varchar"),
            dict(value(e, 72, 0, "d"), table="text"),
            dict(value(e, 75, 0, "1"), table="decimal"),
        ]
    extra.append(dict(value(3, 76, 0, None), table="decimal"))
    got = sorted(r["sku"] for r in sheet.attribute_sheet(_sheet_tables(spark, extra, products)).collect())
    assert got == ["A", "C"]


def test_sheet_newest_duplicate_row_counts(spark):
    t = _sheet_tables(spark, [dict(value(1, 71, 0, "Newer", value_id=99999), table="varchar")])
    assert sheet.attribute_sheet(t).collect()[0]["name"] == "Newer"


def _feed_tables(spark, **over):
    base = dict(
        catalog_product_entity=[{"entity_id": 1, "sku": "A", "created_at": TS}],
        eav_attribute=EAV,
        catalog_product_entity_int=[value(1, 96, 0, 2), value(1, 96, 5, 1), value(1, 102, 0, 4)],
        catalog_product_entity_varchar=[value(1, 71, 0, "N" * 200)],
    )
    base.update(over)
    return tables(spark, **base)


def test_feed_enabled_in_any_store_and_missing_parts(spark):
    rows = feed.product_feed(_feed_tables(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["product_name"] == "N" * 200
    assert (r["availability"], r["full_url"], r["final_price"], r["full_image_link"]) == ("False", None, None, None)
    assert r["date_created"] == "March 05, 2020 12:07 AM" and r["product_enabled"] == "True"


def test_feed_visibility_tests(spark):
    products = [{"entity_id": i, "sku": str(i), "created_at": TS} for i in (1, 2, 3)]
    ints = [value(i, 96, 0, 1) for i in (1, 2, 3)] + [value(1, 102, 0, 1), value(2, 102, 0, None)]
    rows = feed.product_feed(_feed_tables(spark, catalog_product_entity=products, catalog_product_entity_int=ints))
    assert rows.count() == 0


def test_feed_price_text_and_image_choice(spark):
    prices = [{"entity_id": 1, "customer_group_id": 1, "website_id": 1, "final_price": "19.9999"}]
    gallery = [
        {"value_id": 11, "attribute_id": 88, "entity_id": 1, "value": "/a.jpg", "position": 3, "disabled": 0},
        {"value_id": 12, "attribute_id": 88, "entity_id": 1, "value": "/b.jpg", "position": 2, "disabled": 0},
        {"value_id": 13, "attribute_id": 88, "entity_id": 1, "value": "/c.jpg", "position": 1, "disabled": 1},
    ]
    stock = [{"item_id": 1, "product_id": 1, "is_in_stock": 1}]
    r = feed.product_feed(
        _feed_tables(
            spark,
            catalog_product_index_price=prices,
            catalog_product_entity_media_gallery=gallery,
            cataloginventory_stock_item=stock,
        )
    ).collect()[0]
    assert r["final_price"] == "19.99" and r["availability"] == "True"
    assert r["full_image_link"].endswith("/b.jpg")


def test_feed_literal_names_multiply_and_weights_move_by_sku(spark):
    products = [{"entity_id": 1, "sku": "2", "created_at": TS}, {"entity_id": 2, "sku": "X", "created_at": TS}]
    ints = [value(e, a, 0, v) for e in (1, 2) for a, v in ((96, 1), (102, 4))]
    varchar = [value(1, 71, 0, "n0"), value(1, 71, 1, "n1")]
    text = [value(1, 72, 0, "d0"), value(1, 72, 1, "d1")]
    dec = [value(1, 80, 0, "1.5")]
    t = _feed_tables(
        spark,
        catalog_product_entity=products,
        catalog_product_entity_int=ints,
        catalog_product_entity_varchar=varchar,
        catalog_product_entity_text=text,
        catalog_product_entity_decimal=dec,
    )
    normal = {r["entity_id"]: r for r in feed.product_feed(t).collect()}
    assert normal[1]["shipping_weight"] == "1.5000" and normal[2]["shipping_weight"] is None
    literal = feed.product_feed_literal(t).collect()
    assert sum(1 for r in literal if r["entity_id"] == 1) == 4
    assert {r["shipping_weight"] for r in literal if r["entity_id"] == 2} == {"1.5000"}


def _line(item_id, doc, sku, ptype="configurable", **extra):
    row = {"item_id": item_id, "sku": sku, "product_type": ptype, "created_at": TS, "updated_at": TS,
           "price": "5", "base_price": "5", "row_total": "5", "base_row_total": "5", "qty": "1", "free_shipping": 0}
    row.update(doc)
    row.update(extra)
    return row


def _repair_tables(spark, quotes, orders, products=None, names=None):
    products = products or [{"entity_id": 7, "sku": "AB-1", "type_id": "simple"}]
    return tables(
        spark,
        sales_flat_quote_item=quotes,
        sales_flat_order_item=orders,
        catalog_product_entity=products,
        catalog_product_entity_varchar=names or [value(7, 71, 1, "store name"), value(7, 71, 0, "O'Brien \\ mug")],
    )


def _repair(t, options=RepairOptions()):
    audit = repair_audit(
        t["sales_flat_quote_item"], t["sales_flat_order_item"], t["catalog_product_entity"],
        t["catalog_product_entity_varchar"], options,
    )
    return (
        audit,
        quote_children(audit, t["sales_flat_quote_item"], options),
        order_children(audit, t["sales_flat_order_item"], options),
    )


def test_repair_single_pair(spark):
    t = _repair_tables(
        spark,
        [_line(10, {"quote_id": 1}, "AB-1", tax_amount="2")],
        [_line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1", tax_amount="2")],
    )
    audit, qc, oc = _repair(t)
    a = audit.collect()
    assert [(r.status, r.new_quote_item_id, r.new_order_item_id) for r in a] == [("repaired", 11, 51)]
    q = qc.collect()[0]
    assert (q.item_id, q.parent_item_id, q.product_type, q.product_id) == (11, 10, "simple", 7)
    assert q.tax_amount == Decimal("0") and q.weight == Decimal("0") and q.applied_rule_ids == ""
    assert q.name == "O'Brien \\ mug"
    o = oc.collect()[0]
    assert (o.item_id, o.parent_item_id, o.quote_item_id, o.product_type) == (51, 50, 11, "simple")
    assert o.tax_amount == Decimal("2")
    _, lqc, loc = _repair(t, RepairOptions(literal=True))
    lq = lqc.collect()[0]
    assert lq.product_type == "configurable" and lq.applied_rule_ids == "'"
    assert loc.collect()[0].product_type == "simple"


def test_repair_skips_shared_and_null_skus(spark):
    quotes = [_line(10, {"quote_id": 1}, "AB-1"), _line(12, {"quote_id": 1}, "AB-1"), _line(14, {"quote_id": 1}, None)]
    orders = [_line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1"), _line(52, {"order_id": 5, "quote_item_id": 12}, "AB-1")]
    audit, qc, oc = _repair(_repair_tables(spark, quotes, orders))
    assert audit.count() == 0 and qc.count() == 0 and oc.count() == 0


def test_repair_unknown_sku_and_lost_quote_line(spark):
    quotes = [_line(10, {"quote_id": 1}, "ZZ"), _line(20, {"quote_id": 2}, "AB-1")]
    orders = [
        _line(50, {"order_id": 5, "quote_item_id": 10}, "ZZ"),
        _line(60, {"order_id": 6, "quote_item_id": 99}, "XY"),
        _line(61, {"order_id": 6, "quote_item_id": 20}, "AB-1"),
    ]
    audit, qc, oc = _repair(_repair_tables(spark, quotes, orders))
    got = sorted((r.order_id, r.status) for r in audit.collect())
    assert got == [(5, "no_product"), (6, "no_quote"), (6, "repaired")]
    assert qc.count() == 1 and oc.count() == 1


def test_repair_copies_count_once(spark):
    quote = _line(10, {"quote_id": 1}, "AB-1")
    order = _line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1")
    audit, qc, oc = _repair(_repair_tables(spark, [quote, dict(quote)], [order, dict(order)]))
    assert audit.count() == 1 and qc.count() == 1 and oc.count() == 1


def test_repair_folded_matches_case_variants(spark):
    quotes = [_line(10, {"quote_id": 1}, "ab-1 "), _line(11, {"quote_id": 1}, "AB-1", "simple", parent_item_id=10)]
    orders = [_line(50, {"order_id": 5, "quote_item_id": 10}, "ab-1 ")]
    exact, _, _ = _repair(_repair_tables(spark, quotes, orders))
    folded, _, _ = _repair(_repair_tables(spark, quotes, orders), RepairOptions(folded=True))
    assert sorted(r.status for r in exact.collect()) == ["no_product"]
    assert sorted(r.status for r in folded.collect()) == ["order_only"]


def test_repair_restricted_to_chosen_orders(spark):
    quotes = [_line(10, {"quote_id": 1}, "AB-1"), _line(20, {"quote_id": 2}, "AB-1")]
    orders = [_line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1"), _line(60, {"order_id": 6, "quote_item_id": 20}, "AB-1")]
    t = _repair_tables(spark, quotes, orders)
    chosen = spark.createDataFrame([(6,)], "order_id BIGINT")
    audit = repair_audit(
        t["sales_flat_quote_item"], t["sales_flat_order_item"], t["catalog_product_entity"],
        t["catalog_product_entity_varchar"], RepairOptions(), orders=chosen,
    )
    assert [(r.order_id, r.status, r.new_quote_item_id) for r in audit.collect()] == [(6, "repaired", 21)]


def test_repair_order_by_customer_facing_number(spark):
    quotes = [_line(10, {"quote_id": 1}, "AB-1"), _line(20, {"quote_id": 2}, "AB-1"), _line(30, {"quote_id": 3}, "AB-1")]
    orders = [
        _line(50, {"order_id": 5, "quote_item_id": 10}, "AB-1"),
        _line(60, {"order_id": 6, "quote_item_id": 20}, "AB-1"),
        _line(70, {"order_id": 7, "quote_item_id": 30}, "AB-1"),
    ]
    t = _repair_tables(spark, quotes, orders)
    # Made-up order headers: one zero-padded number, one prefixed number, one plain number.
    headers = spark.createDataFrame(
        [(5, "000000123"), (6, "WEB-77"), (7, "124")], "entity_id BIGINT, increment_id STRING"
    )
    args = (t["sales_flat_quote_item"], t["sales_flat_order_item"], t["catalog_product_entity"],
            t["catalog_product_entity_varchar"], headers)
    by_number = repair_order(*args, [123, "WEB-77"])
    assert sorted((r.order_id, r.status) for r in by_number.collect()) == [(5, "repaired"), (6, "repaired")]
    by_frame = repair_order(*args, spark.createDataFrame([("124",)], "n STRING"))
    assert [(r.order_id, r.status) for r in by_frame.collect()] == [(7, "repaired")]
    assert select_orders(headers, ["123"]).count() == 0


def test_attribute_codes_resolve_per_entity_type_and_reject_duplicates(spark):
    found = attribute_ids(frame(spark, "eav_attribute", EAV), ["name", "price", "missing"])
    assert found == {"name": (71, "varchar"), "price": (75, "decimal")}
    twice = EAV + [{"attribute_id": 99, "entity_type_id": 4, "attribute_code": "name", "backend_type": "varchar"}]
    with pytest.raises(ValueError):
        attribute_ids(frame(spark, "eav_attribute", twice), ["name"])
