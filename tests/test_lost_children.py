"""Children under another SKU against every possible pairing (all lines made up for the test)."""

import random
from decimal import Decimal
from itertools import permutations

from rows import frame

from shoplake.operators.lost_children import lost_children

QUOTE, ORDER = "sales_flat_quote_item", "sales_flat_order_item"


def line(item_id, quote_id, kind, sku, name, qty, weight, parent=None, price=0):
    return {"item_id": item_id, "quote_id": quote_id, "product_type": kind, "sku": sku, "name": name, "qty": qty,
            "weight": weight, "parent_item_id": parent, "price": price}


def score(parent, child):
    agree = [parent["qty"] == child["qty"] is not None,
             parent["name"] is not None and child["name"] is not None and parent["name"] == child["name"].rsplit(",", 1)[0],
             parent["weight"] == child["weight"] is not None]
    return 3 if all(agree) else 2 if all(agree[:2]) else int(agree[0])


def best_total(parents, children):
    """The highest total score over all one-to-one pairings."""
    few, many = sorted([parents, children], key=len)
    return max(
        sum(score(a, b) if few is parents else score(b, a) for a, b in zip(few, chosen)) for chosen in permutations(many, len(few))
    )


def test_total_score_is_the_best_of_all_pairings(spark):
    rng = random.Random(7)
    rows, best = [], {}
    for document in range(60):
        # Ids far apart fall into different numbering blocks.
        ids = iter(rng.sample(range(document * 10**7, (document + 1) * 10**7), 10))
        pick = lambda *values: rng.choice([*values, None])
        parents = [line(next(ids), document, "configurable", f"P{i}", pick("Mug", "Hat"), pick(1, 2), pick(1, 2)) for i in range(rng.randrange(1, 5))]
        children = [line(next(ids), document, "simple", f"C{i}", pick("Mug, red", "Hat, L", "Hat"), pick(1, 2), pick(1, 2)) for i in range(rng.randrange(5))]
        best[document] = best_total(parents, children)
        rows += parents + children
    found = lost_children(frame(spark, QUOTE, rows + rows[:50]), frame(spark, ORDER, [])).collect()
    by_id = {r["item_id"]: r for r in rows}
    assert len({r.parent_item_id for r in found}) == len({r.child_item_id for r in found}) == len(found)
    total = dict.fromkeys(best, 0)
    for r in found:
        parent, child = by_id[r.parent_item_id], by_id[r.child_item_id]
        assert parent["quote_id"] == child["quote_id"] == r.document_id and r.score == score(parent, child) > 0
        total[r.document_id] += r.score
    assert total == best


def test_only_childless_parents_and_free_lines_of_other_skus_take_part(spark):
    quotes = [
        line(1, 1, "configurable", "A", "Mug", 1, 1), line(2, 1, "simple", "X", "Mug, red", 1, 1, parent=1),
        line(3, 1, "configurable", "B", "Hat", 1, 1), line(4, 1, "simple", "b ", "Hat, L", 1, 1),
        line(5, 1, "configurable", "C", "Cap", 1, 1), line(6, 1, "simple", "Y", "Cap, M", 1, 2, parent=99, price=5),
        line(7, 2, "simple", "Z", "Cap, M", 1, 1),
    ]
    orders = [{"item_id": 5, "order_id": 1, "product_type": "configurable", "sku": None, "name": "Cap", "qty_ordered": 2},
              {"item_id": 6, "order_id": 1, "product_type": None, "sku": None, "name": "Cap", "qty_ordered": Decimal(2)}]
    found = lost_children(frame(spark, QUOTE, quotes), frame(spark, ORDER, orders)).collect()
    assert sorted(map(tuple, found)) == [("order", 1, 5, None, 6, None, 2, False), ("quote", 1, 5, "C", 6, "Y", 2, True)]


def test_empty_tables(spark):
    assert lost_children(frame(spark, QUOTE, []), frame(spark, ORDER, [])).count() == 0
