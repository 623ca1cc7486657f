"""Orders found by typed numbers, against comparing every pair (numbers made up for the test)."""

from shoplake.operators.order_numbers import find_orders


def key(number):
    text = (number or "").strip(" ").lower()
    return (text.lstrip("0") or "0") if text and set(text) <= set("0123456789") else text


def test_typed_numbers_equal_a_pairwise_search(spark):
    held = ["000000042", "42", "DE-000000014", "out7", "OUT7", "0", "000", None, "", " ", "9" * 30, "٤٢", "1 2", "Ä-1", "77"]
    typed = ["42 ", " 0042", "de-000000014", "DE-14", "Out7", "00", "", "  ", None, "0" * 9 + "9" * 30, "٤٢", "12", "ä-1", "77", "77", "\t77"]
    headers = spark.createDataFrame([(i, n) for i, n in enumerate(held, 1)], "entity_id bigint, increment_id string")
    found = find_orders(headers, spark.createDataFrame([(n,) for n in typed], "n string"))
    expected = []
    for number in set(typed) - {None}:
        orders = [i for i, n in enumerate(held, 1) if key(number) and key(n) == key(number)]
        status = {0: "unknown", 1: "found"}.get(len(orders), "ambiguous")
        expected.append((number, orders[0] if len(orders) == 1 else None, status, len(orders)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
