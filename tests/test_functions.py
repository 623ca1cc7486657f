import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import display_timestamp, flag_text, fold_sku, price_text


def test_price_text_cuts_instead_of_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("19.9999"),), (Decimal("0"),), (Decimal("-0.005"),), (Decimal("1234.5"),), (None,)],
        "p DECIMAL(12,4)",
    )
    got = [r[0] for r in df.select(price_text("p")).collect()]
    assert got == ["19.99", "0.00", "-0.00", "1234.50", None]


def test_display_timestamp_uses_twelve_hour_clock(spark):
    times = [dt.datetime(2020, 3, 5, 0, 7), dt.datetime(2024, 7, 19, 13, 30), dt.datetime(2024, 7, 19, 12, 0), None]
    df = spark.createDataFrame([(t,) for t in times], "t TIMESTAMP_NTZ")
    got = [r[0] for r in df.select(display_timestamp("t")).collect()]
    assert got == ["March 05, 2020 12:07 AM", "July 19, 2024 01:30 PM", "July 19, 2024 12:00 PM", None]


def test_fold_sku_drops_trailing_spaces_and_case_only(spark):
    df = spark.createDataFrame([("AB-1 ",), (" ab-1",), ("Äb",), (None,)], "s STRING")
    got = [r[0] for r in df.select(fold_sku("s")).collect()]
    assert got == ["ab-1", " ab-1", "äb", None]


def test_flag_text_is_false_for_anything_but_one(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "f INT")
    assert [r[0] for r in df.select(flag_text("f")).collect()] == ["True", "False", "False", "False"]


def test_prefix_keeps_null(spark):
    from shoplake.functions import prefix_url

    df = spark.createDataFrame([("a.html",), (None,)], "p STRING")
    assert [r[0] for r in df.select(prefix_url("https://x/", F.col("p"))).collect()] == ["https://x/a.html", None]
