"""Text leaves the library unchanged, and display dates do not depend on the session's time zone. All rows are made up."""

from pyspark.sql import functions as F
from rows import EAV, tables

from shoplake.functions.formats import display_timestamp
from shoplake.operators import sheet
from shoplake.operators.repair import select_orders
from shoplake.sources.sinks import export_report

TEXTS = [" outer spaces ", 'a "quoted" word', "back\\slash", "two\nlines", "comma, semicolon;", "AB-1 "]


def test_csv_keeps_text_as_it_is(spark, scratch):
    export_report(spark.createDataFrame(list(enumerate(TEXTS)), "id int, value string"), f"{scratch}/out")
    back = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{scratch}/out")
    assert {int(r.id): r.value for r in back.collect()} == dict(enumerate(TEXTS))


def test_display_dates_ignore_the_session_zone(spark):
    times = ["2021-03-14 02:30:00", "2021-03-28 02:30:00", "2020-12-31 00:07:59", "2020-06-01 12:00:00"]
    frame = spark.createDataFrame([(t,) for t in times], "t string").select(display_timestamp(F.col("t").cast("timestamp_ntz")).alias("shown"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.shown for r in frame.collect()] == [
                "March 14, 2021 02:30 AM",
                "March 28, 2021 02:30 AM",
                "December 31, 2020 12:07 AM",
                "June 01, 2020 12:00 PM",
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numbers_in_a_table_find_padded_order_numbers(spark):
    headers = spark.createDataFrame([(1, "000000123"), (2, "DE-123"), (3, None)], "entity_id bigint, increment_id string")
    chosen = lambda rows, kind: [r.order_id for r in select_orders(headers, spark.createDataFrame(rows, kind)).collect()]
    assert chosen([(123,)], "n bigint") == [1]
    assert chosen([("DE-123",)], "n string") == [2]
    assert chosen([("123",)], "n string") == []


def test_sheet_columns_keep_their_types_without_their_codes(spark):
    t = tables(spark, eav_attribute=[row for row in EAV if row["attribute_code"] == "name"])
    for job in (sheet.attribute_sheet, sheet.multi_store_attribute_sheet, sheet.flat_product_catalog):
        types = dict(job(t).dtypes)
        assert (types["price"], types["special_price"], types["description"]) == ("decimal(12,4)", "decimal(12,4)", "string")
    assert (types["cost"], types["tax_class_id"]) == ("decimal(12,4)", "int")
