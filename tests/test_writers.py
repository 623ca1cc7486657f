"""Written reports carry display labels and keep row order."""

import glob
import os

from conftest import data_root

from shoplake.plans import catalog
from shoplake.sources.sinks import write_attribute_sheet, write_feed, write_feed_by_store
from shoplake.plans.attributes import attribute_sheet


def _csv_header(folder):
    first = sorted(glob.glob(os.path.join(folder, "part-*.csv")))[0]
    with open(first) as handle:
        return handle.readline().strip()


def test_feed_written_with_labels_in_order(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "feed")
    write_feed(catalog.product_feed(spark, tables), out)
    header = _csv_header(out)
    assert header.startswith("Entity ID,SKU,Product Name,Product Description,Full URL,Final Price")
    assert "Availability (Is In Stock?)" in header and header.endswith("Date Created")
    back = spark.read.option("header", True).csv(out)
    assert back.count() == catalog.product_feed(spark, tables).count()


def test_feed_by_store_one_folder_per_store(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "feeds")
    write_feed_by_store(catalog.product_feed_by_store(spark, tables), out)
    assert sorted(d for d in os.listdir(out) if not d.startswith(("_", "."))) == ["Store ID=1", "Store ID=2", "Store ID=3"]


def test_sheet_special_price_label(spark, scratch):
    out = os.path.join(scratch, "sheet")
    write_attribute_sheet(attribute_sheet(spark, os.path.join(data_root(), "sf0.001")), out)
    assert _csv_header(out) == "sku,name,description,price,special price"
