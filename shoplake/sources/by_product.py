"""Shop tables stored by product, so that jobs join and group them without a shuffle.

Nearly every catalog job brings the value tables, prices, stock and images of a
product together, and each run shuffles all of them on the product id. Stored once
in buckets of that id, sorted within, they are read side by side instead:

    store_by_product(spark, "/data/shop", "/data/shop-by-product", buckets=2000)
    sheet = attribute_sheet(tables_by_product(spark, "/data/shop-by-product"))

Choose the number of buckets so that one bucket of the largest table fits a task.
A bucket holds whole products. The folder can be opened in any session; it is
complete once its marker is there (``shoplake.sources.publication``).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.publication import mark_version
from shoplake.sources.tables import SCHEMAS, VALUE_TABLES, ShopTables, read_table

# The product id column of each table that describes products.
PRODUCT_KEYS: dict[str, str] = {
    "catalog_product_entity": "entity_id",
    **dict.fromkeys(VALUE_TABLES.values(), "entity_id"),
    "catalog_product_index_price": "entity_id",
    "catalog_product_entity_media_gallery": "entity_id",
    "cataloginventory_stock_item": "product_id",
    "core_url_rewrite": "product_id",
}

LAYOUT = "layout"


def _session_name(root: str, table: str) -> str:
    """The name under which the session's catalog knows a stored table."""
    return f"{table}_{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def store_by_product(
    spark: SparkSession, tables_dir: str, root: str, buckets: int, names: Sequence[str] = tuple(PRODUCT_KEYS)
) -> None:
    """Write the named tables of ``tables_dir`` into the new folder ``root``, in ``buckets`` by product.

    The attribute dictionary, which names no products, is stored beside them as it is.
    """
    root = root.rstrip("/")
    for name in names:
        key = PRODUCT_KEYS[name]
        # Rows are dealt like the buckets first, so each bucket becomes one file.
        rows = read_table(spark, tables_dir, name).repartition(buckets, key)
        written = f"{name}_{uuid.uuid4().hex}"
        rows.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", f"{root}/{name}.parquet").saveAsTable(written)
        # The files stay: the table is an external one, and readers register it under their own name.
        spark.sql(f"DROP TABLE {written}")
    read_table(spark, tables_dir, "eav_attribute").write.parquet(f"{root}/eav_attribute.parquet")
    layout = [(name, PRODUCT_KEYS[name], buckets) for name in names]
    spark.createDataFrame(layout, "name string, key string, buckets int").coalesce(1).write.json(f"{root}/{LAYOUT}")
    mark_version(spark, root)


def _open(spark: SparkSession, root: str, name: str, key: str, buckets: int) -> DataFrame:
    known = _session_name(root, name)
    if not spark.catalog.tableExists(known):
        location = f"{root}/{name}.parquet".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {known} ({SCHEMAS[name]}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return spark.table(known)


def tables_by_product(spark: SparkSession, root: str) -> ShopTables:
    """The tables that ``store_by_product`` wrote to ``root``; jobs take them like any other shop tables."""
    root = root.rstrip("/")
    layout = spark.read.schema("name string, key string, buckets int").json(f"{root}/{LAYOUT}").collect()
    return ShopTables(spark, root, **{r.name: _open(spark, root, r.name, r.key, r.buckets) for r in layout})
