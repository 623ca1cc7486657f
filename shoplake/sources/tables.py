"""Fixed schemas of the shop tables and a reader that applies them.

Tables are stored as Parquet, one dataset per table name. The schema is never
inferred: a job reads exactly the columns and types below, so a file that
drifts fails loudly instead of changing results.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.utils import AnalysisException

_VALUE_COLUMNS = (
    "value_id BIGINT, entity_type_id INT, attribute_id BIGINT, store_id INT, entity_id BIGINT, value {}"
)

SCHEMAS: dict[str, str] = {
    "catalog_product_entity": (
        "entity_id BIGINT, entity_type_id INT, attribute_set_id INT, type_id STRING, sku STRING, "
        "has_options INT, required_options INT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "eav_attribute": (
        "attribute_id BIGINT, entity_type_id INT, attribute_code STRING, backend_type STRING, "
        "frontend_input STRING, frontend_label STRING, is_required INT, is_user_defined INT, "
        "default_value STRING"
    ),
    "catalog_product_entity_varchar": _VALUE_COLUMNS.format("STRING"),
    "catalog_product_entity_text": _VALUE_COLUMNS.format("STRING"),
    "catalog_product_entity_decimal": _VALUE_COLUMNS.format("DECIMAL(12,4)"),
    "catalog_product_entity_int": _VALUE_COLUMNS.format("INT"),
    "core_url_rewrite": (
        "url_rewrite_id BIGINT, store_id INT, id_path STRING, request_path STRING, target_path STRING, "
        "is_system INT, options STRING, category_id BIGINT, product_id BIGINT"
    ),
    "catalog_product_index_price": (
        "entity_id BIGINT, customer_group_id INT, website_id INT, tax_class_id INT, price DECIMAL(12,4), "
        "final_price DECIMAL(12,4), min_price DECIMAL(12,4), max_price DECIMAL(12,4), "
        "tier_price DECIMAL(12,4)"
    ),
    "cataloginventory_stock_item": (
        "item_id BIGINT, product_id BIGINT, stock_id INT, qty DECIMAL(12,4), is_in_stock INT, "
        "manage_stock INT, is_qty_decimal INT, low_stock_date TIMESTAMP_NTZ"
    ),
    "catalog_product_entity_media_gallery": (
        "value_id BIGINT, attribute_id BIGINT, entity_id BIGINT, value STRING, label STRING, "
        "position INT, disabled INT"
    ),
    "sales_flat_quote_item": (
        "item_id BIGINT, quote_id BIGINT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
        "product_id BIGINT, store_id INT, parent_item_id BIGINT, is_virtual INT, sku STRING, name STRING, "
        "description STRING, applied_rule_ids STRING, additional_data STRING, free_shipping INT, "
        "is_qty_decimal INT, no_discount INT, weight DECIMAL(12,4), qty DECIMAL(12,4), "
        "price DECIMAL(12,4), base_price DECIMAL(12,4), custom_price DECIMAL(12,4), "
        "discount_percent DECIMAL(12,4), discount_amount DECIMAL(12,4), "
        "base_discount_amount DECIMAL(12,4), tax_percent DECIMAL(12,4), tax_amount DECIMAL(12,4), "
        "base_tax_amount DECIMAL(12,4), row_total DECIMAL(12,4), base_row_total DECIMAL(12,4), "
        "row_total_with_discount DECIMAL(12,4), row_weight DECIMAL(12,4), product_type STRING, "
        "is_entitlable INT, base_cost DECIMAL(12,4), redirect_url STRING"
    ),
    "sales_flat_order_item": (
        "item_id BIGINT, order_id BIGINT, parent_item_id BIGINT, quote_item_id BIGINT, store_id INT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, product_id BIGINT, product_type STRING, "
        "product_options STRING, weight DECIMAL(12,4), is_virtual INT, sku STRING, name STRING, "
        "description STRING, applied_rule_ids STRING, additional_data STRING, free_shipping INT, "
        "is_qty_decimal INT, no_discount INT, qty_canceled DECIMAL(12,4), qty_invoiced DECIMAL(12,4), "
        "qty_ordered DECIMAL(12,4), qty_refunded DECIMAL(12,4), qty_shipped DECIMAL(12,4), "
        "base_cost DECIMAL(12,4), price DECIMAL(12,4), base_price DECIMAL(12,4), "
        "original_price DECIMAL(12,4), base_original_price DECIMAL(12,4), tax_percent DECIMAL(12,4), "
        "tax_amount DECIMAL(12,4), base_tax_amount DECIMAL(12,4), tax_invoiced DECIMAL(12,4), "
        "base_tax_invoiced DECIMAL(12,4), discount_percent DECIMAL(12,4), discount_amount DECIMAL(12,4), "
        "base_discount_amount DECIMAL(12,4), discount_invoiced DECIMAL(12,4), "
        "base_discount_invoiced DECIMAL(12,4), amount_refunded DECIMAL(12,4), "
        "base_amount_refunded DECIMAL(12,4), row_total DECIMAL(12,4), base_row_total DECIMAL(12,4), "
        "row_invoiced DECIMAL(12,4), base_row_invoiced DECIMAL(12,4), row_weight DECIMAL(12,4), "
        "is_nominal INT, is_entitlable INT"
    ),
    "sales_flat_order": (
        "entity_id BIGINT, increment_id STRING, store_id INT, customer_group_id INT, reported_number STRING"
    ),
    "salesrule_coupon": (
        "coupon_id BIGINT, rule_id BIGINT, code STRING, usage_limit INT, usage_per_customer INT, "
        "times_used INT, expiration_date TIMESTAMP_NTZ, type INT"
    ),
    "core_store": "store_id BIGINT, code STRING, website_id BIGINT, group_id BIGINT, name STRING",
    "core_store_group": "group_id BIGINT, website_id BIGINT, name STRING",
    "core_website": "website_id BIGINT, code STRING, name STRING",
    "customer_group": "customer_group_id BIGINT, customer_group_code STRING",
}

# The four attribute-value tables, by the backend type that names them.
VALUE_TABLES: dict[str, str] = {
    "varchar": "catalog_product_entity_varchar",
    "text": "catalog_product_entity_text",
    "decimal": "catalog_product_entity_decimal",
    "int": "catalog_product_entity_int",
}


_SIMPLE_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}
_COLUMN = re.compile(r"(\w+) (DECIMAL\((\d+),(\d+)\)|\w+)")


def schema_of(name: str) -> StructType:
    """StructType of a shop table (no session needed)."""
    fields = []
    for column, type_name, precision, scale in _COLUMN.findall(SCHEMAS[name]):
        data_type = DecimalType(int(precision), int(scale)) if precision else _SIMPLE_TYPES[type_name]
        fields.append(StructField(column, data_type, True))
    return StructType(fields)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of tables: ``<dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, all_columns: bool = False) -> DataFrame:
    """Read one shop table with its fixed schema; ``all_columns`` adds the columns that the schema does not name."""
    path, schema = table_path(tables_dir, name), schema_of(name)
    if all_columns:
        known = {column.lower() for column in schema.names}
        schema = StructType(schema.fields + [f for f in spark.read.parquet(path).schema if f.name.lower() not in known])
    return spark.read.schema(schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet rows under ``path``, none if nothing was written there yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class ShopTables:
    """Named access to the tables of one folder, read lazily with fixed schemas.

    ``overrides`` replaces a table by a DataFrame, for example the line tables
    as extended by a published repair, or hand-made rows in a test.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.tables_dir is None:
                raise KeyError(f"table {name!r} was not given and no folder was named")
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "ShopTables":
        """A copy in which ``name`` is replaced by ``df``."""
        copy = ShopTables(self.spark, self.tables_dir, **self._frames)
        copy._frames[name] = df
        return copy
