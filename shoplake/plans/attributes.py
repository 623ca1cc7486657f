"""Attribute jobs: dictionary lookups, store-resolved sheets and value-table reports.

The sheets pivot the entity-attribute-value tables into typed columns with a
store view's row overriding the default. The reports find the dirt that makes
those pivots surprising: duplicate triples, values of deleted products,
products without defaults, and SKUs that collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.config import DEFAULT_STORE, PRODUCT_ENTITY_TYPE, SHEET_CODES
from shoplake.functions import fold_sku
from shoplake.operators import eav, sheet
from shoplake.sources.by_product import store_by_product, tables_by_product
from shoplake.sources.scratch import shared_folder
from shoplake.sources.tables import VALUE_TABLES, ShopTables

# Tables that the attribute sheet reads for each product.
SHEET_TABLES = ("catalog_product_entity", *VALUE_TABLES.values())


def attribute_ids(
    spark: SparkSession,
    tables_dir: str,
    codes: Sequence[str] = SHEET_CODES,
    entity_type_id: int = PRODUCT_ENTITY_TYPE,
) -> DataFrame:
    """Attribute id and value table of each requested code of the entity type."""
    return eav.attribute_lookup(ShopTables(spark, tables_dir)["eav_attribute"], codes, entity_type_id)


def scoped_values(spark: SparkSession, tables_dir: str, store_id: int = 1) -> DataFrame:
    """Every varchar attribute value resolved for one store view, with the scope that supplied it."""
    return eav.scoped_values(ShopTables(spark, tables_dir)["catalog_product_entity_varchar"], store_id)


def attribute_sheet(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = SHEET_CODES, store_id: int = 1
) -> DataFrame:
    """SKU, name, description, price and special price of each product for a store view."""
    return sheet.attribute_sheet(ShopTables(spark, tables_dir), codes, store_id)


def attribute_sheet_by_product(spark: SparkSession, tables_dir: str, buckets: int = 8, root: str | None = None) -> DataFrame:
    """The attribute sheet over tables stored by product, which it joins without a shuffle.

    ``root`` is a folder that ``shoplake.sources.by_product`` wrote before; without
    one, the tables are stored in a new folder beside the session's checkpoints first.
    """
    if root is None:
        root = f"{shared_folder(spark)}/by-product-{uuid.uuid4()}"
        store_by_product(spark, tables_dir, root, buckets, SHEET_TABLES)
    return sheet.attribute_sheet(tables_by_product(spark, root))


def attribute_sheet_literal(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = SHEET_CODES, store_id: int = 1
) -> DataFrame:
    """The attribute sheet as the shop's SQL query computes it, all text."""
    return sheet.attribute_sheet_literal(ShopTables(spark, tables_dir), codes, store_id)


def multi_store_attribute_sheet(
    spark: SparkSession, tables_dir: str, stores: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """The attribute sheet for several store views at once."""
    return sheet.multi_store_attribute_sheet(ShopTables(spark, tables_dir), SHEET_CODES, stores)


def flat_product_catalog(spark: SparkSession, tables_dir: str, store_id: int = 1) -> DataFrame:
    """One typed row per product for a store view."""
    return sheet.flat_product_catalog(ShopTables(spark, tables_dir), sheet.FLAT_CODES, store_id)


def products_missing_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the attribute sheet drops, with the codes whose default row is missing."""
    return sheet.products_missing_defaults(ShopTables(spark, tables_dir), SHEET_CODES)


def _value_rows(t: ShopTables, *columns: str) -> DataFrame:
    """The four value tables stacked, with a ``value_table`` column naming each."""
    frames = [
        t[name].select(F.lit(backend).alias("value_table"), *columns) for backend, name in VALUE_TABLES.items()
    ]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    return rows


def store_override_counts(spark: SparkSession, tables_dir: str, default_store: int = DEFAULT_STORE) -> DataFrame:
    """Override rows, NULL overrides and products touched, per value table, attribute and store."""
    t = ShopTables(spark, tables_dir)
    counts = []
    for backend, name in VALUE_TABLES.items():
        # Count per entity first, then per (attribute, store): the number of
        # entity groups is the distinct entity count, without expanding rows.
        per_entity = (
            t[name]
            .where(F.col("store_id") != F.lit(default_store))
            .groupBy("attribute_id", "store_id", "entity_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
        )
        counts.append(
            per_entity.groupBy("attribute_id", "store_id")
            .agg(
                F.sum("rows").alias("rows"),
                F.sum("null_values").alias("null_values"),
                F.count(F.lit(1)).alias("entities"),
            )
            .withColumn("value_table", F.lit(backend))
        )
    stacked = counts[0]
    for frame in counts[1:]:
        stacked = stacked.unionByName(frame)
    codes = t["eav_attribute"].select("attribute_id", "attribute_code")
    return stacked.join(codes, "attribute_id", "left").select(
        "value_table", "attribute_id", "attribute_code", "store_id", "rows", "null_values", "entities"
    )


def duplicate_scope_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(entity, attribute, store) triples stored more than once, with the row that counts."""
    t = ShopTables(spark, tables_dir)
    out = []
    for backend, name in VALUE_TABLES.items():
        value = F.col("value")
        grouped = t[name].groupBy("entity_id", "attribute_id", "store_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("value_id").alias("kept_value_id"),
            F.count(value).alias("filled"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
        )
        differ = (F.col("lo") != F.col("hi")) | ((F.col("filled") > 0) & (F.col("filled") < F.col("rows")))
        out.append(
            grouped.where(F.col("rows") > 1).select(
                F.lit(backend).alias("value_table"),
                "entity_id",
                "attribute_id",
                "store_id",
                "rows",
                "kept_value_id",
                F.coalesce(differ, F.lit(False)).alias("values_differ"),
            )
        )
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


def dangling_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and gallery rows that name a product no longer in the product table."""
    t = ShopTables(spark, tables_dir)
    rows = _value_rows(t, "value_id", "entity_id").unionByName(
        t["catalog_product_entity_media_gallery"].select(
            F.lit("media_gallery").alias("value_table"), "value_id", "entity_id"
        )
    )
    products = t["catalog_product_entity"].select("entity_id")
    return rows.join(products, "entity_id", "left_anti").select("value_table", "value_id", "entity_id")


def duplicate_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs carried by more than one product, with their entity ids in ascending order."""
    products = ShopTables(spark, tables_dir)["catalog_product_entity"]
    return (
        products.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("entity_id")).alias("entity_ids"))
        .where(F.col("products") > 1)
    )


def sku_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded SKUs shared by at least two different exact spellings."""
    products = ShopTables(spark, tables_dir)["catalog_product_entity"]
    spellings = products.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("products"))
    return (
        spellings.groupBy(fold_sku("sku").alias("sku_folded"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("products").alias("products"))
        .where(F.col("spellings") > 1)
    )
