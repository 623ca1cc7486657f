"""Catalog jobs: the product feed, its parts, and reports on what it leaves out.

The feed exports enabled, visible products for a store view with
store-resolved texts, page URL, indexed price, stock flag, primary image,
shipping weight and creation date, newest day first. The parts are useful on
their own (for example to check one source), and the reports explain gaps and
repeated rows in the feed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.config import FeedConfig
from shoplake.functions import formats
from shoplake.operators import catalog as cat
from shoplake.operators import feed as feed_ops
from shoplake.operators.eav import resolve_store
from shoplake.operators.joins import copies_of, count_copies
from shoplake.sources.tables import ShopTables


def _enabled(t: ShopTables, cfg: FeedConfig) -> DataFrame:
    return cat.enabled_products(
        t["catalog_product_entity"].select("entity_id", "sku"), t["catalog_product_entity_int"], cfg
    )


def enabled_products(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products whose status is enabled in at least one store scope."""
    return _enabled(ShopTables(spark, tables_dir), cfg).select("entity_id")


def visible_products(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products with a visibility value other than not-visible-individually in some scope."""
    t = ShopTables(spark, tables_dir)
    return cat.visible_products(
        t["catalog_product_entity"].select("entity_id"), t["catalog_product_entity_int"], cfg
    )


def _store_attribute(
    spark: SparkSession, tables_dir: str, table: str, attribute_id: int, column: str, cfg: FeedConfig
) -> DataFrame:
    t = ShopTables(spark, tables_dir)
    values = resolve_store(t[table], {column: attribute_id}, cfg.store_id, cfg.default_store)
    return (
        _enabled(t, cfg)
        .join(values.where(F.col(f"{column}_found")), "entity_id")
        .select("entity_id", "sku", column)
    )


def product_names(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Store-resolved name of every enabled product that has a name row."""
    return _store_attribute(spark, tables_dir, "catalog_product_entity_varchar", cfg.name_attribute, "name", cfg)


def product_descriptions(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Store-resolved description of every enabled product that has one."""
    return _store_attribute(
        spark, tables_dir, "catalog_product_entity_text", cfg.description_attribute, "description", cfg
    )


def product_weights(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Store-resolved shipping weight of every enabled product that has one."""
    return _store_attribute(
        spark, tables_dir, "catalog_product_entity_decimal", cfg.weight_attribute, "weight", cfg
    )


def product_url_keys(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Store-resolved URL key of every enabled product that has one."""
    return _store_attribute(
        spark, tables_dir, "catalog_product_entity_varchar", cfg.url_key_attribute, "url_key", cfg
    )


def product_urls(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Full page URL of each enabled product from its store's own-page system rewrites."""
    t = ShopTables(spark, tables_dir)
    urls = cat.page_urls(t["core_url_rewrite"], cfg.store_id, cfg.page_url_prefix)
    return urls.join(_enabled(t, cfg).select("entity_id"), "entity_id", "left_semi").select(
        "url_rewrite_id", "entity_id", "full_url"
    )


def product_prices(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Indexed final price of each enabled product for the feed's customer group and website."""
    t = ShopTables(spark, tables_dir)
    prices = cat.indexed_prices(t["catalog_product_index_price"], cfg.customer_group_id, cfg.website_id)
    return prices.join(_enabled(t, cfg).select("entity_id"), "entity_id", "left_semi")


def product_stock(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Stock flag of each enabled product, one row per stock row, NULL without any."""
    t = ShopTables(spark, tables_dir)
    stock = count_copies(cat.stock_rows(t["cataloginventory_stock_item"]), "copies")
    counted = _enabled(t, cfg).select("entity_id").join(stock, "entity_id", "left")
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies_of("copies")))).select(
        "entity_id", "is_in_stock"
    )


def _enabled_candidates(t: ShopTables, cfg: FeedConfig) -> DataFrame:
    candidates = cat.gallery_candidates(t["catalog_product_entity_media_gallery"], cfg)
    return candidates.join(_enabled(t, cfg).select("entity_id"), "entity_id", "left_semi")


def gallery_images(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Enabled gallery images of enabled products with position and full link."""
    t = ShopTables(spark, tables_dir)
    return _enabled_candidates(t, cfg).select("value_id", "entity_id", "position", "image_link")


def primary_image(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The image the feed shows for each enabled product."""
    t = ShopTables(spark, tables_dir)
    return cat.primary_images(_enabled_candidates(t, cfg))


def price_text(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Feed price text of every indexed price of the feed's group and website."""
    t = ShopTables(spark, tables_dir)
    prices = cat.indexed_prices(t["catalog_product_index_price"], cfg.customer_group_id, cfg.website_id)
    return prices.select("entity_id", "final_price", formats.price_text("final_price").alias("price_text"))



def display_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation day and display text of every product's creation time."""
    t = ShopTables(spark, tables_dir)
    return t["catalog_product_entity"].select(
        "entity_id",
        "created_at",
        F.to_date("created_at").alias("created_day"),
        formats.display_timestamp("created_at").alias("date_created"),
    )


def product_feed(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Wide export of enabled, visible products for one store view, newest day first."""
    return feed_ops.product_feed(ShopTables(spark, tables_dir), cfg)


def product_feed_url_key(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The product feed with the optional URL key column after the description."""
    return feed_ops.product_feed(ShopTables(spark, tables_dir), replace(cfg, with_url_key=True))


def product_feed_literal(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """The product feed joined as the shop's SQL script joins it (names by SKU, weights by SKU number)."""
    return feed_ops.product_feed_literal(ShopTables(spark, tables_dir), cfg)


def product_feed_by_store(
    spark: SparkSession, tables_dir: str, stores: tuple[int, ...] = (1, 2, 3), cfg: FeedConfig = FeedConfig()
) -> DataFrame:
    """The product feed of every store view at once, with a ``store_id`` column."""
    return feed_ops.product_feed_by_store(ShopTables(spark, tables_dir), stores, cfg)


def feed_multiplicity(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products with several feed rows, with the rewrite and stock rows that multiply them."""
    t = ShopTables(spark, tables_dir)
    feed_rows = feed_ops.feed_row_counts(t, cfg).where("feed_rows > 1")
    url_rows = (
        cat.page_urls(t["core_url_rewrite"], cfg.store_id, cfg.page_url_prefix)
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("url_rows"))
    )
    stock_rows = (
        cat.stock_rows(t["cataloginventory_stock_item"]).groupBy("entity_id").agg(F.count(F.lit(1)).alias("stock_rows"))
    )
    return (
        feed_rows.join(url_rows, "entity_id", "left")
        .join(stock_rows, "entity_id", "left")
        .select(
            "entity_id",
            "feed_rows",
            F.coalesce("url_rows", F.lit(0)).cast("bigint").alias("url_rows"),
            F.coalesce("stock_rows", F.lit(0)).cast("bigint").alias("stock_rows"),
        )
    )


def feed_exclusions(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products left out of the feed, with the result of each of its two tests."""
    t = ShopTables(spark, tables_dir)
    flags = cat.status_flags(t["catalog_product_entity_int"], cfg)
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    visible = F.coalesce(F.col("visible"), F.lit(False))
    return (
        t["catalog_product_entity"]
        .select("entity_id")
        .join(flags, "entity_id", "left")
        .select("entity_id", enabled.alias("enabled"), visible.alias("visible"))
        .where(~(F.col("enabled") & F.col("visible")))
    )


def feed_completeness(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """One-row summary of the feed: rows, products and empty columns."""
    feed = feed_ops.counted_feed(ShopTables(spark, tables_dir), cfg)
    checks = {
        "null_name": F.col("product_name").isNull(),
        "null_description": F.col("product_description").isNull(),
        "null_url": ~F.coalesce("has_url", F.lit(False)),
        "null_price": F.col("final_price").isNull(),
        "null_image": F.col("full_image_link").isNull(),
        "null_weight": F.col("shipping_weight").isNull(),
        "out_of_stock": formats.flag_text("is_in_stock") == F.lit("False"),
    }
    # Sum per product first, then over products: the number of product groups is the distinct product count.
    per_product = feed.groupBy("entity_id").agg(
        F.sum("feed_rows").alias("feed_rows"),
        *[F.sum(F.when(test, F.col("feed_rows"))).alias(name) for name, test in checks.items()],
    )
    return per_product.agg(
        F.coalesce(F.sum("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"),
        F.count(F.lit(1)).alias("products"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in checks],
    )


def url_rewrite_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with more than one own-page system rewrite in the same store view."""
    t = ShopTables(spark, tables_dir)
    return (
        t["core_url_rewrite"]
        .where((F.col("is_system") == 1) & F.col("category_id").isNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", "store_id")
        .agg(F.count(F.lit(1)).alias("rewrites"), F.sort_array(F.collect_list("request_path")).alias("request_paths"))
        .where(F.col("rewrites") > 1)
    )


def price_index_gaps(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Enabled products without an indexed price for the feed's group and website."""
    t = ShopTables(spark, tables_dir)
    index = t["catalog_product_index_price"]
    scope = (F.col("customer_group_id") == F.lit(cfg.customer_group_id)) & (
        F.col("website_id") == F.lit(cfg.website_id)
    )
    counts = index.groupBy("entity_id").agg(
        F.bool_or(scope).alias("priced"), F.count(F.lit(1)).alias("index_rows")
    )
    return (
        _enabled(t, cfg)
        .select("entity_id")
        .join(counts, "entity_id", "left")
        .where(~F.coalesce(F.col("priced"), F.lit(False)))
        .select("entity_id", F.coalesce("index_rows", F.lit(0)).cast("bigint").alias("other_rows"))
    )


def stock_gaps(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Enabled products without any stock row."""
    t = ShopTables(spark, tables_dir)
    stock = t["cataloginventory_stock_item"].select(F.col("product_id").alias("entity_id"))
    return _enabled(t, cfg).join(stock, "entity_id", "left_anti").select("entity_id", "sku")


def image_settings_gaps(spark: SparkSession, tables_dir: str, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Gallery images of enabled products that have no settings row and never reach the feed."""
    t = ShopTables(spark, tables_dir)
    gallery = (
        t["catalog_product_entity_media_gallery"]
        .where(F.col("attribute_id") == F.lit(cfg.gallery_attribute))
        .join(_enabled(t, cfg).select("entity_id"), "entity_id", "left_semi")
    )
    left = gallery.groupBy("entity_id").agg(
        F.count(F.when(F.col("disabled") == 0, 1)).alias("images_left"),
        F.bool_or(F.col("disabled").isNull()).alias("has_gap"),
    )
    return (
        gallery.where(F.col("disabled").isNull())
        .join(left.where("has_gap"), "entity_id")
        .select("value_id", "entity_id", "value", F.col("images_left").cast("bigint"))
    )
