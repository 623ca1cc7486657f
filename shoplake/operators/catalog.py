"""Catalog building blocks of the product feed.

Each function narrows one source table to the rows and columns the feed
needs. Filters are plain column predicates so Catalyst pushes them into the
Parquet scans; joins are keyed on the product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.config import STATUS_ENABLED, VISIBILITY_NOT_VISIBLE, FeedConfig
from shoplake.functions import prefix_url


def status_flags(int_values: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Per product with a status or visibility row: ``enabled`` and ``visible``.

    ``enabled``: some status row, in any store, equals the enabled value.
    ``visible``: some visibility row, in any store, is neither NULL nor the
    not-visible value. One aggregate, keyed on ``entity_id``.
    """
    attribute = F.col("attribute_id")
    value = F.col("value")
    enabled = (attribute == F.lit(cfg.status_attribute)) & (value == F.lit(STATUS_ENABLED))
    visible = (attribute == F.lit(cfg.visibility_attribute)) & value.isNotNull() & (value != F.lit(VISIBILITY_NOT_VISIBLE))
    return (
        int_values.where(attribute.isin(cfg.status_attribute, cfg.visibility_attribute))
        .groupBy("entity_id")
        .agg(
            F.bool_or(F.coalesce(enabled, F.lit(False))).alias("enabled"),
            F.bool_or(F.coalesce(visible, F.lit(False))).alias("visible"),
        )
    )


def enabled_ids(int_values: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Distinct ``entity_id`` with a status row equal to 1 in any store."""
    return (
        int_values.where((F.col("attribute_id") == F.lit(cfg.status_attribute)) & (F.col("value") == F.lit(STATUS_ENABLED)))
        .select("entity_id")
        .distinct()
    )


def enabled_products(products: DataFrame, int_values: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products enabled in at least one store scope."""
    return products.join(enabled_ids(int_values, cfg), "entity_id", "left_semi")


def visible_products(products: DataFrame, int_values: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products with a visibility row that is neither NULL nor not-visible, in any store."""
    visible = (
        int_values.where(
            (F.col("attribute_id") == F.lit(cfg.visibility_attribute))
            & F.col("value").isNotNull()
            & (F.col("value") != F.lit(VISIBILITY_NOT_VISIBLE))
        )
        .select("entity_id")
        .distinct()
    )
    return products.join(visible, "entity_id", "left_semi")


def feed_products(products: DataFrame, int_values: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Products that pass both feed tests: enabled and visible."""
    flags = status_flags(int_values, cfg).where(F.col("enabled") & F.col("visible")).select("entity_id")
    return products.join(flags, "entity_id", "left_semi")


def page_urls(rewrites: DataFrame, store_id: int, prefix: str) -> DataFrame:
    """Own-page rewrites of a store: system rows without a category, with the full URL."""
    return rewrites.where(
        (F.col("store_id") == F.lit(store_id))
        & (F.col("is_system") == F.lit(1))
        & F.col("category_id").isNull()
        & F.col("product_id").isNotNull()
    ).select(
        "url_rewrite_id",
        F.col("product_id").alias("entity_id"),
        prefix_url(prefix, "request_path").alias("full_url"),
    )


def indexed_prices(index: DataFrame, customer_group_id: int, website_id: int) -> DataFrame:
    """Final price of each product for one customer group and website."""
    return index.where(
        (F.col("customer_group_id") == F.lit(customer_group_id)) & (F.col("website_id") == F.lit(website_id))
    ).select("entity_id", "final_price")


def stock_rows(stock: DataFrame) -> DataFrame:
    """Stock flag rows keyed by product id."""
    return stock.select(F.col("product_id").alias("entity_id"), "is_in_stock")


def gallery_candidates(gallery: DataFrame, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Gallery images with settings that are not disabled, with their full link."""
    return gallery.where(
        (F.col("attribute_id") == F.lit(cfg.gallery_attribute)) & (F.col("disabled") == F.lit(0))
    ).select(
        "value_id",
        "entity_id",
        "position",
        prefix_url(cfg.image_url_prefix, "value").alias("image_link"),
    )


def primary_images(candidates: DataFrame) -> DataFrame:
    """One image per product: lowest position (NULL first), then lowest value_id."""
    rank = F.struct(
        F.col("position").isNotNull().alias("has_position"),
        F.col("position"),
        F.col("value_id"),
        F.col("image_link"),
    )
    return (
        candidates.groupBy("entity_id")
        .agg(F.min(rank).alias("first"))
        .select("entity_id", F.col("first.value_id").alias("value_id"), F.col("first.image_link").alias("image_link"))
    )
