"""Product feed: enabled, visible products with store-resolved texts and links.

The feed joins eight narrowed sources to the product table. Every source is
keyed (or re-keyed) on ``entity_id``: the attribute pivots come out of one
aggregate per value table, the image choice out of one aggregate on the
gallery, and the rewrite, price and stock rows are filtered scans. A product
with two qualifying rewrites or stock rows appears once per combination, which
is how the feed has always behaved; equal rows travel as one row with a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.config import FeedConfig
from shoplake.functions import decimal_text, display_timestamp, flag_text, price_text, prefix_url
from shoplake.operators.catalog import (
    enabled_products,
    feed_products,
    gallery_candidates,
    indexed_prices,
    page_urls,
    primary_images,
    stock_rows,
)
from shoplake.operators.eav import resolve_scoped, resolve_store
from shoplake.operators.joins import copies_of, count_copies, split_left_join
from shoplake.sources.tables import ShopTables

# Output column names of the feed, in order, and the labels a written feed carries.
FEED_COLUMNS = (
    "entity_id",
    "sku",
    "product_name",
    "product_description",
    "url_key",
    "full_url",
    "final_price",
    "product_enabled",
    "availability",
    "full_image_link",
    "shipping_weight",
    "date_created",
)
FEED_LABELS = {
    "store_id": "Store ID",
    "entity_id": "Entity ID",
    "sku": "SKU",
    "product_name": "Product Name",
    "product_description": "Product Description",
    "url_key": "URL Key",
    "full_url": "Full URL",
    "final_price": "Final Price",
    "product_enabled": "Product Enabled",
    "availability": "Availability (Is In Stock?)",
    "full_image_link": "Full Image Link",
    "shipping_weight": "Shipping Weight",
    "date_created": "Date Created",
}


def _format(df: DataFrame, with_url_key: bool, with_store: bool = False) -> DataFrame:
    columns: list[Column] = [F.col("store_id")] if with_store else []
    columns += [
        F.col("entity_id"),
        F.col("sku"),
        F.col("product_name"),
        F.col("product_description"),
    ]
    if with_url_key:
        columns.append(F.col("url_key"))
    columns += [
        F.col("full_url"),
        price_text("final_price").alias("final_price"),
        F.lit("True").alias("product_enabled"),
        flag_text("is_in_stock").alias("availability"),
        F.col("full_image_link"),
        decimal_text("shipping_weight").alias("shipping_weight"),
        display_timestamp("created_at").alias("date_created"),
    ]
    return df.select(*columns)


def _offers(df: DataFrame, t: ShopTables, cfg: FeedConfig) -> DataFrame:
    """Attach prices and stock flags, equal rows once with their counts ``price_copies`` and ``stock_copies``."""
    prices = indexed_prices(t["catalog_product_index_price"], cfg.customer_group_id, cfg.website_id)
    stock = stock_rows(t["cataloginventory_stock_item"])
    return df.join(count_copies(prices, "price_copies"), "entity_id", "left").join(
        count_copies(stock, "stock_copies"), "entity_id", "left"
    )


# What ``_details`` adds to a product row.
OFFER_COLUMNS = ("final_price", "price_copies", "is_in_stock", "stock_copies", "full_image_link")


def _details(df: DataFrame, t: ShopTables, cfg: FeedConfig) -> DataFrame:
    """Attach prices, stock flags and the one primary image."""
    images = primary_images(gallery_candidates(t["catalog_product_entity_media_gallery"], cfg)).select(
        "entity_id", F.col("image_link").alias("full_image_link")
    )
    return _offers(df, t, cfg).join(images, "entity_id", "left")


def _feed_rows(df: DataFrame, urls: DataFrame, on: Sequence[str], sort: bool) -> DataFrame:
    """Attach every page URL and write each counted row out as often as it occurs.

    URLs come last, so that a product with very many of them is not gathered
    again by a later join. Sorted rows come newest day first, NULL days last;
    the further keys spread a product with many rows over several sort tasks.
    """
    feed = split_left_join(df, count_copies(urls, "url_copies"), on, source=urls).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies_of("url_copies", "price_copies", "stock_copies")))
    )
    if not sort:
        return feed
    leading = [F.col(c) for c in on if c != "entity_id"]
    return feed.orderBy(*leading, F.to_date("created_at").desc_nulls_last(), "entity_id", "full_url", "copy")


def _texts(t: ShopTables, cfg: FeedConfig) -> DataFrame:
    """Feed products with their store-resolved texts and weight."""
    products = feed_products(
        t["catalog_product_entity"].select("entity_id", "sku", "created_at"), t["catalog_product_entity_int"], cfg
    )
    texts = {"product_name": cfg.name_attribute}
    if cfg.with_url_key:
        texts["url_key"] = cfg.url_key_attribute
    names = resolve_store(t["catalog_product_entity_varchar"], texts, cfg.store_id, cfg.default_store)
    descriptions = resolve_store(
        t["catalog_product_entity_text"], {"product_description": cfg.description_attribute}, cfg.store_id, cfg.default_store
    )
    weights = resolve_store(
        t["catalog_product_entity_decimal"], {"shipping_weight": cfg.weight_attribute}, cfg.store_id, cfg.default_store
    )
    return (
        products.join(names.select("entity_id", *texts), "entity_id", "left")
        .join(descriptions.select("entity_id", "product_description"), "entity_id", "left")
        .join(weights.select("entity_id", "shipping_weight"), "entity_id", "left")
    )


def product_feed(t: ShopTables, cfg: FeedConfig = FeedConfig(), sort: bool = True) -> DataFrame:
    """The feed for one store view, newest creation day first (NULL last)."""
    urls = page_urls(t["core_url_rewrite"], cfg.store_id, cfg.page_url_prefix).select("entity_id", "full_url")
    feed = _feed_rows(_details(_texts(t, cfg), t, cfg), urls, ["entity_id"], sort)
    return _format(feed, cfg.with_url_key)


def _url_counts(t: ShopTables, cfg: FeedConfig) -> DataFrame:
    """Page URLs of each product, counted by whether they are NULL."""
    urls = page_urls(t["core_url_rewrite"], cfg.store_id, cfg.page_url_prefix)
    return count_copies(urls.select("entity_id", F.col("full_url").isNotNull().alias("has_url")), "url_copies")


def feed_row_counts(t: ShopTables, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Number of feed rows of each product (``feed_rows``), multiplied from counts without building the rows."""
    products = feed_products(t["catalog_product_entity"].select("entity_id"), t["catalog_product_entity_int"], cfg)
    counted = _offers(products, t, cfg).join(_url_counts(t, cfg), "entity_id", "left")
    return counted.groupBy("entity_id").agg(F.sum(copies_of("url_copies", "price_copies", "stock_copies")).alias("feed_rows"))


def counted_feed(t: ShopTables, cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Feed columns before formatting, where ``feed_rows`` says how many feed rows a row stands for.

    Page URLs are reduced to ``has_url``, so a product has a handful of rows at most.
    """
    counted = _details(_texts(t, cfg), t, cfg).join(_url_counts(t, cfg), "entity_id", "left")
    return counted.withColumn("feed_rows", copies_of("url_copies", "price_copies", "stock_copies"))


def product_feed_by_store(
    t: ShopTables, stores: Sequence[int] = (1, 2, 3), cfg: FeedConfig = FeedConfig(), sort: bool = True
) -> DataFrame:
    """The feed of several store views at once, with a ``store_id`` column.

    Texts and weights are pivoted once for all stores; each product row is
    then expanded to one row per store view before the store's page URLs are
    attached.
    """
    stores = tuple(stores)
    products = feed_products(
        t["catalog_product_entity"].select("entity_id", "sku", "created_at"), t["catalog_product_entity_int"], cfg
    )
    names = resolve_scoped(t["catalog_product_entity_varchar"], {"product_name": cfg.name_attribute}, stores, cfg.default_store)
    descriptions = resolve_scoped(
        t["catalog_product_entity_text"], {"product_description": cfg.description_attribute}, stores, cfg.default_store
    )
    weights = resolve_scoped(
        t["catalog_product_entity_decimal"], {"shipping_weight": cfg.weight_attribute}, stores, cfg.default_store
    )

    def per_store(name: str) -> list[str]:
        return [f"{name}__{s}" for s in stores]

    wide = (
        products.join(names.select("entity_id", *per_store("product_name")), "entity_id", "left")
        .join(descriptions.select("entity_id", *per_store("product_description")), "entity_id", "left")
        .join(weights.select("entity_id", *per_store("shipping_weight")), "entity_id", "left")
    )
    # Prices, stock and images are the same in every store view, so they are attached before rows are repeated.
    wide = _details(wide, t, cfg)
    store = F.col("store_id")

    def pick(name: str) -> Column:
        choice = None
        for s in stores:
            branch = F.col(f"{name}__{s}")
            choice = F.when(store == F.lit(s), branch) if choice is None else choice.when(store == F.lit(s), branch)
        return choice.alias(name)

    expanded = wide.withColumn("store_id", F.explode(F.array(*[F.lit(s).cast("int") for s in stores]))).select(
        "store_id",
        "entity_id",
        "sku",
        "created_at",
        pick("product_name"),
        pick("product_description"),
        pick("shipping_weight"),
        *OFFER_COLUMNS,
    )
    rewrites = t["core_url_rewrite"]
    urls = rewrites.where(
        F.col("store_id").isin(list(stores))
        & (F.col("is_system") == F.lit(1))
        & F.col("category_id").isNull()
        & F.col("product_id").isNotNull()
    ).select(
        F.col("product_id").alias("entity_id"),
        "store_id",
        prefix_url(cfg.page_url_prefix, "request_path").alias("full_url"),
    )
    feed = _feed_rows(expanded, urls, ["entity_id", "store_id"], sort)
    return _format(feed, with_url_key=False, with_store=True)


def product_feed_literal(t: ShopTables, cfg: FeedConfig = FeedConfig(), sort: bool = True) -> DataFrame:
    """The feed joined as the shop's SQL script joins it.

    Names and descriptions are every row of the attribute, from any store, of
    any enabled product with exactly this product's SKU; weights of an enabled
    product land on the product whose ``entity_id`` equals that product's
    all-digit SKU. Each combination of these rows is one output row.
    """
    products = t["catalog_product_entity"].select("entity_id", "sku", "created_at")
    int_values = t["catalog_product_entity_int"]
    feed_base = feed_products(products, int_values, cfg)
    enabled = enabled_products(products.select("entity_id", "sku"), int_values, cfg)

    def rows_of(table: str, attribute_id: int, alias: str) -> DataFrame:
        return (
            t[table]
            .where(F.col("attribute_id") == F.lit(attribute_id))
            .select("entity_id", F.col("value").alias(alias))
            .join(enabled, "entity_id")
            .where(F.col("sku").isNotNull())
            .select("sku", alias)
        )

    names = rows_of("catalog_product_entity_varchar", cfg.name_attribute, "product_name")
    descriptions = rows_of("catalog_product_entity_text", cfg.description_attribute, "product_description")
    weights = (
        t["catalog_product_entity_decimal"]
        .where(F.col("attribute_id") == F.lit(cfg.weight_attribute))
        .select("entity_id", F.col("value").alias("shipping_weight"))
        .join(enabled, "entity_id")
        .where(F.col("sku").rlike(r"\A[0-9]+\z"))
        .select(F.expr("try_cast(sku AS BIGINT)").alias("entity_id"), "shipping_weight")
        .where(F.col("entity_id").isNotNull())
    )
    urls = page_urls(t["core_url_rewrite"], cfg.store_id, cfg.page_url_prefix).select("entity_id", "full_url")
    feed = (
        feed_base.join(names, "sku", "left")
        .join(descriptions, "sku", "left")
        .join(weights, "entity_id", "left")
    )
    feed = _feed_rows(_details(feed, t, cfg), urls, ["entity_id"], sort)
    return _format(feed, with_url_key=False)

