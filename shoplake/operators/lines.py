"""Cart and order line analysis: orphan parents and the lookups around them.

A configurable parent line should have a child line with the same SKU. The
shop's test for a missing child is an *orphan*: a configurable line whose
non-NULL SKU occurs on no other line of its document (quote or order).

Line tables may carry exact copies of a row (same ``item_id``). Every test here
is written so copies never change the answer without a separate de-duplication
pass: an orphan group is one whose lowest and highest ``item_id`` coincide, so
a group of copies of a single line still counts as one line. These aggregates
are plain hash aggregates with map-side partial aggregation, so a hot SKU or a
very large document collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.config import CONFIGURABLE
from shoplake.functions import sku_key

QUOTE = "quote"
ORDER = "order"
DOCUMENT = {QUOTE: "quote_id", ORDER: "order_id"}


def single_line_groups(lines: DataFrame, document: str, folded: bool = False) -> DataFrame:
    """(document, sku key) groups whose SKU is on exactly one distinct line.

    Returns the document column, ``sku_key``, ``item_id`` of that line,
    ``configurable`` (its type is configurable) and, for order lines,
    ``quote_item_id``; ``created_at`` and ``product_type`` describe the line
    as well.
    """
    key = sku_key("sku", folded)
    aggregates = [
        "min(item_id) AS item_id",
        "max(item_id) AS last_item_id",
        f"bool_and(coalesce(product_type = '{CONFIGURABLE}', false)) AS configurable",
        "max(created_at) AS created_at",
        "max(product_type) AS product_type",
    ]
    if "quote_item_id" in lines.columns:
        aggregates.append("max(quote_item_id) AS quote_item_id")
    if folded:
        aggregates.append("max(sku) AS sku")
    groups = (
        lines.where(F.col("sku").isNotNull())
        .groupBy(F.col(document), key.alias("sku_key"))
        .agg(*[F.expr(a) for a in aggregates])
        .where(F.col("item_id") == F.col("last_item_id"))
        .drop("last_item_id")
    )
    if not folded:
        groups = groups.withColumn("sku", F.col("sku_key"))
    return groups


def orphan_lines(lines: DataFrame, side: str, folded: bool = False) -> DataFrame:
    """Orphan parents of one line table.

    Columns: ``item_id``, the document id, ``sku`` as stored, ``sku_key`` (the
    compared form), ``created_at`` and, for order lines, ``quote_item_id``.
    """
    document = DOCUMENT[side]
    groups = single_line_groups(lines, document, folded).where("configurable")
    columns = ["item_id", document]
    if side == ORDER:
        columns.append("quote_item_id")
    return groups.select(*columns, "sku", "sku_key", "created_at")


def quote_line_keys(quote_lines: DataFrame, pointers: DataFrame) -> DataFrame:
    """Each existing quote line that a row of ``pointers`` names in ``quote_item_id``, with its quote.

    Only the pointed-to lines are kept (a semi-join against the pointers, for
    example the order orphans), so the de-duplicating aggregate shuffles that
    set rather than every quote line. Copies share ``item_id`` and ``quote_id``.
    """
    wanted = pointers.where(F.col("quote_item_id").isNotNull()).select(
        F.col("quote_item_id").alias("item_id")
    )
    return (
        quote_lines.select("item_id", "quote_id")
        .join(wanted, "item_id", "left_semi")
        .groupBy("item_id")
        .agg(F.min("quote_id").alias("quote_id"))
    )


def link_quote_lines(order_orphans: DataFrame, quote_keys: DataFrame) -> DataFrame:
    """Order orphans (``item_id``, ``order_id``, ``quote_item_id``) with ``linked_quote_id``.

    ``linked_quote_id`` is the quote of the cart line that ``quote_item_id``
    names, NULL when that cart line does not exist.
    """
    links = quote_keys.select(F.col("item_id").alias("quote_item_id"), F.col("quote_id").alias("linked_quote_id"))
    return order_orphans.select("item_id", "order_id", "quote_item_id").join(links, "quote_item_id", "left")


def order_quotes(linked: DataFrame) -> DataFrame:
    """For each order with orphans: the quote reached through its lowest orphan with an existing quote line.

    ``linked`` is the output of ``link_quote_lines``. ``via_item_id`` and
    ``quote_id`` are NULL when no orphan of the order points to an existing
    quote line.
    """
    via = F.when(F.col("linked_quote_id").isNotNull(), F.col("item_id"))
    return linked.groupBy("order_id").agg(
        F.min_by("linked_quote_id", via).alias("quote_id"),
        F.min(via).alias("via_item_id"),
    )


def reached_quotes(order_quotes_df: DataFrame) -> DataFrame:
    """Each reached quote with the order that reaches it (the lowest order id if several do)."""
    return (
        order_quotes_df.where(F.col("quote_id").isNotNull())
        .groupBy("quote_id")
        .agg(F.min("order_id").alias("order_id"))
    )


def pair_orphans(quote_orphans: DataFrame, order_orphans: DataFrame, order_quotes_df: DataFrame) -> DataFrame:
    """Quote orphans of reached quotes, each with the lowest order orphan made from it.

    Columns: ``quote_item_id``, ``quote_id``, ``order_id``, ``order_item_id``
    (NULL when no orphan of the reaching order points to the quote orphan),
    and the quote orphan's ``sku`` and ``sku_key``.
    """
    reached = reached_quotes(order_quotes_df)
    quote_side = quote_orphans.join(reached, "quote_id").select(
        F.col("item_id").alias("quote_item_id"), "quote_id", "order_id", "sku", "sku_key"
    )
    first_from = (
        order_orphans.where(F.col("quote_item_id").isNotNull())
        .groupBy("order_id", "quote_item_id")
        .agg(F.min("item_id").alias("order_item_id"))
    )
    return quote_side.join(first_from, ["order_id", "quote_item_id"], "left").select(
        "quote_item_id", "quote_id", "order_id", "order_item_id", "sku", "sku_key"
    )


def product_by_sku(
    products: DataFrame, varchar_values: DataFrame, name_attribute: int, folded: bool = False
) -> DataFrame:
    """The product behind each SKU key: lowest ``entity_id``, its type, and its name.

    The name is the attribute value of the lowest ``store_id`` having a row,
    then the highest ``value_id``. Columns: ``sku_key``, ``product_id``,
    ``type_id``, ``name``.
    """
    first = (
        products.where(F.col("sku").isNotNull())
        .groupBy(sku_key("sku", folded).alias("sku_key"))
        .agg(F.min("entity_id").alias("product_id"), F.min_by("type_id", "entity_id").alias("type_id"))
    )
    names = (
        varchar_values.where(F.col("attribute_id") == F.lit(name_attribute))
        .groupBy(F.col("entity_id").alias("product_id"))
        .agg(F.min(F.struct("store_id", (-F.col("value_id")).alias("newest"), "value")).alias("first"))
        .select("product_id", F.col("first.value").alias("name"))
    )
    return first.join(names, "product_id", "left").select(
        "sku_key", "product_id", "type_id", "name"
    )


def without_product(skus: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of ``skus``, one for each ``sku``, whose SKU no product has exactly.

    This is a left join because Spark moves an anti join ahead of the grouping
    that made the rows. All lines would then be dealt out by SKU, and those of a
    best seller would fill one task.
    """
    known = products.where("sku IS NOT NULL").select("sku", F.lit(True).alias("_known")).distinct()
    return skus.join(known, "sku", "left").where("_known IS NULL").select(*skus.columns)
