"""Line jobs: the orphan test, the all-orders repair, and reports around them.

The repair finds configurable cart and order lines whose child line is
missing, creates the children in both tables and reports every case. The
reports show what the shop's SKU-based orphan test catches and misses, and
the link faults between order lines and cart lines.

Every job takes the root of published repairs as ``repairs_root`` and then works
on the line tables with the children of those repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import companions
from shoplake.operators import lines as ln
from shoplake.operators.lost_children import lost_children
from shoplake.operators.order_numbers import FOUND, find_orders
from shoplake.operators.repair import (
    AUDIT_COLUMNS,
    RepairOptions,
    order_children as build_order_children,
    quote_children as build_quote_children,
)
from shoplake.operators.sku_search import suggest_skus as nearest_skus
from shoplake.sources.line_store import line_tables, repair_cases
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import ShopTables

QUOTES = "sales_flat_quote_item"
ORDERS = "sales_flat_order_item"
HEADERS = "sales_flat_order"


def orphan_order_lines(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Configurable order lines whose SKU occurs only once in their order."""
    orphans = ln.orphan_lines(line_tables(spark, tables_dir, repairs_root)[ORDERS], ln.ORDER)
    return orphans.select("item_id", "order_id", "quote_item_id", "sku")


def orphan_order_lines_folded(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """The orphan order-line test with SKUs compared ignoring case and trailing spaces."""
    orphans = ln.orphan_lines(line_tables(spark, tables_dir, repairs_root)[ORDERS], ln.ORDER, folded=True)
    return orphans.select("item_id", "order_id", "quote_item_id", "sku")


def orphan_quote_lines(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Configurable cart lines whose SKU occurs only once in their quote."""
    orphans = ln.orphan_lines(line_tables(spark, tables_dir, repairs_root)[QUOTES], ln.QUOTE)
    return orphans.select("item_id", "quote_id", "sku")


def single_sku_groups(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """(order, SKU) pairs whose SKU is on exactly one line of the order, with that line."""
    lines = line_tables(spark, tables_dir, repairs_root)[ORDERS]
    return ln.single_line_groups(lines, "order_id").select("order_id", "sku", "item_id", "product_type")


def orphan_counts(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Number of orphan cart lines in each quote that has any."""
    orphans = ln.orphan_lines(line_tables(spark, tables_dir, repairs_root)[QUOTES], ln.QUOTE)
    return orphans.groupBy("quote_id").agg(F.count(F.lit(1)).alias("orphans"))


def _order_orphans_once(t: ShopTables) -> DataFrame:
    """Order orphans computed once: several branches of a report read them."""
    return materialize(ln.orphan_lines(t[ORDERS], ln.ORDER))


def order_quotes(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """For each order with orphans, the quote it came from and the orphan that leads there."""
    t = line_tables(spark, tables_dir, repairs_root)
    orphans = _order_orphans_once(t)
    linked = ln.link_quote_lines(orphans, ln.quote_line_keys(t[QUOTES], orphans))
    return ln.order_quotes(linked).select("order_id", "quote_id", "via_item_id")


def pair_orphans(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Each orphan cart line of a reached quote with the order orphan made from it."""
    t = line_tables(spark, tables_dir, repairs_root)
    order_orphans = _order_orphans_once(t)
    reached = ln.order_quotes(ln.link_quote_lines(order_orphans, ln.quote_line_keys(t[QUOTES], order_orphans)))
    pairs = ln.pair_orphans(ln.orphan_lines(t[QUOTES], ln.QUOTE), order_orphans, reached)
    return pairs.select("quote_item_id", "quote_id", "order_id", "order_item_id")


def products_by_sku(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Catalog product, type and name behind every SKU on a cart or order line."""
    t = line_tables(spark, tables_dir, repairs_root)
    skus = t[QUOTES].select("sku").unionByName(t[ORDERS].select("sku")).where(F.col("sku").isNotNull()).distinct()
    catalog = ln.product_by_sku(t["catalog_product_entity"], t["catalog_product_entity_varchar"], 71)
    return skus.join(catalog, skus.sku == catalog.sku_key, "left").select("sku", "product_id", "type_id", "name")


def repair_line_items(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Audit of the all-orders line repair: one row per case with the new child ids."""
    return repair_cases(spark, tables_dir, repairs_root, RepairOptions()).select(*AUDIT_COLUMNS)


def repair_line_items_folded(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Audit of the line repair with SKUs compared ignoring case and trailing spaces."""
    return repair_cases(spark, tables_dir, repairs_root, RepairOptions(folded=True)).select(*AUDIT_COLUMNS)


def reported_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order behind each order number that people reported for line repair, however they typed it."""
    headers = ShopTables(spark, tables_dir)[HEADERS]
    return find_orders(headers, headers.select("reported_number"))


def repair_orders_by_number(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Repair audit of the orders that people reported by number; ambiguous and unknown numbers repair nothing."""
    orders = reported_orders(spark, tables_dir).where(F.col("status") == FOUND).select("order_id").distinct()
    return repair_cases(spark, tables_dir, repairs_root, orders=orders).select(*AUDIT_COLUMNS)


def quote_children(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """The child cart lines the repair adds."""
    t = line_tables(spark, tables_dir, repairs_root)
    return build_quote_children(repair_cases(spark, tables_dir, repairs_root, RepairOptions()), t[QUOTES])


def order_children(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """The child order lines the repair adds, linked to the new cart children."""
    t = line_tables(spark, tables_dir, repairs_root)
    return build_order_children(repair_cases(spark, tables_dir, repairs_root, RepairOptions()), t[ORDERS])


def repair_line_items_literal(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """New child lines with the literal values of the shop's SQL procedure, one row per child."""
    t = line_tables(spark, tables_dir, repairs_root)
    options = RepairOptions(literal=True)
    audit = repair_cases(spark, tables_dir, repairs_root, options)
    columns = ["parent_item_id", "sku", "name", "product_type", "applied_rule_ids"]
    quotes = build_quote_children(audit, t[QUOTES], options).select(F.lit("quote").alias("side"), *columns)
    orders = build_order_children(audit, t[ORDERS], options).select(F.lit("order").alias("side"), *columns)
    return quotes.unionByName(orders)


def repair_summary(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Number of audit rows and distinct orders per repair case."""
    audit = repair_cases(spark, tables_dir, repairs_root, RepairOptions())
    per_order = audit.groupBy("status", "order_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_order.groupBy("status").agg(F.sum("rows").alias("rows"), F.count("order_id").alias("orders"))


def order_tax_after_repair(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Tax totals of repaired orders before and after their new children are added."""
    t = line_tables(spark, tables_dir, repairs_root)
    children = build_order_children(repair_cases(spark, tables_dir, repairs_root, RepairOptions()), t[ORDERS])
    added = children.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("new_children"),
        F.sum(F.coalesce("tax_amount", F.lit(0).cast("decimal(12,4)"))).alias("added_tax"),
    )
    existing = (
        t[ORDERS]
        .join(added.select("order_id"), "order_id", "left_semi")
        .select("order_id", "item_id", "tax_amount")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("tax_amount", F.lit(0).cast("decimal(12,4)"))).alias("tax_before"))
    )
    return added.join(existing, "order_id", "left").select(
        "order_id",
        "new_children",
        F.coalesce("tax_before", F.lit(0)).cast("decimal(22,4)").alias("tax_before"),
        (F.coalesce("tax_before", F.lit(0)) + F.col("added_tax")).cast("decimal(22,4)").alias("tax_after"),
    )


def bought_together(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """For each product, the five products most often bought in the same orders."""
    return companions.bought_together(line_tables(spark, tables_dir, repairs_root)[ORDERS])


def orphan_trend(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Daily number of orphan order lines and of the orders they are on."""
    orphans = ln.orphan_lines(line_tables(spark, tables_dir, repairs_root)[ORDERS], ln.ORDER)
    per_order = orphans.groupBy(F.to_date("created_at").alias("day"), "order_id").agg(
        F.count(F.lit(1)).alias("orphan_lines")
    )
    return per_order.groupBy("day").agg(F.sum("orphan_lines").alias("orphan_lines"), F.count("order_id").alias("orders"))


def _both_sides(t: ShopTables):
    for side, table in ((ln.QUOTE, QUOTES), (ln.ORDER, ORDERS)):
        yield side, ln.DOCUMENT[side], t[table]


def childless_parents(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Configurable lines that no line names as parent, and whether the SKU test flags them."""
    t = line_tables(spark, tables_dir, repairs_root)
    out = None
    for side, document, lines in _both_sides(t):
        parents = (
            lines.where(F.col("parent_item_id").isNotNull())
            .select(F.col("parent_item_id").alias("item_id"))
            .distinct()
        )
        configurable = (
            lines.where(F.col("product_type") == F.lit("configurable"))
            .select("item_id", F.col(document).alias("doc_id"), "sku")
            .distinct()
        )
        flagged = ln.orphan_lines(lines, side).select("item_id", F.lit(True).alias("flagged"))
        frame = (
            configurable.join(parents, "item_id", "left_anti")
            .join(flagged, "item_id", "left")
            .select(
                F.lit(side).alias("side"),
                "item_id",
                "doc_id",
                "sku",
                F.coalesce("flagged", F.lit(False)).alias("flagged"),
            )
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def find_lost_children(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """For configurable lines without a child, the line of the same cart or order that may be it under another SKU."""
    t = line_tables(spark, tables_dir, repairs_root)
    return lost_children(t[QUOTES], t[ORDERS])


def misflagged_parents(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Orphans by the SKU test that do have child lines, with the children's SKUs."""
    t = line_tables(spark, tables_dir, repairs_root)
    out = None
    for side, document, lines in _both_sides(t):
        children = (
            lines.where(F.col("parent_item_id").isNotNull())
            .groupBy(F.col("parent_item_id").alias("item_id"))
            .agg(F.sort_array(F.collect_set("sku")).alias("child_skus"))
        )
        frame = (
            ln.orphan_lines(lines, side)
            .join(children, "item_id")
            .select(F.lit(side).alias("side"), "item_id", F.col(document).alias("doc_id"), "child_skus")
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def dangling_quote_links(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Order lines pointing to a cart line that does not exist."""
    t = line_tables(spark, tables_dir, repairs_root)
    links = t[ORDERS].where(F.col("quote_item_id").isNotNull()).select("item_id", "order_id", "quote_item_id").distinct()
    existing = t[QUOTES].select(F.col("item_id").alias("quote_item_id")).distinct()
    return links.join(existing, "quote_item_id", "left_anti").select("item_id", "order_id", "quote_item_id")


def unknown_line_skus(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Line SKUs matching no catalog SKU, per side, with the number of lines carrying them."""
    t = line_tables(spark, tables_dir, repairs_root)
    out = None
    for side, _, lines in _both_sides(t):
        counts = lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count_distinct("item_id").alias("lines"))
        frame = ln.without_product(counts, t["catalog_product_entity"]).select(F.lit(side).alias("side"), "sku", "lines")
        out = frame if out is None else out.unionByName(frame)
    return out


def suggest_skus(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """For every line SKU that no product has, the catalog SKUs it was most likely meant to be."""
    t = line_tables(spark, tables_dir, repairs_root)
    return nearest_skus(t[QUOTES].select("sku").unionByName(t[ORDERS].select("sku")), t["catalog_product_entity"])


def quote_link_mismatches(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Order lines whose SKU differs from the SKU of the cart line they came from."""
    t = line_tables(spark, tables_dir, repairs_root)
    order_lines = t[ORDERS].select("item_id", "order_id", "quote_item_id", F.col("sku").alias("order_sku")).distinct()
    quote_lines = t[QUOTES].select(F.col("item_id").alias("quote_item_id"), F.col("sku").alias("quote_sku")).distinct()
    return (
        order_lines.join(quote_lines, "quote_item_id")
        .where(~F.col("order_sku").eqNullSafe(F.col("quote_sku")))
        .select("item_id", "order_id", "quote_item_id", "order_sku", "quote_sku")
    )


def unreached_quote_orphans(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Orphan cart lines whose quote no order with orphans reaches, and whether the quote was ordered."""
    t = line_tables(spark, tables_dir, repairs_root)
    order_orphans = _order_orphans_once(t)
    keys = ln.quote_line_keys(t[QUOTES], order_orphans)
    reached = ln.reached_quotes(ln.order_quotes(ln.link_quote_lines(order_orphans, keys))).select("quote_id")
    ordered = (
        ln.quote_line_keys(t[QUOTES], t[ORDERS]).select("quote_id").distinct().withColumn("ordered", F.lit(True))
    )
    return (
        ln.orphan_lines(t[QUOTES], ln.QUOTE)
        .join(reached, "quote_id", "left_anti")
        .join(ordered, "quote_id", "left")
        .select("item_id", "quote_id", "sku", F.coalesce("ordered", F.lit(False)).alias("ordered"))
    )


def orphans_left_after_repair(spark: SparkSession, tables_dir: str, repairs_root: str | None = None) -> DataFrame:
    """Lines that still lack a child once all orders are repaired, with the reason, for repair by hand.

    ``unreached`` marks a cart line whose quote no order with orphans reaches;
    the other reasons are the statuses of the repair's audit.
    """
    t = line_tables(spark, tables_dir, repairs_root)
    audit = materialize(repair_cases(spark, tables_dir, repairs_root))
    children = {QUOTES: build_quote_children(audit, t[QUOTES]), ORDERS: build_order_children(audit, t[ORDERS])}
    out = None
    for side, table in ((ln.QUOTE, QUOTES), (ln.ORDER, ORDERS)):
        repaired = t[table].unionByName(materialize(children[table]), allowMissingColumns=True)
        reasons = audit.select(F.col(f"{side}_item_id").alias("item_id"), "status").where("item_id IS NOT NULL")
        frame = (
            ln.orphan_lines(repaired, side)
            .join(reasons, "item_id", "left")
            .select(
                F.lit(side).alias("side"),
                "item_id",
                F.col(ln.DOCUMENT[side]).alias("document_id"),
                "sku",
                F.coalesce("status", F.lit("unreached")).alias("reason"),
            )
        )
        out = frame if out is None else out.unionByName(frame)
    return out
