"""Repair of configurable lines that lost their child line, for all orders at once.

Steps, each a DataFrame operation over whole tables:

1. Find the orphans of both line tables (``orphan_lines``).
2. Each order with orphans reaches the quote of its lowest orphan whose
   ``quote_item_id`` is an existing quote line (``order_quotes``).
3. Every quote orphan of a reached quote pairs with the lowest order orphan of
   the reaching order that points to it (``pair_orphans``).
4. The SKU's product (lowest ``entity_id`` with that SKU) supplies the
   child's product id, type and name.
5. Audit: one row per case. New quote children go to repaired and quote-only
   pairs, new order children to repaired pairs; both get fresh ids above the
   table's highest ``item_id``, ascending with the quote orphan's id.

The child rows are built from the audit and the parent rows; columns the
child does not set are NULL.

Two small intermediates, the order orphans with their cart-line link and the
cart-side cases, feed several branches of the plan; they are computed once
(``shoplake.sources.scratch.materialize``), so each line table is scanned and
aggregated once per run. Building the audit therefore runs two Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shoplake.config import CONFIGURABLE, NAME_ATTRIBUTE
from shoplake.operators.ids import assign_ids
from shoplake.operators.lines import (
    ORDER,
    QUOTE,
    link_quote_lines,
    order_quotes,
    orphan_lines,
    pair_orphans,
    product_by_sku,
    quote_line_keys,
)
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import schema_of

REPAIRED = "repaired"
QUOTE_ONLY = "quote_only"
ORDER_ONLY = "order_only"
NO_QUOTE = "no_quote"
NO_PRODUCT = "no_product"

AUDIT_COLUMNS = (
    "order_id",
    "quote_id",
    "quote_item_id",
    "order_item_id",
    "new_quote_item_id",
    "new_order_item_id",
    "status",
)

# Child column rules. Copied columns take the parent's value; "zero" columns
# are 0; "zero_if_null" columns copy the parent and turn NULL into 0; the rule
# ids copy the parent and turn NULL into an empty string.
QUOTE_COPIED = (
    "quote_id", "created_at", "updated_at", "store_id", "is_virtual", "sku", "free_shipping",
    "is_qty_decimal", "qty", "discount_percent",
)
QUOTE_ZERO_IF_NULL = ("no_discount", "weight")
QUOTE_ZERO = (
    "price", "base_price", "discount_amount", "base_discount_amount", "tax_percent", "tax_amount",
    "base_tax_amount", "base_row_total", "row_total_with_discount", "row_weight", "is_entitlable",
)
ORDER_COPIED = (
    "order_id", "store_id", "created_at", "updated_at", "product_options", "sku", "is_qty_decimal",
    "qty_canceled", "qty_invoiced", "qty_ordered", "qty_refunded", "qty_shipped", "tax_percent",
    "tax_amount", "base_tax_amount", "tax_invoiced", "base_tax_invoiced", "discount_percent",
)
ORDER_ZERO_IF_NULL = ("weight", "is_virtual", "free_shipping", "no_discount", "is_nominal")
ORDER_ZERO = (
    "price", "base_price", "original_price", "discount_amount", "base_discount_amount",
    "discount_invoiced", "base_discount_invoiced", "amount_refunded", "base_amount_refunded",
    "row_total", "base_row_total", "row_invoiced", "base_row_invoiced", "row_weight", "is_entitlable",
)

# Value stored for missing rule ids by the shop's SQL procedure: a lone apostrophe.
LITERAL_EMPTY_RULES = "'"


@dataclass(frozen=True)
class RepairOptions:
    """How the repair compares SKUs and fills child values.

    ``folded`` compares SKUs ignoring case and trailing spaces, as the shop
    database does by default. ``literal`` reproduces the child values
    of the shop's SQL procedure: quote children typed like their parent and NULL rule ids
    stored as a lone apostrophe.
    """

    folded: bool = False
    literal: bool = False
    name_attribute: int = NAME_ATTRIBUTE


def _max_id(lines: DataFrame, retired: DataFrame | None) -> Column:
    """Highest ``item_id`` that a line table has or had (0 if empty), as a scalar subquery."""
    ids = lines.select("item_id")
    if retired is not None:
        ids = ids.unionByName(retired.select("item_id"))
    return F.coalesce(ids.select(F.max("item_id")).scalar(), F.lit(0)).cast("bigint")


def repair_audit(
    quote_lines: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    varchar_values: DataFrame,
    options: RepairOptions = RepairOptions(),
    orders: DataFrame | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
    retired: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """One audit row per repair case, with the new ids of the children it creates.

    Columns: ``AUDIT_COLUMNS`` plus ``product_id``, ``product_type`` and
    ``product_name`` of the SKU's product (NULL without one). ``orders``, a
    DataFrame with an ``order_id`` column, restricts the repair to those
    orders; by default every order is repaired. Where the given lines already
    hold the children of earlier repairs, ``stored`` names the cart and order
    lines without them: each order's quote is found from those, so a repaired
    order keeps its quote and a repeated repair adds nothing. ``retired`` holds
    cart and order lines that were taken out again; their ids stay used. Runs jobs that
    checkpoint the intermediates; the returned DataFrame is lazy.
    """

    def chosen_orphans(lines: DataFrame) -> DataFrame:
        orphans = orphan_lines(lines, ORDER, options.folded)
        return orphans if orders is None else orphans.join(orders.select("order_id"), "order_id", "left_semi")

    order_orphans = chosen_orphans(order_lines)
    # The linked order orphans feed the quote lookup, the pairing and the
    # order-only cases; computing them once keeps the order-line table to one
    # scan and one aggregation.
    linked = materialize(link_quote_lines(order_orphans, quote_line_keys(quote_lines, order_orphans)))
    if stored is None:
        reached = order_quotes(linked)
    else:
        first_orphans = materialize(chosen_orphans(stored[1]))
        reached = materialize(order_quotes(link_quote_lines(first_orphans, quote_line_keys(stored[0], first_orphans))))
    cart = quote_lines
    if orders is not None:
        # Only the quotes that the chosen orders reach are grouped.
        cart = cart.join(reached.where("quote_id IS NOT NULL").select("quote_id"), "quote_id", "left_semi")
    quote_orphans = orphan_lines(cart, QUOTE, options.folded)
    pairs = pair_orphans(quote_orphans, linked, reached)
    catalog = product_by_sku(products, varchar_values, options.name_attribute, options.folded)

    # The quote cases are read three times by the id assignment and once for
    # the order-only cases, so they are computed once as well.
    quote_cases = materialize(
        pairs.join(catalog, "sku_key", "left").select(
            "order_id",
            "quote_id",
            "quote_item_id",
            "order_item_id",
            F.when(F.col("product_id").isNull(), F.lit(NO_PRODUCT))
            .when(F.col("order_item_id").isNotNull(), F.lit(REPAIRED))
            .otherwise(F.lit(QUOTE_ONLY))
            .alias("status"),
            "product_id",
            F.col("type_id").alias("product_type"),
            F.col("name").alias("product_name"),
            # Highest existing ids, taken once here so later branches read them from the checkpoint.
            _max_id(quote_lines, retired and retired[0]).alias("quote_start"),
            _max_id(order_lines, retired and retired[1]).alias("order_start"),
        )
    )

    paired = quote_cases.where(F.col("order_item_id").isNotNull()).select(
        F.col("order_item_id").alias("item_id"), F.lit(True).alias("paired")
    )
    order_cases = (
        linked.join(paired, "item_id", "left")
        .where(F.col("paired").isNull())
        .join(reached.select("order_id", "quote_id"), "order_id", "left")
        .select(
            "order_id",
            "quote_id",
            F.lit(None).cast("bigint").alias("quote_item_id"),
            F.col("item_id").alias("order_item_id"),
            F.when(F.col("linked_quote_id").isNull(), F.lit(NO_QUOTE)).otherwise(F.lit(ORDER_ONLY)).alias("status"),
            F.lit(None).cast("bigint").alias("product_id"),
            F.lit(None).cast("string").alias("product_type"),
            F.lit(None).cast("string").alias("product_name"),
        )
    )

    quote_rows = assign_ids(
        quote_cases,
        "quote_item_id",
        {
            "new_quote_item_id": (F.col("status").isin(REPAIRED, QUOTE_ONLY), F.col("quote_start")),
            "new_order_item_id": (F.col("status") == F.lit(REPAIRED), F.col("order_start")),
        },
    )
    order_rows = order_cases.withColumn("new_quote_item_id", F.lit(None).cast("bigint")).withColumn(
        "new_order_item_id", F.lit(None).cast("bigint")
    )
    columns = list(AUDIT_COLUMNS) + ["product_id", "product_type", "product_name"]
    return quote_rows.select(*columns).unionByName(order_rows.select(*columns))


def _sql_string(value: str) -> str:
    """A SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _child(parent: DataFrame, table: str, rules: dict[str, str]) -> DataFrame:
    """Project parent rows onto the full schema of ``table``.

    ``rules`` maps a column to a SQL expression over the parent row; other
    columns are NULL. Every column is cast to the table's type, and the whole
    projection is one ``selectExpr``.
    """
    schema: StructType = schema_of(table)
    return parent.selectExpr(
        *[f"CAST({rules.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
    )


def _value_rules(copied: tuple[str, ...], zero_if_null: tuple[str, ...], zero: tuple[str, ...]) -> dict[str, str]:
    rules = {c: f"`{c}`" for c in copied}
    rules.update({c: f"coalesce(`{c}`, 0)" for c in zero_if_null})
    rules.update({c: "0" for c in zero})
    return rules


def _parents(lines: DataFrame, made: DataFrame) -> DataFrame:
    """The line that each row of ``made`` names in ``item_id``, once even if the table holds copies of it.

    Only configurable lines lack a child, so no others are looked through. Copies
    are told by their ids, so that only the columns a caller reads are shuffled.
    """
    configurable = lines.where(F.col("product_type") == F.lit(CONFIGURABLE))
    return configurable.join(made, "item_id").dropDuplicates(["item_id", "new_quote_item_id"])


def quote_children(
    audit: DataFrame, quote_lines: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """New child cart lines: one per repaired or quote-only audit row."""
    made = audit.where(F.col("new_quote_item_id").isNotNull()).select(
        F.col("quote_item_id").alias("item_id"),
        "new_quote_item_id",
        F.col("product_id").alias("child_product_id"),
        F.col("product_type").alias("child_product_type"),
        "product_name",
    )
    parents = _parents(quote_lines, made)
    empty_rules = LITERAL_EMPTY_RULES if options.literal else ""
    rules = _value_rules(QUOTE_COPIED, QUOTE_ZERO_IF_NULL, QUOTE_ZERO)
    rules.update(
        {
            "item_id": "new_quote_item_id",
            "parent_item_id": "item_id",
            "product_id": "child_product_id",
            "name": "product_name",
            "product_type": _sql_string(CONFIGURABLE) if options.literal else "child_product_type",
            "applied_rule_ids": f"coalesce(applied_rule_ids, {_sql_string(empty_rules)})",
        }
    )
    return _child(parents, "sales_flat_quote_item", rules)


def order_children(
    audit: DataFrame, order_lines: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """New child order lines: one per repaired audit row, linked to the new cart child."""
    made = audit.where(F.col("new_order_item_id").isNotNull()).select(
        F.col("order_item_id").alias("item_id"),
        "new_order_item_id",
        "new_quote_item_id",
        F.col("product_id").alias("child_product_id"),
        F.col("product_type").alias("child_product_type"),
        "product_name",
    )
    parents = _parents(order_lines, made)
    empty_rules = LITERAL_EMPTY_RULES if options.literal else ""
    rules = _value_rules(ORDER_COPIED, ORDER_ZERO_IF_NULL, ORDER_ZERO)
    rules.update(
        {
            "item_id": "new_order_item_id",
            "parent_item_id": "item_id",
            "quote_item_id": "new_quote_item_id",
            "product_id": "child_product_id",
            "name": "product_name",
            "product_type": "child_product_type",
            "applied_rule_ids": f"coalesce(applied_rule_ids, {_sql_string(empty_rules)})",
        }
    )
    return _child(parents, "sales_flat_order_item", rules)


def select_orders(order_headers: DataFrame, increment_ids: Sequence[int | str] | DataFrame) -> DataFrame:
    """Order ids (``order_id``) of the orders with the given customer-facing numbers.

    ``order_headers`` has ``entity_id`` and the text ``increment_id``. A list
    argument may mix integers, compared numerically (``123`` finds
    ``'000000123'``), and strings, compared exactly (so prefixed numbers
    work). A DataFrame argument is matched on its first column in the same way,
    as a semi-join, for selections too large for a list.
    """
    if isinstance(increment_ids, DataFrame):
        number = increment_ids.columns[0]
        numeric = isinstance(increment_ids.schema[number].dataType, IntegralType)
        wanted = increment_ids.select(F.col(number).cast("bigint" if numeric else "string").alias("_wanted"))
        held = F.col("increment_id").try_cast("bigint") if numeric else F.col("increment_id")
        chosen = order_headers.withColumn("_held", held).join(wanted, F.col("_held") == F.col("_wanted"), "left_semi")
    else:
        numbers = [v for v in increment_ids if isinstance(v, int)]
        texts = [v for v in increment_ids if isinstance(v, str)]
        test = F.lit(False)
        if numbers:
            test = test | F.col("increment_id").try_cast("bigint").isin(numbers)
        if texts:
            test = test | F.col("increment_id").isin(texts)
        chosen = order_headers.where(test)
    return chosen.select(F.col("entity_id").alias("order_id")).distinct()


def repair_order(
    quote_lines: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    varchar_values: DataFrame,
    order_headers: DataFrame,
    increment_ids: Sequence[int | str] | DataFrame,
    options: RepairOptions = RepairOptions(),
) -> DataFrame:
    """The repair audit of the named orders only; see ``repair_audit`` and ``select_orders``."""
    orders = select_orders(order_headers, increment_ids)
    return repair_audit(quote_lines, order_lines, products, varchar_values, options, orders=orders)
