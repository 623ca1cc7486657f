"""Find the line that may be the missing child of a configurable line, under another SKU.

A child has its parent's quantity and weight, and its name is the parent's with the
chosen options after a comma. The more of these agree, in that order, the better a
line fits. ``LEVELS`` lists them from the best fit down; each level's key starts with the
next one's. So lines that agree on a key are equally good for everything outside of it,
and pairing as many as possible at each level, best first, gives the highest total
score that any one-to-one pairing of a document's lines can have.

At each level the parents and the lines that are still free are numbered inside their
key, and equal numbers form a pair. No other pairs are built, so a very large document
costs no more per line than a small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.config import CONFIGURABLE
from shoplake.functions import sku_key
from shoplake.operators.lines import DOCUMENT, ORDER, QUOTE
from shoplake.sources.scratch import materialize

QUANTITY = {QUOTE: "qty", ORDER: "qty_ordered"}
#: Score of a pair that agrees on the columns.
LEVELS = {
    3: ["side", "document_id", "quantity", "product", "weight"],
    2: ["side", "document_id", "quantity", "product"],
    1: ["side", "document_id", "quantity"],
}
SAME_SKU = ["side", "document_id", "sku_key"]
#: Item ids that one task numbers at a time inside a key.
BLOCK_WIDTH = 1 << 16


def unrelated_lines(lines: DataFrame, side: str) -> DataFrame:
    """Configurable lines that no line names as parent, and other lines without a parent, of the same documents.

    ``is_parent`` tells them apart. ``product`` is the name without the options of a
    child. Repeated rows count once; a line whose parent doesn't exist has none.
    """
    document = DOCUMENT[side]
    own = lines.where(f"item_id IS NOT NULL AND {document} IS NOT NULL").select(
        F.lit(side).alias("side"),
        F.col(document).alias("document_id"),
        "item_id",
        "parent_item_id",
        F.expr(f"coalesce(product_type = '{CONFIGURABLE}', false)").alias("is_parent"),
        "sku",
        sku_key("sku", True).alias("sku_key"),
        F.col(QUANTITY[side]).alias("quantity"),
        "name",
        "weight",
        "price",
    )
    named = lines.select(F.col("parent_item_id").alias("item_id")).where("item_id IS NOT NULL").distinct()
    parents = own.where("is_parent").join(named, "item_id", "left_anti").withColumn("product", F.col("name"))
    existing = lines.select(F.col("item_id").alias("parent_item_id")).where("parent_item_id IS NOT NULL").distinct()
    free = (
        own.where("NOT is_parent")
        .join(parents.select("document_id").distinct(), "document_id", "left_semi")
        .join(existing, "parent_item_id", "left_anti")
        .withColumn("product", F.regexp_replace("name", ",[^,]*$", ""))
    )
    return parents.unionByName(free).drop("parent_item_id", "name").dropDuplicates(["item_id"])


def _numbered(rows: DataFrame, key: list[str]) -> DataFrame:
    """Give the rows of each key and kind a ``place`` from 1, by ``item_id``; rows with a NULL in the key are left out."""
    group = ", ".join([*key, "is_parent"])
    rows = rows.dropna(subset=key).withColumn("block", F.expr(f"item_id DIV {BLOCK_WIDTH}"))
    before = (
        rows.groupBy(*key, "is_parent", "block")
        .count()
        .withColumn("before", F.expr(f"sum(count) OVER (PARTITION BY {group} ORDER BY block) - count"))
        .drop("count")
    )
    inside = rows.withColumn("inside", F.expr(f"row_number() OVER (PARTITION BY {group}, block ORDER BY item_id)"))
    return inside.join(before, [*key, "is_parent", "block"]).withColumn("place", F.expr("before + inside"))


def _pairs(rows: DataFrame, key: list[str]) -> DataFrame:
    numbered = _numbered(rows, key)
    parents = numbered.where("is_parent").select(*key, "place", F.col("item_id").alias("parent_item_id"))
    lines = numbered.where("NOT is_parent").select(*key, "place", F.col("item_id").alias("child_item_id"))
    return parents.join(lines, [*key, "place"]).select("side", "parent_item_id", "child_item_id")


def lost_children(quote_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Childless configurable lines, each with the line of its document that may be its child.

    No line is used twice, and the sum of ``score`` (3: quantity, product name and
    weight agree; 2: quantity and name; 1: quantity alone) is the highest possible. A
    free line with the parent's own SKU, ignoring case and trailing spaces, is that
    parent's child without a link; such pairs are set aside first and not
    returned. ``own_price`` marks a line that was sold at a price of its own, which
    speaks against it. NULL agrees with nothing.
    """
    rows = materialize(unrelated_lines(quote_lines, QUOTE).unionByName(unrelated_lines(order_lines, ORDER)))
    found = []
    for score, key in {0: SAME_SKU, **LEVELS}.items():
        free = rows
        for pairs in found:
            taken = pairs.selectExpr("side", "explode(array(parent_item_id, child_item_id)) AS item_id")
            free = free.join(taken, ["side", "item_id"], "left_anti")
        found.append(materialize(_pairs(free, key).withColumn("score", F.lit(score))))
    parents = rows.where("is_parent").select(
        "side", "document_id", F.col("item_id").alias("parent_item_id"), F.col("sku").alias("parent_sku")
    )
    children = rows.where("NOT is_parent").select(
        "side", F.col("item_id").alias("child_item_id"), F.col("sku").alias("child_sku"), F.expr("coalesce(price > 0, false)").alias("own_price")
    )
    return (
        reduce(DataFrame.unionByName, found[1:])
        .join(parents, ["side", "parent_item_id"])
        .join(children, ["side", "child_item_id"])
        .select("side", "document_id", "parent_item_id", "parent_sku", "child_item_id", "child_sku", "score", "own_price")
    )
