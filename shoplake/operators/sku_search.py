"""Find the catalog SKUs that a mistyped one was most likely meant to be.

Two texts within two edits of each other become equal when at most two letters are
left out of each. Every SKU is therefore listed under all texts that remain when up
to two letters are left out, and SKUs that meet under one of them are compared
exactly. No other pairs are, however large the catalog is. A SKU of n letters has about
n * n / 2 such texts, so the lists are many times larger than the SKUs they come from.
They are made in many tasks and merged, never broadcast. To keep them short, the
catalog's lists hold a number for each SKU, its hash, and the SKUs that a number
stands for are looked up once it has met another list. Different texts with the same
hash only mean that a few more pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import fold_sku
from shoplake.operators.lines import without_product
from shoplake.sources.scratch import materialize

MAX_EDITS = 2


def shortened(text: str) -> Column:
    """Hashes of the column ``text`` and of what is left of it without any one or two of its letters."""
    one = f"transform(sequence(1, length({text})), i -> concat(left({text}, i - 1), substr({text}, i + 1)))"
    two = (
        f"flatten(transform(sequence(2, length({text})), j -> transform(sequence(1, j - 1), i -> "
        f"concat(left({text}, i - 1), substr({text}, i + 1, j - i - 1), substr({text}, j + 1)))))"
    )
    left = f"concat(array({text}), IF(length({text}) > 0, {one}, array()), IF(length({text}) > 1, {two}, array()))"
    return F.expr(f"array_distinct(transform({left}, t -> hash(t)))")


def listed(skus: DataFrame, text: str, kept: str) -> DataFrame:
    """``kept`` of each different ``text`` of ``skus``, under the hash ``left`` of everything the text can be shortened to."""
    parts = int(skus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A given number of partitions stays, where the few bytes of the SKUs alone would be put into one task.
    return skus.select(text, kept).repartition(parts, text).distinct().select(kept, F.explode(shortened(text)).alias("left"))


def suggest_skus(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each ``sku`` of ``lines`` that ``catalog`` lacks: all catalog SKUs nearest to it, within ``MAX_EDITS``.

    Edits insert, delete or replace one letter; case and trailing spaces don't
    count. Columns: ``sku`` and ``suggested_sku`` as stored, and ``distance``,
    both NULL for a SKU that nothing is near to. NULL SKUs are ignored.
    """
    known = catalog.select("sku").where("sku IS NOT NULL").distinct()
    unknown = materialize(without_product(lines.select("sku").where("sku IS NOT NULL").distinct(), catalog))
    asked = unknown.select("sku", fold_sku("sku").alias("typed"))
    held = known.select(F.col("sku").alias("suggested_sku"), fold_sku("sku").alias("name")).withColumn("number", F.hash("name"))
    # Spark takes the lists to be as small as the SKUs and would broadcast them.
    met = listed(asked, "typed", "typed").join(listed(held, "name", "number").hint("merge"), "left").select("typed", "number").distinct()
    near = (
        met.join(held, "number")
        .select("typed", "suggested_sku", F.levenshtein("typed", "name", MAX_EDITS).alias("distance"))
        .where("distance >= 0")
        .select("*", F.expr("min(distance) OVER (PARTITION BY typed) AS least"))
    )
    found = near.where("distance = least").select("typed", "suggested_sku", "distance")
    return asked.join(found, "typed", "left").select("sku", "suggested_sku", "distance")
