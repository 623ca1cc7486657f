"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPANIONS = 5


def bought_together(order_lines: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For each product the others that share most orders with it: ``product_id``, ``companion_id``, ``orders``, ``rank``.

    An order's products are those of its top lines, each once. Ties go to the
    lower product id. Every pair of an order is counted, so the work of an order grows with
    the square of its different products; pairs are summed up before they are shuffled.
    """
    baskets = order_lines.where("parent_item_id IS NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    others = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = baskets.join(others, "order_id").where("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count("*").alias("orders"))
    both = pairs.union(pairs.select("companion_id", "product_id", "orders"))
    ranked = both.selectExpr("*", "row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS rank")
    return ranked.where(F.col("rank") <= companions)
