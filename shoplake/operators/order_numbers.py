"""Find orders by their customer-facing numbers, however a person typed them.

Numbers are compared in a normal form: without spaces at both ends, in lower
case, and, where only digits remain, without leading zeros. So ``'42 '`` finds
``'000000042'`` and ``'de-000000014'`` finds ``'DE-000000014'``, but ``'DE-14'``
doesn't. A number that fits several orders is reported, never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "found"
AMBIGUOUS = "ambiguous"
UNKNOWN = "unknown"


def number_key(number: Column | str) -> Column:
    """The normal form of an order number; NULL for a NULL, empty or blank one."""
    text = F.lower(F.trim(number))
    digits = F.when(text.rlike(r"\A[0-9]+\z"), F.regexp_replace(text, r"\A0+(?=[0-9])", ""))
    return F.nullif(F.coalesce(digits, text), F.lit(""))


def find_orders(order_headers: DataFrame, numbers: DataFrame) -> DataFrame:
    """The order behind each distinct number in the first column of ``numbers``.

    Columns: that column, ``order_id`` of the one order found, ``status``
    (``found``, ``ambiguous`` or ``unknown``) and ``matches``, how many orders
    fit. ``order_headers`` has ``entity_id`` and ``increment_id``.
    """
    typed = numbers.columns[0]
    # Orders are counted for each key first, so a number on very many of them joins as one row.
    held = (
        order_headers.select(number_key("increment_id").alias("_key"), F.col("entity_id").alias("_order"))
        .where("_key IS NOT NULL")
        .groupBy("_key")
        .agg(F.count("*").alias("_matches"), F.min("_order").alias("_order"))
    )
    asked = numbers.select(F.col(typed).cast("string").alias(typed)).where(F.col(typed).isNotNull()).distinct()
    matches = F.coalesce("_matches", F.lit(0).cast("bigint"))
    return asked.join(held, number_key(typed) == F.col("_key"), "left").select(
        typed,
        F.when(matches == 1, F.col("_order")).alias("order_id"),
        F.when(matches == 1, FOUND).when(matches > 1, AMBIGUOUS).otherwise(UNKNOWN).alias("status"),
        matches.alias("matches"),
    )
