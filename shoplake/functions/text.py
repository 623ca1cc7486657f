"""Text helpers for SKU comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_sku(c: Column | str) -> Column:
    """SKU as a case-insensitive, trailing-space-insensitive database compares it.

    Trailing spaces are removed and letters lower-cased (Unicode lower case);
    leading spaces are kept.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def sku_key(c: Column | str, folded: bool = False) -> Column:
    """The value SKUs are compared by: the SKU itself, or its folded form."""
    col = F.col(c) if isinstance(c, str) else c
    return fold_sku(col) if folded else col
