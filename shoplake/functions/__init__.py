"""Scalar Column helpers, all built from native Spark expressions."""

from shoplake.functions.formats import (
    decimal_text,
    display_timestamp,
    flag_text,
    prefix_url,
    price_text,
)
from shoplake.functions.text import fold_sku, sku_key

__all__ = [
    "decimal_text",
    "display_timestamp",
    "flag_text",
    "fold_sku",
    "prefix_url",
    "price_text",
    "sku_key",
]
