"""Display formats of the product feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month name, two-digit day, year, 12-hour clock with AM/PM:
# 'March 05, 2020 12:07 AM'.
DISPLAY_DATE_PATTERN = "MMMM dd, yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """A decimal(12,4) written with all four decimals: 1.5 gives '1.5000'."""
    return _col(c).cast("string")


def price_text(c: Column | str) -> Column:
    """Price shown with two decimals by cutting the last two of four, never rounding.

    19.9999 gives '19.99', 0 gives '0.00' and -0.005 gives '-0.00'. A NULL price
    stays NULL.
    """
    text = decimal_text(c)
    return F.left(text, F.char_length(text) - F.lit(2))


def display_timestamp(c: Column | str) -> Column:
    """Creation time as the feed shows it, such as 'March 05, 2020 12:07 AM'.

    The time of day is put together from its fields: formatting the whole
    timestamp would move times that the session's zone skips.
    """
    hour, minute = F.hour(_col(c)), F.minute(_col(c))
    return F.concat(
        F.date_format(F.to_date(_col(c)), DISPLAY_DATE_PATTERN),
        F.format_string(" %02d:%02d ", (hour + 11) % 12 + 1, minute),
        F.when(hour < 12, "AM").otherwise("PM"),
    )


def prefix_url(prefix: str, path: Column | str) -> Column:
    """Prefix followed by the path unchanged; a NULL path gives NULL."""
    return F.concat(F.lit(prefix), _col(path))


def flag_text(c: Column | str, true_value: int = 1) -> Column:
    """'True' when the flag equals ``true_value``, else 'False', also for NULL."""
    return F.when(_col(c) == F.lit(true_value), F.lit("True")).otherwise(F.lit("False"))
