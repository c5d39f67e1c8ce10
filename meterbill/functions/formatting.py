"""Text rendering of amounts, dates and labels on statements and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_label(factor: Column) -> Column:
    """Render a price multiplier as the discount it grants: 0.8 -> '20.00 %'."""
    pct = ((F.lit(1) - factor) * 100).cast("decimal(12,2)")
    return F.concat(pct.cast("string"), F.lit(" %"))


def format_de(value: Column, places: int) -> Column:
    """German-style number: '.' between thousands, ',' before decimals.

    Rounds half-up to ``places`` first, so the formatter never has to round.
    """
    return F.translate(F.format_number(F.round(value, places), places), ",.", ".,")


def format_money(value: Column) -> Column:
    """Provider total: rounded half-up to 4, then 2 places, with comma grouping."""
    return F.format_number(F.round(F.round(value, 4), 2), 2)


def format_amount(value: Column) -> Column:
    """Bill amount: rounded half-up to 2 places, no grouping: '1016.90'."""
    return F.round(value, 2).cast("decimal(38,2)").cast("string")


def short_date(ts: Column) -> Column:
    """'Mon dd yyyy ' with a space-padded day and a trailing space."""
    return F.concat(
        F.date_format(ts, "MMM"), F.lit(" "),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, " "), F.lit(" "),
        F.year(ts).cast("string"), F.lit(" "),
    )


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' as written in detail files."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def bundle_base(description: Column, fallback: Column) -> Column:
    """Folder-safe client name: spaces, '/' and '\\' become '_', '"' is removed."""
    cleaned = F.translate(F.translate(description, ' /\\', '___'), '"', "")
    return F.when(description.isNull(), fallback).otherwise(cleaned)
