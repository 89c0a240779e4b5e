"""Segment colours, action labels and number formatting for the dashboard."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    create_map,
    lit,
    try_element_at,
)

# Chart colour per segment, with a default for unlisted segments.
SEGMENT_COLORS = {
    "Champions": "#2E7D32",
    "Loyal Customers": "#558B2F",
    "Potential Loyalists": "#9CCC65",
    "At Risk": "#FB8C00",
    "Cant Lose Them": "#E53935",
    "Hibernating": "#757575",
    "Others": "#BDBDBD",
}
DEFAULT_COLOR = "#95a5a6"

# Recommended action per segment, in French for the marketing team. Two segments have no action.
SEGMENT_ACTIONS = {
    "Loyal Customers": "Fidéliser",
    "Champions": "Récompenser",
    "Others": "Ignorer",
    "Potential Loyalists": "Convertir",
    "At Risk": "Reconquérir",
}


def look_up(key: Column, mapping: Mapping[str, str | float]) -> Column:
    """Return the value for ``key`` in ``mapping``, or null if the key is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def segment_color(segment: Column) -> Column:
    return coalesce(look_up(segment, SEGMENT_COLORS), lit(DEFAULT_COLOR))


def format_days(days: Column) -> Column:
    """Format days to one decimal place, such as ``41.0d``."""
    return concat(_format_decimal(days, 1), lit("d"))


def format_euros(amount: Column) -> Column:
    """Format an amount as whole euros without thousands separators, such as ``€1250``."""
    return concat(lit("€"), _format_decimal(amount, 0))


def _format_decimal(value: Column, scale: int) -> Column:
    """Format a number as a plain decimal string, using half-even rounding."""
    return bround(value, scale).cast(f"decimal(38,{scale})").cast("string")
