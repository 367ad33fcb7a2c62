"""Column-level building blocks: key cleaning, basket parsing, categories, ratios and display text."""

from tabletally.functions.columns import (
    DEFAULT_CATEGORY,
    DEFAULT_CATEGORY_RULES,
    RATING_PILLARS,
    WHITESPACE,
    basket_pairs,
    categorize,
    complaint_alert,
    format_count,
    format_metric,
    format_one_decimal,
    format_whole,
    normalize_customer,
    nps_band,
    parse_day,
    parse_timestamp,
    safe_ratio,
    split_items,
    strip_whitespace,
    trend_label,
)

__all__ = [
    "DEFAULT_CATEGORY",
    "DEFAULT_CATEGORY_RULES",
    "RATING_PILLARS",
    "WHITESPACE",
    "basket_pairs",
    "categorize",
    "complaint_alert",
    "format_count",
    "format_metric",
    "format_one_decimal",
    "format_whole",
    "normalize_customer",
    "nps_band",
    "parse_day",
    "parse_timestamp",
    "safe_ratio",
    "split_items",
    "strip_whitespace",
    "trend_label",
]
