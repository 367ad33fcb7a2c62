"""Schemas of the raw exports and of the typed tables every report reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_DIFF = T.DecimalType(29, 2)

# Raw till export, one row per bill as delivered (copies possible).
RAW_BILL_COLUMNS = (
    "row_id",
    "outlet_id",
    "bill_ts",
    "customer_phone",
    "total_bill_value",
    "dishes_ordered",
    "arrived_at",
)

# Raw survey-call export, one row per call as delivered (copies possible).
RAW_FEEDBACK_COLUMNS = (
    "row_id",
    "outlet_id",
    "call_ts",
    "order_id",
    "nps_score",
    "complaint_flag",
    "complaint_details",
    "food_quality",
    "ambiance",
    "service_speed",
    "staff_hospitality",
    "menu_knowledge",
    "most_liked_dish",
    "least_liked_dish",
    "arrived_at",
)

RATING_COLUMNS = ("food_quality", "ambiance", "service_speed", "staff_hospitality", "menu_knowledge")

BILLS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("outlet_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
        T.StructField("customer", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("items", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

FEEDBACK = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("outlet_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("complaint_flag", T.StringType()),
        T.StructField("complaint_details", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATING_COLUMNS]
    + [
        T.StructField("liked_item", T.StringType()),
        T.StructField("disliked_item", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

BILL_COLUMNS = tuple(BILLS.fieldNames())
FEEDBACK_COLUMNS = tuple(FEEDBACK.fieldNames())


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs; the message names them."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every required column it lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing column(s) {', '.join(missing)}")
    return df
