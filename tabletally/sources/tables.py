"""Reading the raw exports and typing them into the bills and feedback tables.

Typing is a projection with casts plus one de-duplication by ``row_id``: the
exports may deliver a row twice as an exact copy.  The de-duplication is a
shuffle on ``row_id``, which is uniformly distributed, so it does not skew.
Because copies are exact, the row's ``day`` is part of the de-duplication key
too: that changes nothing in the result, but lets a filter on ``day`` pass
below the de-duplication to the Parquet scan (or to partition pruning).
Everything else is row-local and stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletally.functions.columns import WHITESPACE, exact_cast, normalize_customer, parse_timestamp
from tabletally.schema import (
    MONEY,
    RATING_COLUMNS,
    RAW_BILL_COLUMNS,
    RAW_FEEDBACK_COLUMNS,
    require_columns,
)


def table_path(base: str, name: str) -> str:
    """Location of one exported table below a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def nan_to_null(c):
    """A double column with NaN turned into null; every other value kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col.cast("double"))


def as_timestamp(raw: DataFrame, column: str):
    """A raw time column as ``TIMESTAMP_NTZ``: timestamps are kept, text is parsed
    with the explicit formats of :func:`parse_timestamp`."""
    kind = raw.schema[column].dataType.typeName()
    if kind in ("string", "varchar", "char"):
        return parse_timestamp(column)
    return F.col(column).cast("timestamp_ntz")


def load_transactions(raw: DataFrame, dedupe: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Type raw bills.

    Output columns: ``row_id, outlet_id, ts, day, customer, amount, items,
    arrived_at``.  ``day`` is the calendar date of the bill time (null when the
    time is null); ``customer`` is the normalized phone; ``amount`` is money as
    ``DECIMAL(18,2)`` with NaN and null as null.  With ``dedupe`` (the default)
    each ``row_id`` is kept once; copies of a row are identical, so which one
    survives does not matter.

    A report that names its ``columns`` gets these beside ``row_id`` and
    ``day``.  Copies then differ in no column, and a plain ``distinct`` removes
    them by hashing, where keeping one row per key would sort the table.
    """
    require_columns(raw, RAW_BILL_COLUMNS, "bills")
    ts = as_timestamp(raw, "bill_ts")
    typed = raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("outlet_id").cast("bigint").alias("outlet_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        normalize_customer("customer_phone").alias("customer"),
        exact_cast(nan_to_null("total_bill_value"), MONEY, F.format_string("row_id %s", "row_id")).alias("amount"),
        F.col("dishes_ordered").cast("string").alias("items"),
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
    )
    if columns is not None:
        typed = typed.select("row_id", "day", *columns)
        return typed.distinct() if dedupe else typed
    return typed.dropDuplicates(["row_id", "day"]) if dedupe else typed


def load_feedback(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Type raw survey calls.

    Output columns: ``row_id, outlet_id, ts, day, order_id, score,
    complaint_flag, complaint_details, <five ratings>, liked_item,
    disliked_item, arrived_at``.  NaN in the score and ratings becomes null;
    text is kept exactly as given.
    """
    require_columns(raw, RAW_FEEDBACK_COLUMNS, "feedback_calls")
    ts = as_timestamp(raw, "call_ts")
    typed = raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("outlet_id").cast("bigint").alias("outlet_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        F.col("order_id").cast("string").alias("order_id"),
        nan_to_null("nps_score").alias("score"),
        F.col("complaint_flag").cast("string").alias("complaint_flag"),
        F.col("complaint_details").cast("string").alias("complaint_details"),
        *[nan_to_null(c).alias(c) for c in RATING_COLUMNS],
        F.col("most_liked_dish").cast("string").alias("liked_item"),
        F.col("least_liked_dish").cast("string").alias("disliked_item"),
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
    )
    return typed.dropDuplicates(["row_id", "day"]) if dedupe else typed


def read_bills(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed, de-duplicated bills of a data folder (``columns`` as in :func:`load_transactions`)."""
    return load_transactions(read_table(spark, base, "bills"), columns=columns)


def read_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated survey calls of a data folder."""
    return load_feedback(read_table(spark, base, "feedback_calls"))


# Reference SQL (DuckDB dialect) for the typed tables, used by the tests to
# check the DataFrame jobs against an independent engine.  ``WS`` is a regular
# expression character class of the same 29 white-space characters.
WS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]"


def sql_strip(expr: str) -> str:
    """DuckDB expression stripping Python white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


TYPED_BILLS_SQL = f"""
SELECT row_id, outlet_id, CAST(bill_ts AS TIMESTAMP) AS ts, CAST(bill_ts AS DATE) AS day,
       {sql_strip("regexp_replace(customer_phone, '\\.0$', '')")} AS customer,
       CAST(CASE WHEN isnan(total_bill_value) THEN NULL ELSE total_bill_value END AS DECIMAL(18,2)) AS amount,
       dishes_ordered AS items, arrived_at
FROM bills
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) = 1
"""

TYPED_FEEDBACK_SQL = """
SELECT row_id, outlet_id, CAST(call_ts AS TIMESTAMP) AS ts, CAST(call_ts AS DATE) AS day, order_id,
       CASE WHEN isnan(nps_score) THEN NULL ELSE nps_score END AS score,
       complaint_flag, complaint_details,
       CASE WHEN isnan(food_quality) THEN NULL ELSE food_quality END AS food_quality,
       CASE WHEN isnan(ambiance) THEN NULL ELSE ambiance END AS ambiance,
       CASE WHEN isnan(service_speed) THEN NULL ELSE service_speed END AS service_speed,
       CASE WHEN isnan(staff_hospitality) THEN NULL ELSE staff_hospitality END AS staff_hospitality,
       CASE WHEN isnan(menu_knowledge) THEN NULL ELSE menu_knowledge END AS menu_knowledge,
       most_liked_dish AS liked_item, least_liked_dish AS disliked_item, arrived_at
FROM feedback_calls
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) = 1
"""

LOAD_TRANSACTIONS_SQL = TYPED_BILLS_SQL
LOAD_FEEDBACK_SQL = TYPED_FEEDBACK_SQL


def read_typed_table(spark: SparkSession, path: str, columns) -> DataFrame:
    """A stored typed table (written by the load or merge jobs), already de-duplicated.

    This is the production path: bills and calls are typed and de-duplicated
    once on arrival, stored partitioned by ``day``, and every report reads the
    stored table — filters on ``day`` prune partitions and no report repeats
    the de-duplication shuffle.
    """
    df = spark.read.parquet(path)
    if "deleted" in df.columns:
        df = df.where(~F.coalesce(F.col("deleted"), F.lit(False)))
    return df.select(*columns)
