"""Day selection: one day, the day before, history before a day, date bounds,
the default report day and which days have sales or feedback.

Filters on ``day`` reach a day-partitioned table as partition pruning, and a
raw Parquet scan as a pushed range filter on the timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletally.operators.common import DateLike, as_date
from tabletally.operators.sales import BILLS_CTE
from tabletally.sources.tables import TYPED_FEEDBACK_SQL


def on_day(df: DataFrame, d: DateLike) -> DataFrame:
    """Rows whose ``day`` equals ``d``; time of day is ignored, null days never match."""
    return df.where(F.col("day") == as_date(d))


def on_previous_day(df: DataFrame, d: DateLike) -> DataFrame:
    """Rows of the calendar day before ``d`` (empty when that day has none)."""
    return df.where(F.col("day") == F.date_sub(as_date(d), 1))


def before_day(df: DataFrame, d: DateLike) -> DataFrame:
    """All rows dated strictly before ``d``, with no look-back limit."""
    return df.where(F.col("day").isNotNull() & (F.col("day") < as_date(d)))


def date_bounds(tx: DataFrame) -> DataFrame:
    """Exactly one row: ``first_day`` and ``last_day`` over dated bills."""
    return tx.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def last_bill_day(tx: DataFrame):
    """The last dated bill day as a scalar-subquery Column (evaluated lazily)."""
    return date_bounds(tx).select("last_day").scalar()


def default_report_day(tx: DataFrame, today: DateLike) -> DataFrame:
    """Exactly one row: yesterday if within the bill date range, else the last bill day."""
    y = F.date_sub(as_date(today), 1)
    b = date_bounds(tx)
    inside = (F.col("first_day") <= y) & (y <= F.col("last_day"))
    return b.select(F.when(inside, y).otherwise(F.col("last_day")).alias("day"))


def fill_day_gaps(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last row of ``daily`` (one row per day).

    Adds ``calendar_day``: each row is repeated for itself and the empty days
    up to the next row's day, found with ``lead`` over the daily rows.  The
    window has no partition key, but it only ever holds one row per calendar
    day of history, however many bills there are.
    """
    nxt = F.lead("day").over(Window.orderBy("day"))
    spans = daily.withColumn("__last_day", F.coalesce(F.date_sub(nxt, 1), F.col("day")))
    return spans.select("*", F.explode(F.sequence("day", "__last_day")).alias("calendar_day")).drop("__last_day")


def sales_days(tx: DataFrame) -> DataFrame:
    """``(day)``: the distinct days with at least one bill."""
    return tx.where(F.col("day").isNotNull()).groupBy("day").agg(F.lit(True).alias("has_sales"))


def day_coverage(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last bill day, gaps included:
    ``has_sales`` and ``has_feedback``.

    Both tables are reduced to their distinct days first; the day range is
    filled from the bill days, so only a few hundred rows per year of history
    are joined.
    """
    filled = fill_day_gaps(sales_days(tx)).select(
        F.col("calendar_day").alias("day"), (F.col("calendar_day") == F.col("day")).alias("has_sales")
    )
    fb_days = fb.where(F.col("day").isNotNull()).groupBy("day").agg(F.lit(True).alias("has_feedback"))
    return filled.join(fb_days, "day", "left").select(
        "day", "has_sales", F.coalesce("has_feedback", F.lit(False)).alias("has_feedback")
    )


# Reference SQL (DuckDB) over the raw views, for the tests.  Day parameters
# are taken from the data as the jobs do: ``d`` is the last bill day.

_TB_COLUMNS = "row_id, outlet_id, ts, day, customer, amount, items, arrived_at"

BILLS_ON_DAY_SQL = f"{BILLS_CTE} SELECT {_TB_COLUMNS} FROM tb WHERE day = (SELECT MAX(day) FROM db)"
BILLS_ON_PREVIOUS_DAY_SQL = (
    f"{BILLS_CTE} SELECT {_TB_COLUMNS} FROM tb WHERE day = (SELECT MAX(day) FROM db) - 1"
)
BILLS_BEFORE_DAY_SQL = f"{BILLS_CTE} SELECT {_TB_COLUMNS} FROM tb WHERE day < (SELECT MAX(day) FROM db)"
DATE_BOUNDS_SQL = f"{BILLS_CTE} SELECT MIN(day) AS first_day, MAX(day) AS last_day FROM tb"
DEFAULT_REPORT_DAY_SQL = f"""{BILLS_CTE}, b AS (SELECT MIN(day) AS f, MAX(day) AS l FROM tb),
y AS (SELECT l + 1 - 1 AS y, f, l FROM b)
SELECT CASE WHEN f <= y AND y <= l THEN y ELSE l END AS day FROM y"""
DAY_COVERAGE_SQL = f"""{BILLS_CTE}, tf AS ({TYPED_FEEDBACK_SQL}),
b AS (SELECT MIN(day) AS f, MAX(day) AS l FROM tb),
d AS (SELECT CAST(g AS DATE) AS day FROM b, generate_series(CAST(b.f AS TIMESTAMP), CAST(b.l AS TIMESTAMP), INTERVAL 1 DAY) AS s(g)
      WHERE b.f IS NOT NULL)
SELECT d.day, EXISTS (SELECT 1 FROM tb WHERE tb.day = d.day) AS has_sales,
       EXISTS (SELECT 1 FROM tf WHERE tf.day = d.day) AS has_feedback
FROM d"""
