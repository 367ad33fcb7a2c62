"""Daily sales figures: revenue, orders, average value, day-over-day change and
the new against returning split.

Every figure is computed for all days at once, in one pipeline over the bills:

1. bills are aggregated to one row per ``(customer, day)`` (partial
   aggregation collapses even the walk-in number, which is on a tenth of all
   bills, to one row per task and day before the shuffle);
2. a window partitioned by customer gives each of those rows its customer's
   first day — a customer holds at most one row per calendar day, so no
   window partition grows with the number of bills;
3. one aggregation by day sums bills, revenue, orders and the bills made
   after the customer's first day (the returning orders);
4. a range window over the daily rows (at most one per calendar day) brings in
   the previous calendar day's values.

No bill is joined against customer history, and the bills are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletally.functions.columns import safe_ratio
from tabletally.operators.common import null_safe_join
from tabletally.schema import MONEY_DIFF, MONEY_SUM
from tabletally.sources.tables import TYPED_BILLS_SQL


def dated(tx: DataFrame) -> DataFrame:
    """Rows with a day; undated rows take part in no daily figure."""
    return tx.where(F.col("day").isNotNull())


def customer_days(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``(*by, customer, day)``: bills, revenue and orders.

    ``customer`` may be null; all anonymous bills form one customer.
    """
    return (
        dated(tx)
        .groupBy(*by, "customer", "day")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.sum("amount").alias("revenue"),
            F.count("amount").alias("orders"),
        )
    )


def daily_totals(tx: DataFrame, by: Sequence[str] = (), per_customer: DataFrame | None = None) -> DataFrame:
    """One row per ``(*by, day)`` with a bill: ``bills``, ``revenue`` and ``orders``.

    ``revenue`` is the exact sum of non-null amounts (0 when all are null);
    ``orders`` counts non-null amounts, so zero and negative bills count.
    """
    if per_customer is None:
        return (
            dated(tx)
            .groupBy(*by, "day")
            .agg(
                F.count(F.lit(1)).alias("bills"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                F.count("amount").alias("orders"),
            )
        )
    return per_customer.groupBy(*by, "day").agg(
        F.sum("bills").cast("bigint").alias("bills"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def first_days(tx: DataFrame, by: Sequence[str] = (), per_customer: DataFrame | None = None) -> DataFrame:
    """One row per ``(*by, customer)``: first and last day, bills and active days."""
    cd = customer_days(tx, by) if per_customer is None else per_customer
    return cd.groupBy(*by, "customer").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("bills").cast("bigint").alias("bills"),
        F.count(F.lit(1)).alias("days"),
    )


def with_previous_day(daily: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<col>`` from the previous calendar day, 0 when that day is absent.

    A window over the daily rows whose range frame is exactly "one day
    before": unlike ``lag`` it never skips over a gap.  The rows are already
    aggregated to one per calendar day (and ``by`` group), so even without
    ``by`` the window holds only as many rows as there are days.
    """
    w = Window.partitionBy(*by).orderBy("__day_number").rangeBetween(-1, -1)
    out = daily.withColumn("__day_number", F.unix_date("day"))
    out = out.select(
        "*",
        *[
            F.coalesce(F.max(c).over(w), F.lit(0).cast(daily.schema[c].dataType)).alias(f"prev_{c}")
            for c in cols
        ],
    )
    return out.drop("__day_number")


def daily_revenue(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, day, revenue)`` for every day with a bill."""
    return daily_totals(tx, by).select(*by, "day", "revenue")


def daily_orders(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, day, orders)``: bills with a value, per day with a bill."""
    return daily_totals(tx, by).select(*by, "day", "orders")


def average_order_value(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, day, avg_order_value)``: revenue / orders, 0 without orders."""
    t = daily_totals(tx, by)
    return t.select(*by, "day", safe_ratio("revenue", "orders").alias("avg_order_value"))


def _changes(t: DataFrame, by: Sequence[str]) -> DataFrame:
    w = with_previous_day(t, ["revenue", "orders"], by)
    return (
        w.withColumn("revenue_diff", (F.col("revenue") - F.col("prev_revenue")).cast(MONEY_DIFF))
        .withColumn("revenue_pct", safe_ratio("revenue_diff", "prev_revenue", 100.0))
        .withColumn("orders_diff", (F.col("orders") - F.col("prev_orders")).cast("bigint"))
        .withColumn("orders_pct", safe_ratio("orders_diff", "prev_orders", 100.0))
    )


def revenue_change(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue against the previous calendar day: amount and percentage.

    The percentage is 0 unless the previous day's revenue is positive.
    """
    return _changes(daily_totals(tx, by), by).select(
        *by, "day", "revenue", "prev_revenue", "revenue_diff", "revenue_pct"
    )


def orders_change(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders against the previous calendar day: number and percentage."""
    return _changes(daily_totals(tx, by), by).select(
        *by, "day", "orders", "prev_orders", "orders_diff", "orders_pct"
    )


def customer_split(tx: DataFrame, by: Sequence[str] = (), match_anonymous: bool = True) -> DataFrame:
    """``(*by, day, new_orders, returning_orders)``.

    Returning counts the day's bills (with or without a value) whose customer
    bought on an earlier day; new is orders minus returning and may be negative.
    """
    return split_totals(tx, by, match_anonymous=match_anonymous).select(*by, "day", "new_orders", "returning_orders")


def split_totals(
    tx: DataFrame, by: Sequence[str] = (), history: DataFrame | None = None, match_anonymous: bool = True
) -> DataFrame:
    """Daily totals plus ``returning_orders`` and ``new_orders``.

    Without ``history`` the customers' first days come from ``tx`` itself
    (a window by customer over customer-day rows).  With ``history`` — one
    row per ``(*by, customer)`` with its ``first_day`` over *all* bills, such
    as a stored customer index — ``tx`` may be just a window of days: its
    customer-day rows are joined to the index.  A bill is returning when its
    day is after its customer's first day.  Bills without a customer key
    count as one customer (``match_anonymous``, the default) or are never
    returning.
    """
    cd = customer_days(tx, by)
    if history is None:
        flagged = cd.withColumn("first_day", F.min("day").over(Window.partitionBy(*by, "customer")))
    else:
        flagged = null_safe_join(cd, history.select(*by, "customer", "first_day"), [*by, "customer"], "left")
    is_back = F.col("day") > F.col("first_day")
    if not match_anonymous:
        is_back = is_back & F.col("customer").isNotNull()
    returning = F.when(is_back, F.col("bills")).otherwise(F.lit(0))
    daily = flagged.groupBy(*by, "day").agg(
        F.sum("bills").cast("bigint").alias("bills"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum(returning).cast("bigint").alias("returning_orders"),
    )
    return daily.withColumn("new_orders", (F.col("orders") - F.col("returning_orders")).cast("bigint"))


def daily_kpis(
    tx: DataFrame, by: Sequence[str] = (), history: DataFrame | None = None, match_anonymous: bool = True
) -> DataFrame:
    """The headline sales figures of every day with a bill (per ``by`` group).

    ``history`` is an optional customer first-day index, see :func:`split_totals`.
    """
    t = _changes(split_totals(tx, by, history, match_anonymous), by)
    return t.select(
        *by,
        "day",
        "revenue",
        "orders",
        safe_ratio("revenue", "orders").alias("avg_order_value"),
        "prev_revenue",
        "revenue_diff",
        "revenue_pct",
        "prev_orders",
        "orders_diff",
        "orders_pct",
        "returning_orders",
        "new_orders",
    )


def acquisition_share(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Two rows per day with orders: ``New`` and ``Returning`` with their share."""
    s = split_totals(tx, by).where(F.col("orders") > 0)
    long = s.select(
        *by,
        "day",
        (F.col("new_orders") + F.col("returning_orders")).alias("total"),
        F.inline(
            F.array(
                F.struct(F.lit("New").alias("segment"), F.col("new_orders").alias("orders")),
                F.struct(F.lit("Returning").alias("segment"), F.col("returning_orders").alias("orders")),
            )
        ),
    )
    return long.select(
        *by, "day", "segment", "orders", safe_ratio("orders", "total", 100.0).alias("share_pct")
    )


def city_daily_revenue(tx: DataFrame, outlets: DataFrame) -> DataFrame:
    """Revenue and orders per ``(city, day)``; unknown outlets and cities are city null.

    Bills are first reduced to ``(outlet_id, day)`` totals, so the join with
    the outlet list touches one row per outlet and day, not every bill.  The
    join strategy is left to Spark: the outlet list is broadcast only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    per_outlet = daily_totals(tx, ["outlet_id"])
    cities = outlets.select("outlet_id", "city").dropDuplicates(["outlet_id"])
    j = per_outlet.join(cities, "outlet_id", "left")
    return j.groupBy("city", "day").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def hourly_sales(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, day, hour, revenue, orders, bills)``: the day's figures by hour of the bill time.

    Shows the service peaks behind a day's totals; summed over hours they
    equal :func:`daily_totals`.
    """
    return (
        dated(tx)
        .groupBy(*by, "day", F.hour("ts").alias("hour"))
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.count("amount").alias("orders"),
            F.count(F.lit(1)).alias("bills"),
        )
    )


# Reference SQL (DuckDB) over the raw ``bills`` view, for the tests.  Returning
# bills are found with a correlated EXISTS against history, an independent
# formulation of the first-day arithmetic above.

BILLS_CTE = f"WITH tb AS ({TYPED_BILLS_SQL}), db AS (SELECT * FROM tb WHERE day IS NOT NULL)"

_TOTALS = """t AS (SELECT day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue,
                 CAST(COUNT(amount) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS bills
          FROM db GROUP BY day)"""

_RETURNING = """r AS (SELECT b.day, CAST(COUNT(*) AS BIGINT) AS returning_orders FROM db b
          WHERE EXISTS (SELECT 1 FROM db h WHERE h.customer IS NOT DISTINCT FROM b.customer AND h.day < b.day)
          GROUP BY b.day)"""

_KPI_SELECT = """t.day, t.revenue, t.orders,
  CASE WHEN t.orders > 0 THEN CAST(t.revenue AS DOUBLE) / CAST(t.orders AS DOUBLE) ELSE 0.0 END AS avg_order_value,
  CAST(COALESCE(p.revenue, 0) AS DECIMAL(28,2)) AS prev_revenue,
  CAST(t.revenue - COALESCE(p.revenue, 0) AS DECIMAL(29,2)) AS revenue_diff,
  CASE WHEN COALESCE(p.revenue, 0) > 0
       THEN CAST(t.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 ELSE 0.0 END AS revenue_pct,
  CAST(COALESCE(p.orders, 0) AS BIGINT) AS prev_orders,
  CAST(t.orders - COALESCE(p.orders, 0) AS BIGINT) AS orders_diff,
  CASE WHEN COALESCE(p.orders, 0) > 0
       THEN CAST(t.orders - p.orders AS DOUBLE) / CAST(p.orders AS DOUBLE) * 100 ELSE 0.0 END AS orders_pct,
  CAST(COALESCE(r.returning_orders, 0) AS BIGINT) AS returning_orders,
  CAST(t.orders - COALESCE(r.returning_orders, 0) AS BIGINT) AS new_orders"""

KPIS_CTES = f"""{_TOTALS}, {_RETURNING},
k AS (SELECT {_KPI_SELECT}
      FROM t LEFT JOIN t p ON p.day = t.day - 1 LEFT JOIN r ON r.day = t.day)"""

DAILY_KPIS_SQL = f"{BILLS_CTE}, {KPIS_CTES} SELECT * FROM k"

DAILY_REVENUE_SQL = f"{BILLS_CTE}, {_TOTALS} SELECT day, revenue FROM t"
DAILY_ORDERS_SQL = f"{BILLS_CTE}, {_TOTALS} SELECT day, orders FROM t"
AVERAGE_ORDER_VALUE_SQL = f"""{BILLS_CTE}, {_TOTALS}
SELECT day, CASE WHEN orders > 0 THEN CAST(revenue AS DOUBLE) / CAST(orders AS DOUBLE) ELSE 0.0 END AS avg_order_value
FROM t"""
REVENUE_CHANGE_SQL = (
    f"SELECT day, revenue, prev_revenue, revenue_diff, revenue_pct FROM ({DAILY_KPIS_SQL})"
)
ORDERS_CHANGE_SQL = f"SELECT day, orders, prev_orders, orders_diff, orders_pct FROM ({DAILY_KPIS_SQL})"
CUSTOMER_SPLIT_SQL = f"SELECT day, new_orders, returning_orders FROM ({DAILY_KPIS_SQL})"
ACQUISITION_SHARE_SQL = f"""WITH k AS ({DAILY_KPIS_SQL})
SELECT day, segment, orders,
       CASE WHEN total > 0 THEN CAST(orders AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0.0 END AS share_pct
FROM (SELECT day, 'New' AS segment, new_orders AS orders, new_orders + returning_orders AS total FROM k WHERE orders > 0
      UNION ALL
      SELECT day, 'Returning', returning_orders, new_orders + returning_orders FROM k WHERE orders > 0)"""

SALES_REPORT_BY_OUTLET_SQL = f"""{BILLS_CTE},
t AS (SELECT outlet_id, day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue,
             CAST(COUNT(amount) AS BIGINT) AS orders FROM db GROUP BY outlet_id, day),
r AS (SELECT b.outlet_id, b.day, CAST(COUNT(*) AS BIGINT) AS returning_orders FROM db b
      WHERE EXISTS (SELECT 1 FROM db h WHERE h.outlet_id IS NOT DISTINCT FROM b.outlet_id
                    AND h.customer IS NOT DISTINCT FROM b.customer AND h.day < b.day)
      GROUP BY b.outlet_id, b.day)
SELECT t.outlet_id, {_KPI_SELECT}
FROM t LEFT JOIN t p ON p.outlet_id IS NOT DISTINCT FROM t.outlet_id AND p.day = t.day - 1
LEFT JOIN r ON r.outlet_id IS NOT DISTINCT FROM t.outlet_id AND r.day = t.day"""

CITY_DAILY_REVENUE_SQL = f"""{BILLS_CTE}
SELECT o.city, b.day, CAST(COALESCE(SUM(b.amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(b.amount) AS BIGINT) AS orders
FROM db b LEFT JOIN outlets o ON o.outlet_id = b.outlet_id
GROUP BY o.city, b.day"""

HOURLY_SALES_SQL = f"""{BILLS_CTE}
SELECT day, CAST(hour(ts) AS INTEGER) AS hour, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(amount) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS bills
FROM db GROUP BY day, hour(ts)"""
