"""Customer history: first days, known customers, returning bills and key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletally.functions.columns import normalize_customer, safe_ratio
from tabletally.operators.common import DateLike, as_date, null_safe_join
from tabletally.operators.sales import dated, first_days
from tabletally.operators.sales import BILLS_CTE
from tabletally.sources.tables import WS

# A customer with more than one in this many bills is busy.
BUSY_SHARE = 1000


def customer_first_days(tx: DataFrame) -> DataFrame:
    """``(customer, first_day, last_day, bills, days)`` for every customer key.

    Anonymous bills (null key) form one customer.  Two aggregations with
    partial combining; a customer holds at most one row per day in between.
    """
    return first_days(tx).select("customer", "first_day", "last_day", "bills", "days")


def known_customers(tx: DataFrame, d: DateLike) -> DataFrame:
    """Distinct customer keys on bills dated before ``d`` (null included)."""
    return dated(tx).where(F.col("day") < as_date(d)).select("customer").distinct()


def returning_bills(tx: DataFrame, match_anonymous: bool = True) -> DataFrame:
    """Bills whose customer bought on an earlier day, with that customer's first day.

    This is the one place a bill meets its customer's history.  Customers with more
    than one in :data:`BUSY_SHARE` bills, such as the walk-in number, are fewer than
    that, so their first days go to every task and their bills are spread evenly.  All
    other bills join their customer's row, which grows with the data and is shuffled.
    """
    firsts = first_days(tx).select("customer", "first_day", "bills")
    bills = dated(tx).select("row_id", "day", "customer")
    if not match_anonymous:
        bills = bills.where(F.col("customer").isNotNull())
    all_bills = firsts.agg(F.sum("bills")).scalar()
    busy = firsts.where(F.col("bills") * BUSY_SHARE > all_bills).select("customer", F.col("first_day").alias("busy_since"))
    bills = null_safe_join(bills, F.broadcast(busy), ["customer"], "left")
    # A busy customer's bills get places that no customer row has, so they match nothing more.
    bills = bills.withColumn("place", F.when(F.col("busy_since").isNull(), 0).otherwise(F.col("row_id") % BUSY_SHARE + BUSY_SHARE))
    rest = firsts.select("customer", "first_day", F.lit(0).cast("long").alias("place"))
    j = null_safe_join(bills, rest, ["customer", "place"], "left")
    first_day = F.coalesce("busy_since", "first_day")
    return j.where(F.col("day") > first_day).select("row_id", "day", "customer", first_day.alias("first_day"))


def customer_cohorts(tx: DataFrame) -> DataFrame:
    """Customers by the month of their first bill, and how many of them buy in each later month.

    One row per cohort and calendar month up to the last bill's, months without
    bills included: ``(cohort_month, month, month_number, customers, active, active_pct)``.
    """
    months = dated(tx).select("customer", F.to_date(F.trunc("day", "month")).alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer"))
    active = months.withColumn("cohort_month", cohort).groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    # From here on there is one row per month.
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active"), F.max("month").alias("last")
    )
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    every_month = F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH")))
    grid = cohorts.select("cohort_month", every_month.alias("month"), "active")
    return grid.select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("month_number"),
        F.try_element_at("active", "cohort_month").alias("customers"),
        F.coalesce(F.try_element_at("active", "month"), F.lit(0)).alias("active"),
    ).withColumn("active_pct", safe_ratio("active", "customers", 100.0))


def normalize_customers(raw_bills: DataFrame) -> DataFrame:
    """Audit of the key cleaning: ``(raw_phone, customer, bills)`` per raw spelling.

    Reads raw bills; copies of a ``row_id`` count once.  Copies are removed
    first (a shuffle on ``row_id``, which is uniform), so the count per
    spelling is a plain count that partial aggregation collapses even for the
    walk-in number, instead of a distinct count keyed by the skewed spelling.
    """
    return (
        raw_bills.select("row_id", "customer_phone")
        .dropDuplicates(["row_id"])
        .where(F.col("customer_phone").isNotNull())
        .groupBy(F.col("customer_phone").alias("raw_phone"))
        .agg(F.count(F.lit(1)).alias("bills"))
        .select("raw_phone", normalize_customer("raw_phone").alias("customer"), "bills")
    )


__all__ = [
    "customer_cohorts",
    "customer_first_days",
    "known_customers",
    "null_safe_join",
    "normalize_customers",
    "returning_bills",
]


# Reference SQL (DuckDB) over the raw ``bills`` view, for the tests.

LAST_DAY_SQL = "(SELECT MAX(day) FROM db)"

KNOWN_CUSTOMERS_SQL = f"{BILLS_CTE} SELECT DISTINCT customer FROM db WHERE day < {LAST_DAY_SQL}"

RETURNING_BILLS_SQL = f"""{BILLS_CTE},
f AS (SELECT customer, MIN(day) AS first_day FROM db GROUP BY customer)
SELECT b.row_id, b.day, b.customer, f.first_day
FROM db b JOIN f ON f.customer IS NOT DISTINCT FROM b.customer
WHERE b.day > f.first_day"""

CUSTOMER_FIRST_DAYS_SQL = f"""{BILLS_CTE}
SELECT customer, MIN(day) AS first_day, MAX(day) AS last_day,
       CAST(COUNT(DISTINCT row_id) AS BIGINT) AS bills, CAST(COUNT(DISTINCT day) AS BIGINT) AS days
FROM db GROUP BY customer"""

CUSTOMER_COHORTS_SQL = f"""{BILLS_CTE},
f AS (SELECT customer, date_trunc('month', MIN(day)) AS cohort FROM db GROUP BY customer),
m AS (SELECT DISTINCT customer, date_trunc('month', day) AS month FROM db),
s AS (SELECT cohort, COUNT(*) AS customers FROM f GROUP BY cohort),
g AS (SELECT s.*, unnest(generate_series(s.cohort, (SELECT MAX(month) FROM m), INTERVAL 1 MONTH)) AS month FROM s),
a AS (SELECT f.cohort, m.month, COUNT(*) AS active FROM f JOIN m ON m.customer IS NOT DISTINCT FROM f.customer GROUP BY ALL)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.month AS DATE) AS month,
       CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS month_number, CAST(g.customers AS BIGINT) AS customers,
       CAST(COALESCE(a.active, 0) AS BIGINT) AS active, CAST(COALESCE(a.active, 0) AS DOUBLE) / g.customers * 100 AS active_pct
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.month = g.month"""

NORMALIZE_CUSTOMERS_SQL = f"""
SELECT customer_phone AS raw_phone,
       regexp_replace(regexp_replace(customer_phone, '\\.0$', ''), '^{WS}+|{WS}+$', '', 'g') AS customer,
       CAST(COUNT(DISTINCT row_id) AS BIGINT) AS bills
FROM bills WHERE customer_phone IS NOT NULL GROUP BY customer_phone"""
