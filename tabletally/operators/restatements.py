"""How much bills that arrive late change the figures of reports already sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletally.operators.sales import BILLS_CTE, dated
from tabletally.schema import MONEY_DIFF, MONEY_SUM


def report_restatements(tx: DataFrame, delay: int = 1) -> DataFrame:
    """Per day, the figures its report knew beside today's: revenue, orders and returning orders.

    The report of a day is made ``delay`` days later and knows every bill that has
    arrived by the end of that day.  ``late_bills`` counts the day's bills it misses,
    ``settled_at`` is when the last of them arrived.  A bill without an arrival time
    is known to no report.

    A bill makes its customer a returning one in the reports from the day after it,
    or later if it arrives late.  The smallest such day per customer answers every
    report at once, so no bill is joined to the history that each day knew.
    """
    arrived = F.to_date("arrived_at")
    known = F.coalesce(arrived <= F.date_add("day", delay), F.lit(False))
    counted = F.when(arrived.isNotNull(), F.greatest(F.date_add("day", 1), F.date_sub(arrived, delay)))
    customer_days = dated(tx).groupBy("customer", "day").agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(known).alias("known_bills"),
        F.sum("amount").alias("revenue"),
        F.sum(F.when(known, F.col("amount"))).alias("known_revenue"),
        F.count("amount").alias("orders"),
        F.count(F.when(known, F.col("amount"))).alias("known_orders"),
        F.min(counted).alias("known_from"),
        F.max("arrived_at").alias("settled_at"),
    )
    history = Window.partitionBy("customer")
    flagged = customer_days.withColumn("first_day", F.min("day").over(history)).withColumn(
        "known_from", F.min("known_from").over(history)
    )

    def money(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)

    daily = flagged.groupBy("day").agg(
        money("known_revenue").alias("reported_revenue"),
        money("revenue").alias("revenue"),
        F.sum("known_orders").alias("reported_orders"),
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("day") >= F.col("known_from"), F.col("known_bills")).otherwise(0)).alias("reported_returning_orders"),
        F.sum(F.when(F.col("day") > F.col("first_day"), F.col("bills")).otherwise(0)).alias("returning_orders"),
        F.sum(F.col("bills") - F.col("known_bills")).alias("late_bills"),
        F.max("settled_at").alias("settled_at"),
    )
    return daily.select(
        "day",
        "reported_revenue",
        "revenue",
        (F.col("revenue") - F.col("reported_revenue")).cast(MONEY_DIFF).alias("revenue_restated"),
        "reported_orders",
        "orders",
        "reported_returning_orders",
        "returning_orders",
        "late_bills",
        "settled_at",
    )


# Reference SQL (DuckDB) over the raw ``bills`` view, for the tests: every bill is
# held against the history its own report knew.
REPORT_RESTATEMENTS_SQL = f"""{BILLS_CTE},
k AS (SELECT *, COALESCE(arrived_at < day + INTERVAL 2 DAY, false) AS known FROM db),
cd AS (SELECT customer, day, MIN(arrived_at) AS arrived FROM db GROUP BY customer, day),
f AS (SELECT customer, MIN(day) AS first_day FROM db GROUP BY customer),
kd AS (SELECT customer, day, COUNT(*) AS n FROM k WHERE known GROUP BY customer, day),
rr AS (SELECT kd.day, SUM(kd.n) AS n FROM kd
       WHERE EXISTS (SELECT 1 FROM cd WHERE cd.customer IS NOT DISTINCT FROM kd.customer AND cd.day < kd.day
                                        AND cd.arrived < kd.day + INTERVAL 2 DAY) GROUP BY kd.day),
r AS (SELECT db.day, COUNT(*) AS n FROM db JOIN f ON f.customer IS NOT DISTINCT FROM db.customer
      WHERE db.day > f.first_day GROUP BY db.day),
t AS (SELECT day, CAST(COALESCE(SUM(amount) FILTER (WHERE known), 0) AS DECIMAL(28,2)) AS reported_revenue,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue,
             COUNT(amount) FILTER (WHERE known) AS reported_orders, COUNT(amount) AS orders,
             COUNT(*) FILTER (WHERE NOT known) AS late_bills, MAX(arrived_at) AS settled_at
      FROM k GROUP BY day)
SELECT t.day, reported_revenue, revenue, revenue - reported_revenue AS revenue_restated, reported_orders, orders,
       CAST(COALESCE(rr.n, 0) AS BIGINT) AS reported_returning_orders, CAST(COALESCE(r.n, 0) AS BIGINT) AS returning_orders,
       late_bills, settled_at
FROM t LEFT JOIN rr ON rr.day = t.day LEFT JOIN r ON r.day = t.day"""
