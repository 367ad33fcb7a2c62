"""Weekly, monthly and yearly sales of outlets, cities and the whole chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletally.functions.columns import safe_ratio
from tabletally.operators.sales import BILLS_CTE, customer_days
from tabletally.schema import MONEY_SUM

# Each period with the number of periods in a year.
PERIODS = {"week": 52, "month": 12, "year": 1}


def period_report(tx: DataFrame, outlets: DataFrame) -> DataFrame:
    """Sales, customers and new customers per period and area, beside earlier periods.

    Areas are the ``chain``, each ``city`` and each ``outlet``; unknown cities and
    outlets are null.  A customer is new in the period of their first bill anywhere.
    Periods without bills have no row and count as 0 in the comparisons.

    Bills become one row per outlet, customer and day, and these are dealt by customer
    once.  Each row marks the periods in which it is its customer's first visit to the
    chain, the city or the outlet, so that customers are counted by adding up marks:
    no list of the customers of every period and area is made.
    """
    cities = outlets.select("outlet_id", "city").dropDuplicates(["outlet_id"])
    visits = customer_days(tx, ["outlet_id"]).join(cities, "outlet_id", "left")
    # Each level with the columns that tell its areas apart; the chain comes first, as its
    # window deals the rows by customer alone, which serves the others too.
    levels = {"chain": [], "city": ["city"], "outlet": ["city", "outlet_id"]}
    for level, area in levels.items():
        earlier = Window.partitionBy("customer", *area).orderBy("day")
        visits = visits.withColumn(f"{level}_before", F.lag("day").over(earlier))
        if level == "chain":
            visits = visits.withColumn("first_day", F.min("day").over(earlier))

    def counts(level: str, period: str):
        start = F.to_date(F.trunc("day", period))
        before = F.col(f"{level}_before")
        is_first = before.isNull() | (before < start)
        return {
            f"{level}_{period}_customers": F.count_if(is_first),
            f"{level}_{period}_new": F.count_if(is_first & (F.col("first_day") >= start)),
        }

    marks = {name: c for level in levels for period in PERIODS for name, c in counts(level, period).items()}
    daily = visits.groupBy("city", "outlet_id", "day").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), *[c.alias(name) for name, c in marks.items()]
    )

    def entry(level: str, period: str):
        area = levels[level]
        return F.struct(
            F.lit(period).alias("period"),
            F.to_date(F.trunc("day", period)).alias("start"),
            F.lit(level).alias("level"),
            (F.col("city") if "city" in area else F.lit(None)).cast("string").alias("city"),
            (F.col("outlet_id") if "outlet_id" in area else F.lit(None)).cast("long").alias("outlet_id"),
            F.col(f"{level}_{period}_customers").alias("customers"),
            F.col(f"{level}_{period}_new").alias("new_customers"),
        )

    keys = ["period", "start", "level", "city", "outlet_id"]
    entries = F.array(*[entry(level, period) for level in levels for period in PERIODS])
    totals = daily.select("revenue", "orders", F.inline(entries)).groupBy(*keys).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
        F.sum("new_customers").alias("new_customers"),
    )
    # From here on there is one row per period and area.
    months = F.year("start") * 12 + F.month("start")
    number = F.when(F.col("period") == "week", F.floor(F.unix_date("start") / 7)).when(F.col("period") == "month", months)
    history = Window.partitionBy("period", "level", "city", "outlet_id").orderBy("number")

    def revenue_before(periods: int):
        return F.coalesce(F.max("revenue").over(history.rangeBetween(-periods, -periods)), F.lit(0)).cast(MONEY_SUM)

    year_ago = F.coalesce(*[F.when(F.col("period") == p, revenue_before(n)) for p, n in PERIODS.items()])
    compared = totals.withColumn("number", F.coalesce(number, F.year("start")).cast("long")).select(
        "*", revenue_before(1).alias("prev_revenue"), year_ago.alias("year_ago_revenue")
    )
    change = safe_ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 100.0)
    return compared.select(
        *keys, "revenue", "orders", "customers", "new_customers", "prev_revenue", change.alias("revenue_pct"), "year_ago_revenue"
    )


# Reference SQL (DuckDB) over the raw views, for the tests.
PERIOD_REPORT_SQL = f"""{BILLS_CTE},
f AS (SELECT customer, MIN(day) AS first_day FROM db GROUP BY customer),
b AS (SELECT db.*, o.city, f.first_day FROM db LEFT JOIN outlets o ON o.outlet_id = db.outlet_id
      JOIN f ON f.customer IS NOT DISTINCT FROM db.customer),
a AS (SELECT 'chain' AS level, NULL AS area_city, NULL AS area_outlet, * FROM b
      UNION ALL SELECT 'city', city, NULL, * FROM b UNION ALL SELECT 'outlet', city, outlet_id, * FROM b),
p AS (SELECT period, CAST(date_trunc(period, day) AS DATE) AS start, level, area_city AS city, area_outlet AS outlet_id,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS revenue, COUNT(amount) AS orders,
             COUNT(DISTINCT COALESCE(customer, 'none')) AS customers,
             COUNT(DISTINCT COALESCE(customer, 'none')) FILTER (WHERE date_trunc(period, first_day) = date_trunc(period, day)) AS new_customers
      FROM a, (VALUES ('week'), ('month'), ('year')) AS v(period) GROUP BY ALL)
SELECT p.period, p.start, p.level, p.city, p.outlet_id, p.revenue, p.orders, p.customers, p.new_customers,
       COALESCE(q.revenue, 0) AS prev_revenue,
       CASE WHEN q.revenue > 0 THEN CAST(p.revenue - q.revenue AS DOUBLE) / CAST(q.revenue AS DOUBLE) * 100 ELSE 0.0 END AS revenue_pct,
       COALESCE(y.revenue, 0) AS year_ago_revenue
FROM p
LEFT JOIN p q ON q.period = p.period AND q.level = p.level AND q.city IS NOT DISTINCT FROM p.city
 AND q.outlet_id IS NOT DISTINCT FROM p.outlet_id
 AND q.start = p.start - CASE p.period WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END
LEFT JOIN p y ON y.period = p.period AND y.level = p.level AND y.city IS NOT DISTINCT FROM p.city
 AND y.outlet_id IS NOT DISTINCT FROM p.outlet_id
 AND y.start = p.start - CASE p.period WHEN 'week' THEN INTERVAL 364 DAY ELSE INTERVAL 1 YEAR END"""
