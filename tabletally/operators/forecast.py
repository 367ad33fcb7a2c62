"""How many units of each dish an outlet will sell on each day of the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.operators import baskets, days, sales
from tabletally.operators.baskets import TOKENS_CTE

WEEKS = 12


def dish_demand_forecast(tx: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """``(outlet_id, item, day, units, forecast)`` for the last week with bills and the week after it.

    Sales follow the weekday, so a day's forecast is the mean of the same weekday in
    the ``weeks`` weeks before it; the latest week weighs ``weeks`` times the earliest.
    Days on which the whole chain sold nothing do not count, nor do those before the
    dish's first sale at the outlet.  Where none is left, a seventh of the last known
    week's units is expected.  Forecasts of the last week know only earlier weeks, so
    they can be held against the units sold.

    Rows are dishes sold at the outlet at least a week before the last bill.  A dish
    keeps one entry per day of the weeks looked at, so no group grows with the bills.
    """
    last = days.last_bill_day(tx)
    units = baskets.explode_items(sales.dated(tx), by=["outlet_id"])
    counts = units.groupBy("outlet_id", "item", "day").agg(F.count(F.lit(1)).alias("units"))
    recent = F.when(F.col("day") > F.date_sub(last, 7 * (weeks + 1)), F.struct("day", "units"))
    dishes = counts.groupBy("outlet_id", "item").agg(
        F.min("day").alias("first_day"), F.map_from_entries(F.collect_list(recent)).alias("sold")
    )
    open_days = days.sales_days(tx).agg(F.collect_set("day")).scalar()
    week = F.explode(F.sequence(F.date_sub(last, 6), F.date_add(last, 7)))
    rows = dishes.where(F.col("first_day") <= F.date_sub(last, 7)).select("*", open_days.alias("open_days"), week.alias("day"))

    def sold(day):
        return F.coalesce(F.try_element_at("sold", day), F.lit(0))

    total, weight = F.lit(0), F.lit(0)
    for ago in range(1, weeks + 1):
        before = F.date_sub("day", 7 * ago)
        counts_in = (before >= F.col("first_day")) & F.array_contains("open_days", before)
        total += F.when(counts_in, sold(before) * (weeks + 1 - ago)).otherwise(0)
        weight += F.when(counts_in, weeks + 1 - ago).otherwise(0)
    known_until = F.when(F.col("day") <= last, F.date_sub(last, 7)).otherwise(last)
    last_week = sum((sold(F.date_sub(known_until, n)) for n in range(7)), F.lit(0))
    return rows.select(
        "outlet_id",
        "item",
        "day",
        F.when(F.col("day") <= last, sold(F.col("day"))).alias("units"),
        F.when(weight > 0, total / weight).otherwise(last_week / 7).alias("forecast"),
    )


# Reference SQL (DuckDB) over the raw ``bills`` view, for the tests.
DISH_DEMAND_FORECAST_SQL = f"""{TOKENS_CTE},
l AS (SELECT MAX(day) AS l FROM db),
u AS (SELECT db.outlet_id, db.day, tok.item, COUNT(*) AS units FROM tok JOIN db ON db.row_id = tok.row_id GROUP BY ALL),
s AS (SELECT outlet_id, item, MIN(day) AS f FROM u GROUP BY ALL HAVING MIN(day) <= (SELECT l - 7 FROM l)),
g AS (SELECT s.*, l.l, CAST(t AS DATE) AS day
      FROM s, l, (SELECT unnest(generate_series(l - 6, l + 7, INTERVAL 1 DAY)) AS t FROM l)),
w AS (SELECT g.outlet_id, g.item, g.day, SUM((13 - k) * COALESCE(u.units, 0)) / SUM(13 - k) AS mean
      FROM g, generate_series(1, 12) AS a(k)
      LEFT JOIN u ON u.outlet_id IS NOT DISTINCT FROM g.outlet_id AND u.item = g.item AND u.day = g.day - CAST(7 * k AS INTEGER)
      WHERE g.day - CAST(7 * k AS INTEGER) >= g.f AND g.day - CAST(7 * k AS INTEGER) IN (SELECT day FROM db) GROUP BY ALL),
n AS (SELECT g.outlet_id, g.item, g.day, SUM(u.units) / 7 AS mean
      FROM g JOIN u ON u.outlet_id IS NOT DISTINCT FROM g.outlet_id AND u.item = g.item
       AND u.day BETWEEN CASE WHEN g.day <= g.l THEN g.l - 13 ELSE g.l - 6 END AND CASE WHEN g.day <= g.l THEN g.l - 7 ELSE g.l END
      GROUP BY ALL)
SELECT g.outlet_id, g.item, g.day, CASE WHEN g.day <= g.l THEN CAST(COALESCE(u.units, 0) AS BIGINT) END AS units,
       CAST(COALESCE(w.mean, n.mean, 0) AS DOUBLE) AS forecast
FROM g
LEFT JOIN u ON u.outlet_id IS NOT DISTINCT FROM g.outlet_id AND u.item = g.item AND u.day = g.day
LEFT JOIN w ON w.outlet_id IS NOT DISTINCT FROM g.outlet_id AND w.item = g.item AND w.day = g.day
LEFT JOIN n ON n.outlet_id IS NOT DISTINCT FROM g.outlet_id AND n.item = g.item AND n.day = g.day"""
