"""Period report: customers are counted without listing them for every period and area."""

import re

from rows import EDGE_BILLS, bills
from tabletally.operators.periods import period_report
from tabletally.sources.tables import load_transactions


def test_periods_and_areas_are_spread_from_daily_rows(spark):
    outlets = spark.createDataFrame([(1, "Pune")], "outlet_id long, city string")
    report = period_report(load_transactions(bills(spark, EDGE_BILLS)), outlets)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    keys = re.search(r"Aggregate \[(.*?)\]", plan[plan.index("Generate"):]).group(1)
    assert "day#" in keys and "customer#" not in keys


def test_customers_count_once_in_every_period_and_area(spark):
    # Made-up guest 5000000001 visits both outlets on one day, and the first again in the next month and year.
    days = [(1, "2025-12-30"), (2, "2025-12-30"), (3, "2025-12-31"), (4, "2026-01-01")]
    rows = bills(spark, [(i, f"{day} 10:00:00", "5000000001", 10, "Dal") for i, day in days])
    rows = rows.withColumn("outlet_id", rows.row_id % 2 + 1)
    outlets = spark.createDataFrame([(1, "Pune"), (2, "Pune")], "outlet_id long, city string")
    found = period_report(load_transactions(rows), outlets).collect()
    assert {r["customers"] for r in found} == {1}
    new = sorted((r["period"], str(r["start"]), r["level"], r["outlet_id"] or 0, r["new_customers"]) for r in found)
    assert [r for r in new if r[2] != "outlet"] == [
        ("month", "2025-12-01", "chain", 0, 1), ("month", "2025-12-01", "city", 0, 1),
        ("month", "2026-01-01", "chain", 0, 0), ("month", "2026-01-01", "city", 0, 0),
        ("week", "2025-12-29", "chain", 0, 1), ("week", "2025-12-29", "city", 0, 1),
        ("year", "2025-01-01", "chain", 0, 1), ("year", "2025-01-01", "city", 0, 1),
        ("year", "2026-01-01", "chain", 0, 0), ("year", "2026-01-01", "city", 0, 0),
    ]
