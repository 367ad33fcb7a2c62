"""Physical plans: no Python outside the spreadsheet decoder, pruned scans, one pass per report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import bills
from tabletally.operators import baskets, days, sales
from tabletally.plans import jobs, reports
from tabletally.sources.tables import load_transactions, read_bills, read_feedback

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_kpis", "sales_report_by_outlet", "item_ranks", "top_pairs", "category_volume", "day_health",
     "dish_feedback_vs_sales", "trend_labels", "sales_list_text", "feedback_list_text", "approx_top_items",
     "hourly_sales", "complaint_bills"],
)
def test_reports_run_without_python(spark, sf0001, name):
    plan = plan_of(getattr(jobs, f"run_{name}")(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_headline_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(sales.daily_kpis(read_bills(spark, sf0001)))
    assert plan.count("FileScan") == 1
    assert "dishes_ordered" not in plan and "arrived_at" not in plan


def test_composite_reports_scan_each_table_once_per_part(spark, sf0001):
    tx, fb = read_bills(spark, sf0001), read_feedback(spark, sf0001)
    assert plan_of(reports.sales_report(tx)).count("FileScan") == 2
    assert plan_of(reports.experience_report(fb)).count("FileScan") == 2
    assert plan_of(reports.day_health(tx, fb)).count("FileScan") == 2


def test_day_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(days.on_day(read_bills(spark, sf0001), dt.date(2026, 1, 5)))
    scan_filters = plan.split("DataFilters: [")[1].split("]")[0]
    assert "bill_ts" in scan_filters and "2026-01-06" in scan_filters


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from tabletally.sources.tables import load_transactions, read_table

    raw = read_table(spark, sf0001, "bills")
    a = reports.sales_report(load_transactions(raw))
    b = reports.sales_report(load_transactions(raw.repartition(13)))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_categories_are_added_up_from_counted_dishes(spark, monkeypatch):
    asked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(item):
        asked.add(1)
        return "Drinks" if item == "tea" else "Food"

    monkeypatch.setattr(baskets, "categorize", lambda item, rules, default: noted(item))
    rows = [(i, "2026-01-01 10:00:00", "1", 1, "dal,tea,tea") for i in range(40)]
    (day,) = baskets.basket_summary(load_transactions(bills(spark, rows))).collect()
    assert [tuple(c) for c in day["categories"]] == [(1, "Drinks", 80), (2, "Food", 40)]
    assert asked.value < 10
