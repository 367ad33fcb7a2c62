"""Stored tables that stay small and right, heavy customers and forecasts (all rows made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import EDGE_BILLS, bills
from tabletally.operators import customers, forecast, restatements
from tabletally.plans import reports
from tabletally.session import new_table_dir
from tabletally.sinks import appended
from tabletally.sinks import reports as sinks
from tabletally.sources.tables import load_transactions
from tabletally.streaming import incremental as inc


def index_rows(spark, *pairs):
    rows = spark.createDataFrame([(c, dt.date(2026, 1, d)) for c, d in pairs], "customer string, first_day date")
    return rows.withColumn("bucket", inc.customer_bucket())


def count_files(path):
    return sum(n.endswith(".parquet") for _, _, names in os.walk(path.removeprefix("file:")) for n in names)


def test_index_files_stay_bounded_over_many_batches(spark):
    path = new_table_dir(spark, "index")
    assert inc.customer_index(spark, path) is None and not inc.compact_index(spark, path)
    counts = []
    for day in range(12, 0, -1):
        appended.append_rows(index_rows(spark, ("a", day), (None, day + 1), (f"c{day}", 3)), path, "bucket")
        inc.compact_index(spark, path, max_new_files=8)
        counts.append(count_files(path))
    assert max(counts) < 60 and counts[-1] < 45
    found = {r.customer: r.first_day.day for r in inc.customer_index(spark, path).collect()}
    assert found == {"a": 1, None: 2} | {f"c{day}": 3 for day in range(1, 13)}


def test_stop_during_compaction_loses_nothing(spark, monkeypatch):
    path = new_table_dir(spark, "index_stopped")
    appended.append_rows(index_rows(spark, ("a", 5), ("b", 6)), path, "bucket")
    create = type(spark).createDataFrame

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    # The merged rows are written, but the new generation is not yet published.
    monkeypatch.setattr(type(spark), "createDataFrame", stopped)
    with pytest.raises(RuntimeError):
        inc.compact_index(spark, path, max_new_files=0)
    monkeypatch.setattr(type(spark), "createDataFrame", create)
    appended.append_rows(index_rows(spark, ("a", 2)), path, "bucket")
    for _ in range(3):
        assert {r.customer: r.first_day.day for r in inc.customer_index(spark, path).collect()} == {"a": 2, "b": 6}
        inc.compact_index(spark, path, max_new_files=-1)


def test_restating_rewrites_changed_days_only(spark):
    path = new_table_dir(spark, "restated")
    sinks.write_daily_reports(reports.sales_report(load_transactions(bills(spark, EDGE_BILLS))), path)
    # The only bill of January 4th goes; January 5th then follows a day without sales.
    report = reports.sales_report(load_transactions(bills(spark, [b for b in EDGE_BILLS if b[0] != 6])))
    assert {r.day.day for r in sinks.changed_days(report, path).collect()} == {4, 5}
    sinks.restate_daily_reports(report, path)
    stored = sinks.read_daily_reports(spark, path, report.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect()))
    assert sinks.changed_days(report, path).count() == 0


def test_bills_of_a_busy_customer_are_spread(spark):
    rows = [(i, f"2026-01-{1 + i % 9:02d} 10:00:00", "999" if i % 2 else f"{i % 700}", 1, "Tea") for i in range(4000)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        back = customers.returning_bills(load_transactions(bills(spark, rows)))
        tasks = back.where("customer = '999'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(t["count"] for t in tasks) < 900
        first = {}
        for _, day, phone, *_ in rows:
            first[phone] = min(day[:10], first.get(phone, "9"))
        want = {(i, first[phone]) for i, day, phone, *_ in rows if day[:10] > first[phone]}
        assert {(r.row_id, str(r.first_day)) for r in back.collect()} == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_forecast_repeats_a_steady_week(spark):
    start, rows = dt.date(2026, 1, 1), []
    for n in range(40):
        day = start + dt.timedelta(days=n)
        dishes = ", ".join(["Tea"] * (1 + n % 7) + ["Dal"] * (n % 7 == 2) + ["Pie"] * (n == 31))
        if n != 20:  # closed that day
            rows.append((n, f"{day} 10:00:00", "1", 5, dishes))
    found = forecast.dish_demand_forecast(load_transactions(bills(spark, rows + rows[:5]))).collect()
    assert len(found) == 3 * 14
    for r in found:
        n = (r.day - start).days
        sold = {"Tea": 1 + n % 7, "Dal": int(n % 7 == 2), "Pie": 0}[r.item]
        assert r.units == (sold if n < 40 else None)
        if r.item != "Pie":
            assert r.forecast == sold
        else:  # first sold on day 31, a week and a day before the last bill
            assert 0 <= r.forecast <= 1
    assert forecast.dish_demand_forecast(load_transactions(bills(spark, []))).collect() == []


def test_reports_know_only_what_had_arrived(spark):
    raw = [  # row, time, phone, value, arrival
        (1, "2026-01-01 10:00:00", "a", 10, "2026-01-04 00:00:00"),
        (2, "2026-01-02 10:00:00", "a", 20, "2026-01-03 23:59:59"),
        (3, "2026-01-03 10:00:00", "a", 30, "2026-01-03 11:00:00"),
        (4, "2026-01-03 10:00:00", None, 5, "2026-01-05 00:00:00"),
        (5, "2026-01-06 10:00:00", None, 7, "2026-01-06 11:00:00"),
    ]
    tx = load_transactions(bills(spark, [(*r[:4], "Tea") for r in raw])).drop("arrived_at")
    arrivals = spark.createDataFrame([(r[0], r[4]) for r in raw], "row_id long, t string")
    tx = tx.join(arrivals, "row_id").withColumn("arrived_at", F.col("t").cast("timestamp_ntz"))
    columns = ["reported_revenue", "revenue", "reported_returning_orders", "returning_orders", "late_bills"]
    found = {r.day.day: tuple(int(r[c]) for c in columns) for r in restatements.report_restatements(tx).collect()}
    assert found == {1: (0, 10, 0, 0, 1), 2: (20, 20, 0, 1, 0), 3: (30, 35, 1, 1, 1), 6: (7, 7, 1, 1, 0)}
