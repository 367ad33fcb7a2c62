"""Stored report tables: partition replacement, tombstones and resumable backfills."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import EDGE_BILLS, bills
from tabletally.operators import sales
from tabletally.session import new_table_dir
from tabletally.sinks import reports as sinks
from tabletally.sinks.tables import read_by_day, write_by_day
from tabletally.sources.tables import load_transactions

COLUMNS = None


def files_of(path):
    out = {}
    for folder, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(folder, n)
                out[full] = os.path.getmtime(full)
    return out


def test_rerun_replaces_only_chosen_days(spark):
    tx = load_transactions(bills(spark, EDGE_BILLS))
    path = new_table_dir(spark, "test_reports")
    report = sales.daily_kpis(tx)
    sinks.write_daily_reports(report, path)
    before = files_of(path)
    untouched = {f: t for f, t in before.items() if "day=2026-01-05" not in f and "day=2026-01-04" not in f}

    changed = load_transactions(bills(spark, [b for b in EDGE_BILLS if b[0] != 6] + [
        (9, "2026-01-05 11:00:00", "333", 40, "Coke")]))
    chosen = spark.createDataFrame([(dt.date(2026, 1, 4),), (dt.date(2026, 1, 5),)], "day date")
    sinks.write_daily_reports(sales.daily_kpis(changed), path, chosen)

    after = files_of(path)
    assert {f: after.get(f) for f in untouched} == untouched
    stored = {r["day"]: r for r in sinks.read_daily_reports(spark, path, report.columns).collect()}
    assert dt.date(2026, 1, 4) not in stored
    assert stored[dt.date(2026, 1, 5)]["orders"] == 2
    assert stored[dt.date(2026, 1, 1)]["orders"] == 3


def test_backfill_resumes_and_leaves_other_days(spark):
    tx = load_transactions(bills(spark, EDGE_BILLS))
    path = new_table_dir(spark, "test_backfill")
    sinks.write_daily_reports(sales.daily_kpis(tx).withColumn("orders", F.lit(-1).cast("bigint")), path)

    def compute():
        return sales.daily_kpis(tx)

    first = sinks.backfill_daily_reports(spark, compute, path, dt.date(2026, 1, 2), dt.date(2026, 1, 5), chunk_days=2)
    assert {r["day"]: r["orders"] for r in first.collect()} == {
        dt.date(2026, 1, 2): 1, dt.date(2026, 1, 4): 1, dt.date(2026, 1, 5): 1}
    stored = {r["day"]: r["orders"] for r in sinks.read_daily_reports(spark, path, ["day", "orders"]).collect()}
    assert stored[dt.date(2026, 1, 1)] == -1


def test_backfill_resumes_with_other_chunks_and_rebuilds_changed_history(spark, monkeypatch):
    tx = load_transactions(bills(spark, EDGE_BILLS))
    path = new_table_dir(spark, "test_backfill_again")
    span = dt.date(2026, 1, 1), dt.date(2026, 1, 5)

    def changed(orders):
        return lambda: sales.daily_kpis(tx).withColumn("orders", F.lit(orders).cast("bigint"))

    def stored():
        return {r["day"].day: r["orders"] for r in sinks.read_daily_reports(spark, path, ["day", "orders"]).collect()}

    write, written = sinks.write_daily_reports, []

    def write_once(*args):
        if written:
            raise RuntimeError("stopped")
        written.append(1)
        return write(*args)

    monkeypatch.setattr(sinks, "write_daily_reports", write_once)
    with pytest.raises(RuntimeError):
        sinks.backfill_daily_reports(spark, changed(1), path, *span, chunk_days=1)
    monkeypatch.setattr(sinks, "write_daily_reports", write)
    sinks.backfill_daily_reports(spark, changed(2), path, *span, chunk_days=31)
    assert stored() == {1: 1, 2: 2, 4: 2, 5: 2}
    sinks.backfill_daily_reports(spark, changed(3), path, *span, chunk_days=2)
    assert stored() == {1: 3, 2: 3, 4: 3, 5: 3}


def test_table_without_rows_reads_as_empty(spark):
    nothing = spark.createDataFrame([], "day date, orders bigint")
    path = new_table_dir(spark, "test_empty")
    write_by_day(nothing, path)
    assert read_by_day(spark, path, ["day", "orders"], schema=nothing.schema).collect() == []
