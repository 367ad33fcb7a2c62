"""Incremental upkeep: late rows, replays and restarts converge to the batch result."""

import datetime as dt

import pytest
from rows import EDGE_BILLS, EDGE_CALLS, bills, calls
from tabletally.plans import reports
from tabletally.session import new_table_dir
from tabletally.sinks.tables import read_by_day
from tabletally.sources.tables import load_feedback, load_transactions
from tabletally.streaming import incremental as inc


def stored(spark, path):
    return {r["day"]: r for r in read_by_day(spark, path, list(reports.SALES_REPORT_COLUMNS)).collect()}


def test_late_bills_move_returning_counts(spark):
    bills_path, index_path, report_path = (new_table_dir(spark, n) for n in ("b", "i", "r"))
    late_first = bills(spark, EDGE_BILLS[3:])
    early = bills(spark, EDGE_BILLS[:3])
    inc.refresh_sales_batch(late_first, bills_path, index_path, report_path)
    day2 = stored(spark, report_path)[dt.date(2026, 1, 2)]
    assert (day2["returning_orders"], day2["revenue_pct"]) == (0, 0.0)
    inc.refresh_sales_batch(early, bills_path, index_path, report_path)
    inc.refresh_sales_batch(early, bills_path, index_path, report_path)  # a replayed batch
    day2 = stored(spark, report_path)[dt.date(2026, 1, 2)]
    assert (day2["returning_orders"], day2["revenue_pct"]) == (2, 50.0)
    batch = {r["day"]: r for r in reports.sales_report(load_transactions(bills(spark, EDGE_BILLS))).collect()}
    assert stored(spark, report_path) == batch


def test_late_calls_change_only_their_day(spark):
    calls_path, report_path = new_table_dir(spark, "c"), new_table_dir(spark, "e")
    touched = inc.refresh_experience_batch(calls(spark, EDGE_CALLS[5:]), calls_path, report_path)
    assert touched == [dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 4)]
    touched = inc.refresh_experience_batch(calls(spark, EDGE_CALLS[:5]), calls_path, report_path)
    assert touched == [dt.date(2026, 1, 1)]
    cols = list(reports.EXPERIENCE_COLUMNS) + ["top_liked", "top_disliked"]
    got = {r["day"]: r for r in read_by_day(spark, report_path, cols).collect()}
    want = {r["day"]: r for r in reports.experience_report(load_feedback(calls(spark, EDGE_CALLS))).collect()}
    assert got == want


def test_merge_is_idempotent(spark):
    path = new_table_dir(spark, "m")
    inc.merge_bills_batch(bills(spark, EDGE_BILLS), path)
    inc.merge_bills_batch(bills(spark, EDGE_BILLS[2:5]), path)
    rows = spark.read.parquet(path)
    assert rows.count() == len(EDGE_BILLS)
    assert rows.select("row_id").distinct().count() == len(EDGE_BILLS)


@pytest.mark.parametrize("stop_after", ["upsert_partitions", "_write_partitions", "_append_index"])
def test_replay_after_a_stop_gives_the_batch_result(spark, monkeypatch, stop_after):
    # Customer 9000000001 is made up: first seen on the 8th, then with a late bill of the 2nd.
    def row(i, day):
        return i, f"2026-01-{day:02} 12:00:00", "9000000001", 100, "Naan, Dal"

    paths = [new_table_dir(spark, n) for n in ("b", "i", "r")]
    inc.refresh_sales_batch(bills(spark, [row(1, 8), row(2, 9)]), *paths)
    late, write = bills(spark, [row(3, 2)]), getattr(inc, stop_after)

    def write_and_stop(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(inc, stop_after, write_and_stop)
        inc.refresh_sales_batch(late, *paths)
    inc.refresh_sales_batch(late, *paths)
    whole = load_transactions(bills(spark, [row(1, 8), row(2, 9), row(3, 2)]))
    assert stored(spark, paths[2]) == {r["day"]: r for r in reports.sales_report(whole).collect()}
