"""The one-day dashboard, exports that fail to load, and re-exports (all rows made up for the tests)."""

import datetime as dt

import pytest
from tabletally.session import new_table_dir
from tabletally.sinks.tables import read_by_day
from tabletally.sources.workbooks import decode_transactions_once
from tabletally.streaming import incremental as inc
from test_workbooks import TX_HEAD, files
from xlsx_builder import build


def export(*rows):
    return build({"Daily Transactions": [TX_HEAD, *rows]})


@pytest.mark.parametrize("stop_after", [None, "_write_partitions", "_append_new"])
def test_reexports_survive_damage_and_replay(spark, monkeypatch, stop_after):
    paths = [new_table_dir(spark, n) for n in ("rows", "files", "quarantine")]
    tea, dal = ["2026-01-03 09:00:00", "7", 1, "Tea"], ["2026-01-04 09:00:00", "7", 1, "Dal"]

    def batch(*contents):
        table = files(spark, contents)
        return table.selectExpr("file_id", "concat('exports/', file_id % 10) path", "outlet_id", "exported_at", "content")

    def stored():
        return sorted((r["file_id"], r["items"]) for r in read_by_day(spark, paths[0], ["file_id", "items"]).collect())

    inc.reconcile_reexports(batch((1, export(tea, dal)), (2, export(dal))), *paths)
    assert stored() == [(1, "Dal"), (1, "Tea"), (2, "Dal")]
    again = batch((11, export(tea)), (12, b"cut off"))
    if stop_after:
        write = getattr(inc, stop_after)

        def write_and_stop(*args):
            write(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(inc, stop_after, write_and_stop)
            inc.reconcile_reexports(again, *paths)
    inc.reconcile_reexports(again, *paths)
    assert stored() == [(2, "Dal"), (11, "Tea")]
    assert [r["file_id"] for r in spark.read.parquet(paths[2]).collect()] == [12]
