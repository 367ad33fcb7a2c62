"""Stored daily report tables: replace chosen days, and chunked, resumable backfills.

A report table is Parquet partitioned by ``day`` (see
:mod:`tabletally.sinks.tables`).  Rewriting a set of days recomputes the
report over *all* bills — a day's returning customers and its previous-day
comparison depend on history — and writes only the partitions of the chosen
days.  A chosen day that no longer has bills gets a tombstone, so readers see
it disappear while no file outside the job's own output is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletally.sinks.tables import TOMBSTONE, read_by_day, with_tombstones, write_by_day

PROGRESS_DIR = "_backfill_progress"
# A row without days closes its run.
PROGRESS_SCHEMA = "span string, run string, first date, last date"


def write_daily_reports(report: DataFrame, path: str, days: DataFrame | None = None, fmt: str = "parquet") -> None:
    """Store ``report`` (one row per day) at ``path``.

    With ``days`` (a DataFrame with a ``day`` column) only those days'
    partitions are replaced; days of ``days`` without a report row are
    tombstoned.  Without ``days`` every day of ``report`` is written.  Every
    stored row carries the tombstone flag, so all files share one schema.
    The chosen rows, one per day, are checkpointed first, so the report is
    computed once.
    """
    if days is None:
        write_by_day(report.withColumn(TOMBSTONE, F.lit(False)), path, fmt)
        return
    chosen = days.select("day").where(F.col("day").isNotNull()).distinct().checkpoint(eager=True)
    rows = report.join(chosen, "day", "left_semi").checkpoint(eager=True)
    write_by_day(with_tombstones(rows, chosen), path, fmt)


def changed_days(report: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """``(day)``: every day whose stored row differs from ``report``, is missing, or has no report row any more."""
    stored = read_daily_reports(report.sparkSession, path, report.columns, fmt)
    new = report.select(F.struct(*report.columns).alias("new"))
    old = stored.select(F.struct(*report.columns).alias("old"))
    pairs = new.join(old, F.col("new.day") == F.col("old.day"), "full")
    return pairs.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.coalesce("new.day", "old.day").alias("day"))


def restate_daily_reports(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Bring the table at ``path`` up to ``report``, rewriting only the days that changed.

    Bills that arrive late change their own day, the comparison on the next day and the
    returning customers of any later day; comparing rows finds them all.
    """
    report = report.checkpoint(eager=True)
    write_daily_reports(report, path, changed_days(report, path, fmt), fmt)


def read_daily_reports(spark: SparkSession, path: str, columns, fmt: str = "parquet") -> DataFrame:
    """The live rows of a stored report table, tombstones dropped."""
    return read_by_day(spark, path, columns, fmt)


def day_span(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """A DataFrame of every calendar day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def _open_run(spark: SparkSession, progress_path: str, span: str) -> tuple[str, list[tuple[dt.date, dt.date]]]:
    """The unfinished backfill of a span with the day ranges it has written, or a new one."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).where(F.col("span") == span).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    closed = {r.run for r in rows if r.first is None}
    unfinished = [r for r in rows if r.run not in closed]
    run = unfinished[0].run if unfinished else uuid.uuid4().hex
    return run, [(r.first, r.last) for r in unfinished if r.run == run]


def backfill_daily_reports(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    path: str,
    from_day: dt.date,
    to_day: dt.date,
    chunk_days: int = 31,
) -> DataFrame:
    """Rebuild the stored report for ``from_day..to_day`` in committed chunks of days.

    ``compute`` returns the report over all bills.  It is computed once and
    checkpointed to the shared folder (so a chunk never recomputes history);
    then each chunk of days is written and recorded, with both its ends, in a
    progress table next to the report (``_backfill_progress``, ignored by
    readers).  When every day is in, the run is closed.  A call after an
    interrupted run of the same span writes only the days still missing, with
    any chunk size; a call after a closed run rebuilds the whole span, so it
    picks up changed history.  Days outside the span are never written.
    Returns the stored rows of the span.
    """
    if chunk_days < 1:
        raise ValueError("chunk_days must be at least 1")
    progress_path = f"{path}/{PROGRESS_DIR}"
    span = f"{from_day.isoformat()}..{to_day.isoformat()}"
    run, done = _open_run(spark, progress_path, span)

    def record(first: dt.date | None, last: dt.date | None) -> None:
        row = spark.createDataFrame([(span, run, first, last)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(progress_path)

    all_days = [from_day + dt.timedelta(days=n) for n in range((to_day - from_day).days + 1)]
    pending = [d for d in all_days if not any(first <= d <= last for first, last in done)]
    report = compute().where(F.col("day").between(F.lit(from_day), F.lit(to_day))).checkpoint(eager=True)
    while pending:
        start = end = pending.pop(0)
        while pending and pending[0] == end + dt.timedelta(days=1) and (end - start).days + 1 < chunk_days:
            end = pending.pop(0)
        write_daily_reports(report.where(F.col("day").between(F.lit(start), F.lit(end))), path, day_span(spark, start, end))
        record(start, end)
    record(None, None)
    return read_daily_reports(spark, path, report.columns).where(F.col("day").between(F.lit(from_day), F.lit(to_day)))
