"""Incremental upkeep of the typed tables and stored reports as rows stream in.

Every job is a Structured Streaming query with ``foreachBatch``: Spark keeps
the source offsets in the query's checkpoint, so a restart resumes after the
last committed micro-batch, and a batch that is run again after a failure
finds its work already done, because every write is an upsert by key.

Nothing is dropped for lateness — there is no watermark: a late bill is
merged into its own day's partition and every day whose report it changes is
recomputed.  Tables are partitioned by ``day``; a batch rewrites only the
partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabletally.operators import feedback as fb_ops
from tabletally.operators import sales
from tabletally.plans import reports
from tabletally.sinks.appended import append_rows, compact, read_appended
from tabletally.sinks.tables import TOMBSTONE, read_if_exists, with_tombstones
from tabletally.sources import workbooks
from tabletally.sources.tables import load_feedback, load_transactions

INDEX_BUCKETS = 64
# Files that batches may append to the customer index before it is compacted.
INDEX_FILES = 32 * INDEX_BUCKETS


def _partition_filter(column: str, values: Sequence) -> F.Column:
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def _write_partitions(df: DataFrame, path: str, partition: str, cluster: Sequence[str]) -> None:
    (
        df.repartitionByRange(partition, *cluster)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def upsert_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    partition: str = "day",
    order: Sequence[F.Column] = (),
) -> list:
    """Merge ``rows`` into the table at ``path`` by ``key``; returns the partition values touched.

    Only the partitions that ``rows`` fall in are read, merged and rewritten
    (dynamic partition overwrite).  For a key present in both, the incoming
    row wins, then ``order`` decides among incoming duplicates.  The merged
    partitions are checkpointed to the shared folder before the write, so the
    write never reads the files it replaces.
    """
    touched = [r[0] for r in rows.select(partition).distinct().collect()]
    if not touched:
        return touched
    incoming = rows.withColumn("__incoming", F.lit(1))
    existing = read_if_exists(spark, path)
    if existing is not None:
        old = existing.where(_partition_filter(partition, touched)).select(*rows.columns)
        incoming = incoming.unionByName(old.withColumn("__incoming", F.lit(0)))
    w = Window.partitionBy(*key).orderBy(F.desc("__incoming"), *order)
    merged = (
        incoming.withColumn("__n", F.row_number().over(w))
        .where(F.col("__n") == 1)
        .drop("__n", "__incoming")
        .checkpoint(eager=True)
    )
    _write_partitions(merged, path, partition, key)
    return touched


def _append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet."""
    known = read_if_exists(rows.sparkSession, path)
    if known is not None:
        rows = rows.join(known.select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 minutes"}))
    return writer.start()


# Typed tables ---------------------------------------------------------------


def merge_bills_batch(batch: DataFrame, bills_path: str) -> list:
    """Type a batch of raw bills and upsert it into the typed bills table by ``row_id``."""
    typed = load_transactions(batch)
    return upsert_partitions(batch.sparkSession, typed, bills_path, ["row_id"], order=[F.desc("arrived_at")])


def merge_feedback_batch(batch: DataFrame, feedback_path: str) -> list:
    """Type a batch of raw survey calls and upsert it into the typed feedback table by ``row_id``."""
    typed = load_feedback(batch)
    return upsert_partitions(batch.sparkSession, typed, feedback_path, ["row_id"], order=[F.desc("arrived_at")])


def merge_new_bills(raw_stream: DataFrame, bills_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the typed bills table current from a stream of raw bills."""
    return _start(raw_stream.writeStream.foreachBatch(lambda df, _: merge_bills_batch(df, bills_path)), checkpoint, trigger)


def merge_new_feedback(
    raw_stream: DataFrame, feedback_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the typed feedback table current from a stream of raw survey calls."""
    return _start(
        raw_stream.writeStream.foreachBatch(lambda df, _: merge_feedback_batch(df, feedback_path)), checkpoint, trigger
    )


# Sales report -----------------------------------------------------------------


def customer_bucket(c: F.Column | str = "customer") -> F.Column:
    """Index partition of a customer key (null keys have their own bucket)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(col), F.lit(INDEX_BUCKETS)))


def customer_index(spark: SparkSession, index_path: str, customers: DataFrame | None = None) -> DataFrame | None:
    """``(customer, first_day)``: the current first day of every indexed customer key.

    The index is append-only (see :func:`_index_changes`), so the
    current value is the minimum over a customer's rows; with ``customers``
    only those keys are looked up (null-safe).
    """
    index = read_appended(spark, index_path)
    if index is None:
        return None
    if customers is not None:
        wanted = customers.select(F.col("customer").alias("__c"), customer_bucket().alias("__b")).distinct()
        index = index.join(
            wanted, (index["bucket"] == wanted["__b"]) & index["customer"].eqNullSafe(wanted["__c"]), "left_semi"
        )
    return index.groupBy("customer").agg(F.min("first_day").alias("first_day"))


def _index_changes(spark: SparkSession, typed: DataFrame, index_path: str) -> DataFrame:
    """What a batch adds to the customer first-day index: customer, first_day, bucket, old_first_day.

    ``old_first_day`` is set where a first day moves earlier; that day must be
    recomputed.  Nothing is written here: the rows are appended once the reports
    that depend on them are stored, so a replay after a crash finds the same changes.

    The index is append-only and partitioned by a hash bucket of the key: a
    batch appends one row for each customer that is new or bought earlier than
    its indexed first day.  :func:`compact_index` merges the small files now and then.
    """
    firsts = sales.dated(typed).groupBy("customer").agg(F.min("day").alias("first_day"))
    firsts = firsts.withColumn("bucket", customer_bucket()).checkpoint(eager=True)
    known = customer_index(spark, index_path, firsts)
    if known is None:
        return firsts.withColumn("old_first_day", F.lit(None).cast("date"))
    prev = known.select(F.col("customer").alias("__c"), F.col("first_day").alias("old_first_day"))
    cmp = firsts.join(prev, firsts["customer"].eqNullSafe(prev["__c"]), "left")
    earlier = cmp.where(F.col("old_first_day").isNull() | (F.col("first_day") < F.col("old_first_day")))
    return earlier.select("customer", "first_day", "bucket", "old_first_day").checkpoint(eager=True)


def _append_index(changes: DataFrame, index_path: str) -> None:
    """Append the new first days of a batch to the customer index."""
    append_rows(changes.select("customer", "first_day", "bucket"), index_path, "bucket")


def compact_index(spark: SparkSession, index_path: str, max_new_files: int = INDEX_FILES) -> bool:
    """Merge the customer index to one row per customer once many files were appended; tells whether it did.

    The stream that writes the index runs this after each batch; a stop in between
    leaves the index as it was.
    """

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer", "bucket").agg(F.min("first_day").alias("first_day"))

    return compact(spark, index_path, "bucket", merge, max_new_files)


def refresh_sales_batch(batch: DataFrame, bills_path: str, index_path: str, report_path: str) -> list:
    """Merge a batch of raw bills and recompute every stored report day it affects.

    A bill on day ``d`` changes day ``d``, the comparison columns of ``d + 1``,
    and — when it is its customer's new first day — the returning count of the
    customer's former first day.  Those days are recomputed from the typed
    table (days and the days before them only, by partition pruning) with the
    customer index as history, and their partitions are replaced.  Returns the
    recomputed days.
    """
    spark = batch.sparkSession
    typed = load_transactions(batch).checkpoint(eager=True)
    changes = _index_changes(spark, typed, index_path)
    upsert_partitions(spark, typed, bills_path, ["row_id"], order=[F.desc("arrived_at")])
    batch_days = sales.dated(typed).select("day").distinct()
    affected_df = (
        batch_days.unionByName(batch_days.select(F.date_add("day", 1).alias("day")))
        .unionByName(changes.where("old_first_day is not null").select(F.col("old_first_day").alias("day")))
        .distinct()
    )
    affected = sorted(r["day"] for r in affected_df.collect())
    if not affected:
        return affected
    window = sorted(set(affected) | {d.fromordinal(d.toordinal() - 1) for d in affected})
    bills = spark.read.parquet(bills_path).where(F.col("day").isin(window))
    history = changes.select("customer", "first_day")
    known = customer_index(spark, index_path, sales.dated(bills).select("customer"))
    if known is not None:
        history = history.unionByName(known).groupBy("customer").agg(F.min("first_day").alias("first_day"))
    report = reports.sales_report(bills, history=history).where(F.col("day").isin(affected)).checkpoint(eager=True)
    days = spark.createDataFrame([(d,) for d in affected], "day date")
    _write_partitions(with_tombstones(report, days), report_path, "day", [])
    _append_index(changes, index_path)
    compact_index(spark, index_path)
    return affected


def stream_sales_reports(
    raw_stream: DataFrame,
    bills_path: str,
    index_path: str,
    report_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the stored daily sales report equal to the batch report as bills stream in."""
    fn: Callable = lambda df, _: refresh_sales_batch(df, bills_path, index_path, report_path)
    return _start(raw_stream.writeStream.foreachBatch(fn), checkpoint, trigger)


def refresh_daily_reports(
    raw_stream: DataFrame,
    kind: str,
    tables: dict[str, str],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a stored daily report current from a stream of raw rows.

    ``kind`` is ``"sales"`` (tables ``bills``, ``index`` and ``report``) or
    ``"experience"`` (tables ``calls`` and ``report``).  ``trigger`` defaults
    to every ten minutes; ``{"availableNow": True}`` processes what has
    arrived and stops.
    """
    if kind == "sales":
        return stream_sales_reports(raw_stream, tables["bills"], tables["index"], tables["report"], checkpoint, trigger)
    if kind == "experience":
        return stream_experience_reports(raw_stream, tables["calls"], tables["report"], checkpoint, trigger)
    raise ValueError(f"unknown report kind {kind!r}; use 'sales' or 'experience'")


# Experience report and complaint log ------------------------------------------------


def refresh_experience_batch(batch: DataFrame, feedback_path: str, report_path: str) -> list:
    """Merge a batch of raw calls and recompute the stored experience report of its days.

    A call changes only its own day.
    """
    spark = batch.sparkSession
    touched = merge_feedback_batch(batch, feedback_path)
    affected = sorted(d for d in touched if d is not None)
    if not affected:
        return affected
    calls = spark.read.parquet(feedback_path).where(F.col("day").isin(affected))
    report = reports.experience_report(calls).checkpoint(eager=True)
    days = spark.createDataFrame([(d,) for d in affected], "day date")
    _write_partitions(with_tombstones(report, days), report_path, "day", [])
    return affected


def stream_experience_reports(
    raw_stream: DataFrame, feedback_path: str, report_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the stored daily experience report equal to the batch report as calls stream in."""
    fn: Callable = lambda df, _: refresh_experience_batch(df, feedback_path, report_path)
    return _start(raw_stream.writeStream.foreachBatch(fn), checkpoint, trigger)


def append_complaints_batch(batch: DataFrame, log_path: str) -> list:
    """Upsert the complaints of a batch of raw calls into the stored complaint log by ``row_id``."""
    log = fb_ops.complaint_log(load_feedback(batch))
    return upsert_partitions(batch.sparkSession, log, log_path, ["row_id"])


def stream_complaint_log(raw_stream: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every complaint to the stored complaint log exactly once."""
    fn: Callable = lambda df, _: append_complaints_batch(df, log_path)
    return _start(raw_stream.writeStream.foreachBatch(fn), checkpoint, trigger)


# Spreadsheet exports ------------------------------------------------------------------


def ingest_workbooks_batch(batch: DataFrame, rows_path: str, registry_path: str, quarantine_path: str) -> int:
    """Decode the files of a batch not decoded before; returns how many were new.

    The registry of decoded ``file_id`` values makes a re-delivered file a
    no-op; rows are upserted by ``(file_id, sheet_row)``, so a batch replayed
    after a failure cannot double them.
    """
    spark = batch.sparkSession
    files = batch.dropDuplicates(["file_id"])
    seen = read_if_exists(spark, registry_path)
    if seen is not None:
        files = files.join(seen.select("file_id"), "file_id", "left_anti")
    files = files.checkpoint(eager=True)
    n = files.count()
    if n == 0:
        return 0
    rows, quarantine = workbooks.decode_transactions_once(files)
    upsert_partitions(spark, rows, rows_path, ["file_id", "sheet_row"])
    _append_new(quarantine, quarantine_path, "file_id")
    _append_new(files.select("file_id", "path"), registry_path, "file_id")
    return n


def stream_ingest_workbooks(
    raw_stream: DataFrame,
    rows_path: str,
    registry_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode each newly uploaded export once, appending its bills to the typed table."""
    fn: Callable = lambda df, _: ingest_workbooks_batch(df, rows_path, registry_path, quarantine_path)
    return _start(raw_stream.writeStream.foreachBatch(fn), checkpoint, trigger)


__all__ = [
    "TOMBSTONE",
    "append_complaints_batch",
    "compact_index",
    "current_files",
    "customer_index",
    "ingest_workbooks_batch",
    "merge_bills_batch",
    "merge_feedback_batch",
    "merge_new_bills",
    "merge_new_feedback",
    "refresh_daily_reports",
    "refresh_experience_batch",
    "reconcile_reexports",
    "refresh_sales_batch",
    "stream_complaint_log",
    "stream_experience_reports",
    "stream_ingest_workbooks",
    "stream_sales_reports",
    "upsert_partitions",
]


# Re-exported sheets -------------------------------------------------------------------


def current_files(spark: SparkSession, files_path: str) -> DataFrame | None:
    """``(path, exported_at, file_id)``: the newest readable file of every path, or None before the first."""
    files = read_if_exists(spark, files_path)
    return None if files is None else _newest_by_path(files)


def _newest_by_path(files: DataFrame) -> DataFrame:
    newest = files.groupBy("path").agg(F.max(F.struct("exported_at", "file_id")).alias("newest"))
    return newest.select("path", "newest.exported_at", "newest.file_id")


def reconcile_reexports(batch: DataFrame, rows_path: str, files_path: str, quarantine_path: str) -> list:
    """Apply re-exported spreadsheets to the decoded bill rows, as a full reload would.

    A file whose ``path`` was loaded before is a re-export: it supersedes the
    earlier file of that path (the later ``exported_at`` wins).  Rows of the
    superseded file disappear — deletions — and the new file's rows take
    their place — edits and additions.  A file that cannot be read goes to the
    quarantine, and the last good file of its path keeps its rows.

    Only the day partitions holding rows of superseded or new files are
    rewritten; a day left empty is marked by a tombstone row, which
    :func:`tabletally.sinks.tables.read_by_day` drops.  ``files_path`` lists the
    files that were loaded and is written last, so a batch that is replayed
    after a failure finds the same files to load and replaces their rows.
    Returns the rewritten days.
    """
    spark = batch.sparkSession
    current = current_files(spark, files_path)
    files = batch.dropDuplicates(["file_id"])
    if current is not None:
        loaded = current.select("path", F.col("exported_at").alias("__loaded_at"))
        later = F.col("__loaded_at").isNull() | (F.col("exported_at") > F.col("__loaded_at"))
        files = files.join(loaded, "path", "left").where(later).drop("__loaded_at")
    decoded, quarantine = workbooks.decode_transactions_once(files)
    quarantine = quarantine.checkpoint(eager=True)
    readable = files.select("path", "exported_at", "file_id").join(quarantine.select("file_id"), "file_id", "left_anti")
    newest = _newest_by_path(readable).checkpoint(eager=True)
    fresh = decoded.join(newest.select("file_id"), "file_id", "left_semi").checkpoint(eager=True)
    # Rows of the new files are replaced too: an earlier attempt may have stored them.
    replaced = newest.select("file_id")
    if current is not None:
        replaced = replaced.unionByName(current.join(newest.select("path"), "path", "left_semi").select("file_id"))
    stored = read_if_exists(spark, rows_path)
    touched = fresh.select("day")
    if stored is not None:
        touched = touched.unionByName(stored.join(replaced, "file_id", "left_semi").select("day"))
    touched = touched.distinct().checkpoint(eager=True)
    # One value per calendar day.
    days = sorted((r["day"] for r in touched.collect()), key=lambda d: (d is not None, d))
    if days:
        merged = fresh
        if stored is not None:
            kept = stored.where(_partition_filter("day", days) & ~F.coalesce(F.col(TOMBSTONE), F.lit(False)))
            kept = kept.join(replaced, "file_id", "left_anti")
            merged = kept.select(*fresh.columns).unionByName(fresh).checkpoint(eager=True)
        # A day left without rows keeps a tombstone, so its old partition is replaced too.
        _write_partitions(with_tombstones(merged, touched), rows_path, "day", ["file_id", "sheet_row"])
    _append_new(quarantine, quarantine_path, "file_id")
    _append_new(newest, files_path, "file_id")
    return days
