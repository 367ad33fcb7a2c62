"""Append-only tables that fold their small files together while in use.

A stream appends a few small files per micro-batch, which would pile up without
end.  The rows lie in one of two places, and a generation number says in which:
compaction writes the merged rows to the place not in use and then publishes the
next generation.  A stop at any moment leaves the last published generation whole,
and each compaction reuses the place before it, so files stay bounded.

One job writes a table; others may read it between its batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabletally.sinks.tables import read_if_exists

GENERATION = "generation long, files long"


def _generation(spark: SparkSession, path: str) -> tuple[int, int]:
    """The published generation and the number of files its compaction wrote."""
    published = [(0, 0)]
    for place in (0, 1):
        note = read_if_exists(spark, f"{path}/published/{place}", GENERATION)
        published += [] if note is None else [(r.generation, r.files) for r in note.collect()]
    return max(published)


def _rows_path(path: str, generation: int) -> str:
    return f"{path}/rows/{generation % 2}"


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the table, or None before the first."""
    return read_if_exists(spark, _rows_path(path, _generation(spark, path)[0]))


def append_rows(rows: DataFrame, path: str, partition: str) -> None:
    """Add ``rows``, one file per value of ``partition``."""
    target = _rows_path(path, _generation(rows.sparkSession, path)[0])
    rows.repartition(partition).write.mode("append").partitionBy(partition).parquet(target)


def compact(
    spark: SparkSession, path: str, partition: str, merge: Callable[[DataFrame], DataFrame], max_new_files: int
) -> bool:
    """Rewrite the table as ``merge`` of its rows once more than ``max_new_files`` files were appended; tells whether it did."""
    generation, files = _generation(spark, path)
    rows = read_if_exists(spark, _rows_path(path, generation))
    if rows is None or len(rows.inputFiles()) - files <= max_new_files:
        return False
    target = _rows_path(path, generation + 1)
    merged = merge(rows).select(*rows.columns)
    laid_out = merged.repartitionByRange(partition, *[c for c in merged.columns if c != partition])
    # The place still holds the generation before this one, which nobody reads any more.
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition).parquet(target)
    note = spark.createDataFrame([(generation + 1, len(spark.read.parquet(target).inputFiles()))], GENERATION)
    note.coalesce(1).write.mode("overwrite").parquet(f"{path}/published/{(generation + 1) % 2}")
    return True
