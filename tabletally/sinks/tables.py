"""Day-partitioned tables: typed inputs and stored reports.

Every table is Parquet partitioned by ``day``.  Writes use dynamic partition
overwrite, so a run replaces exactly the day partitions it produces rows for
and leaves every other partition's files untouched.  Days whose report must
disappear are written as a one-row *tombstone* (``deleted = true``), which
readers drop; nothing outside the job's own output is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TOMBSTONE = "deleted"


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first row."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_by_day(df: DataFrame, path: str, fmt: str = "parquet", cluster: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by ``day``, replacing only the days present in ``df``.

    ``fmt`` may be ``parquet`` or ``json`` (UTF-8).  Rows are first laid out
    so that each task writes few days: fact tables pass ``cluster`` (for
    example ``["row_id"]``) and are range-partitioned on ``(day, *cluster)``,
    which splits a large day over several tasks and keeps small days in one
    file; reports (one row per day) are hash-partitioned on ``day``.  Without
    this every task would open a file in every day it holds.  The new files of
    a day replace the old ones only when the job commits, so a failed run
    leaves the previous table readable.
    """
    laid_out = df.repartitionByRange("day", *cluster) if cluster else df.repartition("day")
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .format(fmt)
        .save(path)
    )


def read_by_day(
    spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read a day-partitioned table back with ``columns`` in order, without tombstones.

    A table that was written without rows has no files to tell its types; with
    ``schema`` it reads as an empty table.
    """
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema).select(*columns)
    if TOMBSTONE in df.columns:
        df = df.where(~F.coalesce(F.col(TOMBSTONE), F.lit(False)))
    return df.select(*columns)


def with_tombstones(report: DataFrame, days: DataFrame) -> DataFrame:
    """``report`` plus a tombstone row for each day of ``days`` that has no report row.

    ``days`` holds a single ``day`` column.  Report rows get ``deleted = false``.
    """
    live = report.withColumn(TOMBSTONE, F.lit(False))
    wanted = days.select("day").distinct()
    present = report.select(F.col("day").alias("__present")).distinct()
    missing = wanted.join(present, wanted["day"].eqNullSafe(present["__present"]), "left_anti")
    dead = missing.select(
        *[
            (F.col("day") if f.name == "day" else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in report.schema.fields
        ],
        F.lit(True).alias(TOMBSTONE),
    )
    return live.unionByName(dead)
