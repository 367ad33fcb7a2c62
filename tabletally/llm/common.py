"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabletally.session import new_table_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, codec: str = "snappy", bucketed_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later plans see the measured size.  The shuffle files of the write go once the
    table is there.  With ``bucketed_by``, rows lie in as many buckets as a shuffle has
    partitions, and stay in place when they are grouped by that column.
    """
    spark = df.sparkSession
    path = new_table_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    writer = df.write.option("compression", codec)
    try:
        if bucketed_by:
            entry = "spark_catalog.default." + path.rsplit("/", 1)[1].replace("-", "_")
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer.format("parquet").bucketBy(buckets, bucketed_by).option("path", path).saveAsTable(entry)
        else:
            writer.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if bucketed_by:
        table = spark.table(entry)
        # The catalog tells how the files are bucketed; the files stay when their entry goes.
        spark.sql(f"DROP TABLE {entry}")
    else:
        table = spark.read.schema(df.schema).parquet(path)
    _STAGED[table] = path
    return table


_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Remove tables of :func:`staged` that nothing reads any more; any later use of them fails."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def reading(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df``, which reads the staged ``table``; discarding ``df`` then removes that table."""
    _STAGED[df] = _STAGED[table]
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def release_memory() -> None:
    """Give the memory that this process has freed back to the system.

    Python workers live on between tasks, and their allocators keep what earlier
    tasks used; an executor's limit counts it all.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]):
    """``run`` for ``mapInPandas``, in a worker that releases memory before and after the task."""

    def released(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        yield from run(batches)
        release_memory()

    return released
