"""Bulk ingest of raw spreadsheet exports (XLSX files held in a table).

Each file is decoded by one Python task with :mod:`tabletally.sources.xlsx`
(``mapInPandas``); a workbook cannot be split, so parallelism comes from the
number of files, and the file table is spread over the cluster's cores first
when it arrives in fewer partitions.  The decoder emits raw cells — a text
and a number per column — and every typing rule (serial dates, phone keys,
money) is a Spark expression applied afterwards.

A file that cannot be opened, or lacks the transactions sheet, is reported by
:func:`quarantined_workbooks` with its path and reason instead of failing the
job; a sheet that lacks a required header fails the job with the header's
name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletally.functions.columns import exact_cast, normalize_customer, zoneless_timestamp
from tabletally.schema import MONEY, require_columns
from tabletally.session import ship_package
from tabletally.sources import xlsx

TRANSACTIONS_SHEET = "Daily Transactions"
FEEDBACK_SHEET = "Customer Feedback"

# Header text of each sheet, with the column name it becomes.
TRANSACTION_HEADERS: tuple[tuple[str, str], ...] = (
    ("Date", "ts"),
    ("Customer_Phone", "customer"),
    ("Total_Bill_Value", "amount"),
    ("Dishes_Ordered", "items"),
)
FEEDBACK_HEADERS: tuple[tuple[str, str], ...] = (
    ("Call_Date", "ts"),
    ("Order_ID", "order_id"),
    ("NPS_Score(How likely would you refer a friend)", "score"),
    ("Complaint_Flag", "complaint_flag"),
    ("Complaint_Details", "complaint_details"),
    ("Food_Quality", "food_quality"),
    ("Ambiance", "ambiance"),
    ("Service_Speed", "service_speed"),
    ("Staff_Hospitality", "staff_hospitality"),
    ("Menu_Knowledge", "menu_knowledge"),
    ("Most_Liked_Dish", "liked_item"),
    ("Least_Liked_Dish", "disliked_item"),
)

WORKBOOK_COLUMNS = ("file_id", "path", "outlet_id", "exported_at", "content")

# Day 0 of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"


def _decoded_schema(headers: Sequence[tuple[str, str]]) -> T.StructType:
    fields = [
        T.StructField("file_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("date1904", T.BooleanType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("quarantine_reason", T.StringType()),
    ]
    for _, name in headers:
        fields.append(T.StructField(f"{name}_text", T.StringType()))
        fields.append(T.StructField(f"{name}_num", T.DoubleType()))
    return T.StructType(fields)


def _decoder(sheet: str, headers: Sequence[tuple[str, str]], required: bool):
    header_text = tuple(h for h, _ in headers)
    names = [n for _, n in headers]
    schema = _decoded_schema(headers)
    dtypes = {
        f.name: {T.LongType: "Int64", T.IntegerType: "Int32", T.BooleanType: "boolean", T.DoubleType: "float64"}.get(
            type(f.dataType), "object"
        )
        for f in schema.fields
    }

    def records_of(file_id: int, content: bytes) -> list[dict]:
        """One status record and the data rows of a file."""
        base = {"file_id": file_id, "status": "ok", "reason": None, "date1904": None, "sheet_row": None}
        try:
            book = xlsx.Workbook(content)
            if TRANSACTIONS_SHEET not in book.sheets:
                # A file without bills is quarantined whichever sheet is decoded.
                base["quarantine_reason"] = f"no sheet named {TRANSACTIONS_SHEET!r}"
            date1904, rows = xlsx.sheet_records(book, sheet, header_text)
            cells_by_row = list(rows)
        except xlsx.UnreadableWorkbook as e:
            return [{**base, "status": "unreadable", "reason": str(e), "quarantine_reason": str(e)}]
        except xlsx.MissingSheet as e:
            return [{**base, "status": "unreadable" if required else "no_sheet", "reason": str(e)}]
        except xlsx.MissingHeaders as e:
            raise xlsx.MissingHeaders(f"file_id {file_id}: {e}") from None
        out = [{**base, "date1904": date1904}]
        for r, cells in cells_by_row:
            row = {**base, "status": "row", "date1904": date1904, "sheet_row": r}
            for name, (text, num) in zip(names, cells):
                row[f"{name}_text"] = text
                row[f"{name}_num"] = num
            out.append(row)
        return out

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                yield pd.DataFrame(records_of(int(file_id), bytes(content)), columns=list(dtypes)).astype(dtypes)

    return decode


def decode_sheet(workbooks: DataFrame, sheet: str, headers: Sequence[tuple[str, str]], required: bool) -> DataFrame:
    """Raw cells of ``sheet`` in every file, plus one status row per file.

    Status is ``ok`` for a decoded file, ``unreadable`` (with a reason) for a
    file that cannot be decoded or, when ``required``, lacks the sheet, and
    ``no_sheet`` for an optional sheet that is absent; data rows have status
    ``row``.
    """
    require_columns(workbooks, WORKBOOK_COLUMNS, "workbooks")
    spark = workbooks.sparkSession
    ship_package(spark)
    # Each row carries a whole file; Spark bounds the bytes of an Arrow batch
    # (spark.sql.execution.arrow.maxBytesPerBatch).
    files = workbooks.select("file_id", "content")
    parallelism = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism, "file_id")
    return files.mapInPandas(_decoder(sheet, headers, required), _decoded_schema(headers))


def _cell_text(name: str) -> Column:
    """A cell as text: text cells as stored, a whole number without decimals."""
    num = F.col(f"{name}_num")
    as_text = F.when(num == F.floor(num), F.floor(num).cast("decimal(38,0)").cast("string")).otherwise(num.cast("string"))
    return F.coalesce(F.col(f"{name}_text"), as_text)


def _cell_double(name: str) -> Column:
    return F.coalesce(F.col(f"{name}_num"), F.col(f"{name}_text").try_cast("double"))


def _cell_timestamp(name: str) -> Column:
    """A date cell: a serial day count (1900 or 1904 system, to the millisecond) or ISO text.

    Any other text fails the query and names the file and row.
    """
    num = F.col(f"{name}_num")
    epoch = F.when(F.col("date1904"), F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")
    millis = F.round(num * F.lit(86_400_000.0)).cast("bigint")
    from_serial = F.timestamp_add("MILLISECOND", millis, epoch)
    text = F.col(f"{name}_text")
    from_text = zoneless_timestamp(F.trim(text), "yyyy-MM-dd HH:mm:ss")
    place = F.format_string("file_id %s, row %s: unreadable date '%s'", "file_id", "sheet_row", text)
    return (
        F.when(num.isNotNull(), from_serial)
        .when(from_text.isNull() & (F.trim(text) != ""), F.raise_error(place).cast("timestamp_ntz"))
        .otherwise(from_text)
    )


def _data_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "row")


def ingest_workbook_transactions(workbooks: DataFrame) -> DataFrame:
    """Typed bill rows of the transactions sheet of every readable file.

    Columns: ``file_id, sheet_row, ts, day, customer, amount, items``.
    """
    return _typed_transactions(decode_sheet(workbooks, TRANSACTIONS_SHEET, TRANSACTION_HEADERS, True))


def _typed_transactions(decoded: DataFrame) -> DataFrame:
    ts = _cell_timestamp("ts")
    amount = F.when(~F.isnan(_cell_double("amount")), _cell_double("amount"))
    return _data_rows(decoded).select(
        "file_id",
        "sheet_row",
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        normalize_customer(_cell_text("customer")).alias("customer"),
        exact_cast(amount, MONEY, F.format_string("file_id %s, row %s", "file_id", "sheet_row")).alias("amount"),
        _cell_text("items").alias("items"),
    )


def ingest_workbook_feedback(workbooks: DataFrame) -> DataFrame:
    """Typed survey rows of the feedback sheet of every readable file that has one.

    Columns: ``file_id, sheet_row, ts, day, order_id, score, complaint_flag,
    complaint_details, <five ratings>, liked_item, disliked_item``.
    """
    return _typed_feedback(decode_sheet(workbooks, FEEDBACK_SHEET, FEEDBACK_HEADERS, False))


def _typed_feedback(decoded: DataFrame) -> DataFrame:
    rows = _data_rows(decoded)
    ts = _cell_timestamp("ts")
    text_cols = ("order_id", "complaint_flag", "complaint_details")
    return rows.select(
        "file_id",
        "sheet_row",
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        *[_cell_text(c).alias(c) for c in text_cols[:1]],
        _cell_double("score").alias("score"),
        *[_cell_text(c).alias(c) for c in text_cols[1:]],
        *[
            _cell_double(c).alias(c)
            for c in ("food_quality", "ambiance", "service_speed", "staff_hospitality", "menu_knowledge")
        ],
        _cell_text("liked_item").alias("liked_item"),
        _cell_text("disliked_item").alias("disliked_item"),
    )


def quarantined_workbooks(workbooks: DataFrame) -> DataFrame:
    """Files that cannot be decoded or lack the transactions sheet, with the reason.

    Columns: ``file_id, path, outlet_id, exported_at, reason``.  The reason
    comes from the decoder; the file's metadata is joined back by ``file_id``
    (one row per file on both sides).
    """
    return _quarantine(workbooks, decode_sheet(workbooks, TRANSACTIONS_SHEET, TRANSACTION_HEADERS, True))


def _quarantine(workbooks: DataFrame, decoded: DataFrame) -> DataFrame:
    status = decoded.where(F.col("status").isin("ok", "unreadable", "no_sheet") & F.col("quarantine_reason").isNotNull())
    meta = workbooks.select("file_id", "path", "outlet_id", "exported_at")
    return meta.join(status.select("file_id", F.col("quarantine_reason").alias("reason")), "file_id", "inner").select(
        "file_id", "path", "outlet_id", "exported_at", "reason"
    )


def decode_transactions_once(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of :func:`ingest_workbook_transactions` and
    :func:`quarantined_workbooks` from a single decode of every file.

    The decoded cells (far smaller than the files) are checkpointed to the
    shared folder, so both results read them instead of decoding twice.
    """
    decoded = decode_sheet(workbooks, TRANSACTIONS_SHEET, TRANSACTION_HEADERS, True).checkpoint(eager=True)
    return _typed_transactions(decoded), _quarantine(workbooks, decoded)


def decode_feedback_once(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of :func:`ingest_workbook_feedback` and
    :func:`quarantined_workbooks` from a single decode of every file: the
    decoder notes a missing transactions sheet while it reads the feedback."""
    decoded = decode_sheet(workbooks, FEEDBACK_SHEET, FEEDBACK_HEADERS, False).checkpoint(eager=True)
    return _typed_feedback(decoded), _quarantine(workbooks, decoded)


def row_ids_by_path(workbooks: DataFrame, decoded: DataFrame) -> DataFrame:
    """Add a ``row_id`` ordering decoded rows by file path, then sheet row.

    Files are numbered by path over the file list (one row per file, not per
    bill); ``row_id = file_number * 2^21 + sheet_row`` keeps that order, since
    a sheet has at most 2^20 rows.
    """
    files = workbooks.select("file_id", "path").withColumn(
        "file_number", F.row_number().over(Window.orderBy("path", "file_id")).cast("bigint")
    )
    j = decoded.join(files.select("file_id", "file_number"), "file_id", "inner")
    return j.withColumn("row_id", F.col("file_number") * F.lit(1 << 21) + F.col("sheet_row")).drop("file_number")


def workbook_bills(workbooks: DataFrame, decoded_rows: DataFrame | None = None) -> DataFrame:
    """Decoded bill rows shaped like the typed bills table (every row a distinct bill).

    ``decoded_rows`` may pass rows already decoded by
    :func:`decode_transactions_once`, so files are not decoded again.
    """
    decoded = ingest_workbook_transactions(workbooks) if decoded_rows is None else decoded_rows
    rows = row_ids_by_path(workbooks, decoded)
    meta = workbooks.select("file_id", "outlet_id", F.col("exported_at").alias("arrived_at"))
    return rows.join(meta, "file_id", "inner").select(
        "row_id", "outlet_id", "ts", "day", "customer", "amount", "items", "arrived_at"
    )


def workbook_feedback(workbooks: DataFrame, decoded_rows: DataFrame | None = None) -> DataFrame:
    """Decoded survey rows shaped like the typed feedback table (``decoded_rows`` as in :func:`workbook_bills`)."""
    decoded = ingest_workbook_feedback(workbooks) if decoded_rows is None else decoded_rows
    rows = row_ids_by_path(workbooks, decoded)
    meta = workbooks.select("file_id", "outlet_id", F.col("exported_at").alias("arrived_at"))
    return rows.join(meta, "file_id", "inner").select(
        "row_id",
        "outlet_id",
        "ts",
        "day",
        "order_id",
        "score",
        "complaint_flag",
        "complaint_details",
        "food_quality",
        "ambiance",
        "service_speed",
        "staff_hospitality",
        "menu_knowledge",
        "liked_item",
        "disliked_item",
        "arrived_at",
    )


def read_workbook_files(spark, path: str) -> DataFrame:
    """A folder (searched recursively) of ``.xlsx`` exports as a workbook table.

    Uses Spark's ``binaryFile`` source, so listing and reading are spread over
    the cluster.  ``file_id`` is a 64-bit hash of the path, ``outlet_id`` is
    taken from an ``outlet=<id>`` folder in the path when present, and
    ``exported_at`` is the file's modification time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    outlet = F.regexp_extract("path", r"outlet=(\d+)", 1)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.when(outlet != "", outlet.cast("bigint")).alias("outlet_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        "content",
    )
