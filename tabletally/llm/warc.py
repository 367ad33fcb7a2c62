"""Web archive files (WARC) with a two-level capture index.

Pages become gzip records in WARC files; a payload that was already stored is written
as a revisit record.  The index sorts captures by reversed-host URL key, packs them
into compressed blocks, and keeps a sparse directory with the first key of each block.
A lookup bisects the directory, then the block, and reads only the record's bytes.

Archive files are written by the tasks themselves, below the cluster's shared folder,
under names that no other attempt uses.  A repeated task leaves an unused file; only
records of finished tasks are in the index.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import staged
from tabletally.session import new_table_dir

BLOCK_LINES = 3000
MIN_REVISIT_BYTES = 100
RECORDS = "url_key string, page_id long, file string, offset long, size long"
CAPTURE = "payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Sortable key of a URL: host labels reversed, then path and query, without scheme and fragment."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), "^[^:/?#]*://|#.*$", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(bare, "^[^/?]*(.*)$", 1))


def revisit_marks(pages: DataFrame, html: str = "html", id: str = "page_id") -> DataFrame:
    """Add ``digest``, ``n_bytes`` and ``first_id`` (the page that stores the same payload) to every page."""
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    marked = pages.withColumn("digest", F.sha2(body, 256)).withColumn("n_bytes", F.octet_length(body).cast("long"))
    first = marked.groupBy("digest").agg(F.min(id).alias("first_id"))
    return marked.join(first, "digest")


def _record(page: tuple, date: str) -> bytes:
    page_id, url, html, digest, n_bytes, first_id = page
    revisit = n_bytes >= MIN_REVISIT_BYTES and page_id != first_id
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n".encode()
    content = head + (b"" if revisit else (html or "").encode())
    lines = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Payload-Length": n_bytes,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content),
    }
    if revisit:
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines["WARC-Refers-To"] = f"<urn:page:{first_id}>"
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    return gzip.compress(header.encode() + content + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); where each one lies, as :data:`RECORDS`."""
    folder = new_table_dir(pages.sparkSession, "archives")
    columns = ["page_id", "url", "html", "digest", "n_bytes", "first_id"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                ids = [None if pd.isna(i) else int(i) for i in batch["page_id"]]
                firsts = [None if pd.isna(i) else int(i) for i in batch["first_id"]]
                fields = zip(ids, batch["url"], batch["html"], batch["digest"], batch["n_bytes"], firsts)
                for key, page in zip(batch["url_key"], fields):
                    record = _record(page, date)
                    rows.append((key, page[0], f"{folder}/{name}", out.tell(), len(record)))
                    out.write(record)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"page_id": "Int64"})

    marked = revisit_marks(pages.select("page_id", "url", "html")).withColumn("url_key", url_key(F.col("url")))
    return staged(marked.select("url_key", *columns).mapInPandas(write, RECORDS), "archive-records")


def build_index(records: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Compressed blocks of sorted captures: part, number, first_key (of url_key and page_id), lines."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, lines = uuid.uuid4().hex, 0, []

        def block() -> pd.DataFrame:
            data = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
            return pd.DataFrame({"part": [part], "number": [number], "first_key": [sort_key(*lines[0][:2])], "lines": [data]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                lines.append((row.url_key, None if pd.isna(row.page_id) else int(row.page_id), row.file, int(row.offset), int(row.size)))
                if len(lines) == block_lines:
                    yield block()
                    number, lines = number + 1, []
        if lines:
            yield block()

    order = [F.encode("url_key", "UTF-8"), F.coalesce("page_id", F.lit(-(1 << 63)))]
    ordered = records.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(ordered.mapInPandas(pack, "part string, number int, first_key binary, lines binary"), "capture-index")


def sort_key(key: str, page_id: int | None) -> bytes:
    """Bytes that order captures by URL key, then page."""
    return key.encode() + b"\0" + ((-(1 << 63) if page_id is None else page_id) + (1 << 63)).to_bytes(8, "big")


def find_captures(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where the captures named by ``wanted`` (url_key, page_id) lie, as :data:`RECORDS`; absent ones are left out."""
    # One row per partition of the index.
    starts = sorted((bytes(r.first_key), r.part) for r in index.groupBy("part").agg(F.min("first_key").alias("first_key")).collect())
    keys, parts = [k for k, _ in starts], [p for _, p in starts]

    @F.pandas_udf("string")
    def part_of(url_keys: pd.Series, page_ids: pd.Series) -> pd.Series:
        ids = [None if pd.isna(i) else int(i) for i in page_ids]
        places = [bisect_right(keys, sort_key(k, i)) - 1 for k, i in zip(url_keys, ids)]
        return pd.Series([parts[p] if p >= 0 else None for p in places], dtype=object)

    def look_up(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("number")
        directory, found, opened = [bytes(k) for k in blocks["first_key"]], [], -1
        lines, line_keys = [], []
        ids = [None if pd.isna(i) else int(i) for i in wanted["page_id"]]
        for key in sorted({sort_key(k, i) for k, i in zip(wanted["url_key"], ids)}):
            # Captures with one key may fill several blocks, and begin inside the one before.
            for place in range(max(0, bisect_left(directory, key) - 1), bisect_right(directory, key)):
                if place != opened:
                    lines = [json.loads(x) for x in zlib.decompress(blocks["lines"].iloc[place]).decode().split("\n")]
                    line_keys, opened = [sort_key(*line[:2]) for line in lines], place
                found.extend(lines[bisect_left(line_keys, key) : bisect_right(line_keys, key)])
        return pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"page_id": "Int64"})

    placed = wanted.select("url_key", "page_id", part_of("url_key", "page_id").alias("part")).where("part is not null")
    return placed.groupBy("part").cogroup(index.groupBy("part")).applyInPandas(look_up, RECORDS)


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and HTTP payload of one gzip record."""
    header, _, content = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, content[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_captures(places: DataFrame) -> DataFrame:
    """Read each located record by its byte range: page_id and :data:`CAPTURE`.

    Length and digest of a response are taken from the payload as read, those of a
    revisit from its header.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.file != name:
                    system, path = fs.FileSystem.from_uri(row.file)
                    name, file = row.file, system.open_input_file(path)
                fields, payload = read_record(file.read_at(int(row.size), int(row.offset)))
                kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
                if kind == "response":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                refers_to = int(refers_to.removeprefix("<urn:page:").removesuffix(">")) if refers_to else None
                rows.append((row.page_id, size, digest, kind, refers_to))
            columns = ["page_id", *(c.split()[0] for c in CAPTURE.split(", "))]
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    ordered = places.repartition("file").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, f"page_id long, {CAPTURE}")
