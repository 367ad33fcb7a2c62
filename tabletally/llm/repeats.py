"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is a repeat if it also starts anywhere else, in the
same text or another one.  Every byte inside a repeat is removed.

Suffixes are compared block by block instead of in one suffix array:

1. A *synchronising* sample stands in for a difference cover.  The name of a
   suffix is the smallest hash among the short strings inside its first
   ``length`` bytes, so equal suffixes have equal names wherever they stand.
   Neighbouring suffixes mostly share a name; such a run is one row.
2. Names split the suffixes into buckets.  A bucket with one run holds no repeat
   and is dropped.  Runs whose whole text is equal settle each other.
3. Only what is left is resolved suffix by suffix, by the rank key of its first
   ``length`` bytes.

Runs of words are found in the same way, with words in place of bytes.

Names, rank keys and row keys are 64-bit hashes.  Memory per task is bounded by the slice size, whatever the text length, and a
string that a third of all texts share is counted by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import discard, release_memory, releasing, staged

# Length of the short strings as a part of the whole.  Longer ones give more runs, about 2 / (length - gram) a
# byte, but shorter ones, so that fewer suffixes stay open.
GRAM_SHARE = 0.7
SLICE = 1 << 19
RUN_BUFFER = 1 << 17
WORD_CHUNK = 1 << 14
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers 0, 1, 2 ... of ``base`` modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends; words are parted by ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def text_units(data: bytes, in_words: bool) -> np.ndarray:
    """What is compared: the bytes of a text, or a 64-bit hash of each of its words."""
    if not in_words:
        return np.frombuffer(data, np.uint8)
    starts, ends = word_bounds(data)
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORD_CHUNK):
        words = data[starts[i] : ends[i : i + WORD_CHUNK][-1]].split()
        hashes[i : i + len(words)] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return hashes


class SliceHashes:
    """Hashes of any part of a slice of bytes or word hashes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = data if data.dtype == np.uint64 else _BYTE_VALUES[data]
        np.cumsum(values * _power_table(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(data) + 1)

    def windows(self, length: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Hash of the ``length`` bytes from each start of ``first`` up to, not including, ``last``."""
        last = len(self.sums) - length if last is None else last
        return mixed((self.sums[first + length : last + length] - self.sums[first:last]) * self.inverse[first:last])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the high bits, by which minima are chosen."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def suffix_runs(whole: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring suffixes with one name: name, text hash, first and last start, looped.

    ``looped`` marks runs whose name occurs more than once nearby, so that two
    suffixes of the run itself may be equal.  Arrays cover one slice at a time.
    """
    gram = max(1, round(GRAM_SHARE * length))
    width = length - gram + 1
    for base in range(0, len(whole) - length + 1, SLICE):
        hashes = SliceHashes(whole[base : base + SLICE + length - 1])
        grams = hashes.windows(gram)
        names = sliding_minimum(grams, width)
        first = np.concatenate(([0], np.flatnonzero(names[1:] != names[:-1]) + 1))
        last = np.concatenate((first[1:] - 1, [len(names) - 1]))
        padded = np.concatenate((np.full(width - 1, ~np.uint64(0)), ~names, np.full(width - 1, ~np.uint64(0))))
        chosen = np.sort(grams[grams == ~sliding_minimum(padded, width)])
        looped = np.isin(names[first], chosen[1:][chosen[1:] == chosen[:-1]])
        yield names[first], hashes.spans(first, last + length), first + base, last + base, looped


RUNS_SCHEMA = "row_key long, name long, span long, first long, last long, looped boolean"
SUFFIX_SCHEMA = "row_key long, rank_key long, times long, first long, last long"


def _find_runs(length: int, in_words: bool):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        size = 0
        for batch in batches:
            for key, body in zip(batch["row_key"], batch["body"]):
                for names, spans, first, last, looped in suffix_runs(text_units(body.encode(), in_words), length):
                    found.append((np.full(len(names), key, np.int64), names.view(np.int64), spans.view(np.int64), first, last, looped))
                    size += len(names)
                if size > RUN_BUFFER:
                    yield _columns(found)
                    found, size = [], 0
        if found:
            yield _columns(found)

    return find


def _columns(parts: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in RUNS_SCHEMA.split(", ")]
    return pd.DataFrame({name: np.concatenate(arrays) for name, arrays in zip(names, zip(*parts))})


def _rank_suffixes(length: int, in_words: bool):
    """Key every suffix of the open runs by its first ``length`` bytes or words.

    Keys that repeat inside the text are settled here: their starts come back as
    intervals without a key, and the key itself once, with its number of starts.
    """

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = text_units(row.body.encode(), in_words)
                starts, keys = [], []
                for run in row.runs:
                    for base in range(run["first"], run["last"] + 1, SLICE):
                        end = min(run["last"] + 1, base + SLICE)
                        keys.append(SliceHashes(data[base : end + length - 1]).windows(length))
                        starts.append(np.arange(base, end))
                start, first_of_key, key_of, times = _by_key(np.concatenate(starts), np.concatenate(keys))
                known = np.sort(start[times[key_of] > 1])
                breaks = np.flatnonzero(np.diff(known) > 1) + 1
                intervals = [(part[0], part[-1]) for part in np.split(known, breaks)] if len(known) else []
                keys_out, at = first_of_key
                yield pd.DataFrame(
                    {
                        "row_key": row.row_key,
                        "rank_key": pd.array(
                            np.concatenate((keys_out.view(np.int64), np.zeros(len(intervals), np.int64))), dtype="Int64"
                        ),
                        "times": np.concatenate((times, np.zeros(len(intervals), np.int64))),
                        "first": np.concatenate((at, np.array([a for a, _ in intervals], np.int64))),
                        "last": np.concatenate((at, np.array([b for _, b in intervals], np.int64))),
                    }
                )

    return rank


def _by_key(start: np.ndarray, keys: np.ndarray):
    start, order = np.unique(start, return_index=True)
    distinct, at, key_of, times = np.unique(keys[order], return_index=True, return_inverse=True, return_counts=True)
    return start, (distinct, start[at]), key_of, times


def repeated_intervals(texts: DataFrame, length: int = 400, in_words: bool = False) -> DataFrame:
    """Starts of repeated strings: row_key, first, last (all starts between are repeats).

    ``texts`` has ``row_key`` and ``body``.  With ``in_words``, length and starts count words, not bytes.
    """
    long_enough = texts.where(F.octet_length("body") >= length)
    all_runs = staged(long_enough.mapInPandas(releasing(_find_runs(length, in_words)), RUNS_SCHEMA), "suffix-runs", "zstd")
    shared = all_runs.groupBy("name").agg(F.count("*").alias("n"), F.max("looped").alias("l")).where("n > 1 or l")
    runs = staged(all_runs.join(shared, "name", "left_semi"), "shared-runs", "zstd")
    discard(all_runs)
    spans = runs.groupBy("name", "span").agg(
        F.count("*").alias("copies"), F.max("looped").alias("looped"), F.min(F.struct("row_key", "first", "last")).alias("one")
    )
    whole = runs.join(spans.where("copies > 1").select("name", "span"), ["name", "span"], "left_semi")
    buckets = spans.groupBy("name").agg(F.count("*").alias("kinds"), F.max("looped").alias("l")).where("kinds > 1 or l")
    open_runs = (
        spans.join(buckets.select("name"), "name", "left_semi")
        .groupBy("one.row_key")
        .agg(F.collect_list(F.struct("one.first", "one.last")).alias("runs"))
    )
    suffixes = staged(
        texts.join(open_runs, "row_key").select("row_key", "body", "runs").mapInPandas(releasing(_rank_suffixes(length, in_words)), SUFFIX_SCHEMA),
        "open-suffixes",
        "zstd",
    )
    keyed = suffixes.where("times > 0").select("row_key", "rank_key", "times", "first")
    repeated = keyed.groupBy("rank_key").agg(F.sum("times").alias("n")).where("n > 1").select("rank_key")
    settled = [
        whole.select("row_key", "first", "last"),
        suffixes.where("times = 0").select("row_key", "first", "last"),
        keyed.where("times = 1").join(repeated, "rank_key", "left_semi").select("row_key", "first", F.col("first").alias("last")),
    ]
    return settled[0].unionByName(settled[1]).unionByName(settled[2])


def remove_repeats(
    docs: DataFrame,
    text: str = "text",
    length: int = 400,
    id: str = "doc_id",
    words: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``kept`` (binary) and ``removed`` (array of start, end) to every row of ``docs``.

    Texts are compared as UTF-8 bytes, a null text as an empty one.  Cuts may fall
    inside a character, so ``kept`` is binary; with ``whole_characters``, what is left of
    a character goes too.  Rows that are given twice are two
    texts: all their strings of ``length`` bytes repeat.  With ``words``, runs of that
    many words that occur more than once go as well, however short they are in bytes
    and whatever white space parts their words.  Columns named ``kept`` or
    ``removed`` are replaced; all others, of any name, stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(F.col(id), body).alias("row_key")
    texts = docs.select(key, body.alias("body"))
    found = repeated_intervals(texts, length).withColumn("in_words", F.lit(False))
    if words:
        found = found.unionByName(repeated_intervals(texts, words, in_words=True).withColumn("in_words", F.lit(True)))
    found = found.groupBy("row_key").agg(F.collect_set(F.struct("first", "last", "in_words")).alias("starts"))

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def cut(bodies: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if b is None else _cut(b.encode(), s, length, words, whole_characters) for b, s in zip(bodies, starts)]
        release_memory()
        return pd.DataFrame(rows, columns=["kept", "removed"])

    # Otherwise a filter on the result would run the function once more.
    cut = cut.asNondeterministic()
    wrapped = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "removed")]).alias("row"), key)
    # Only texts with something to cut are sent to Python.
    whole = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    cuts = cut(F.when(F.col("starts").isNotNull(), whole), F.col("starts"))
    joined = wrapped.join(found, "row_key", "left").select("row", cuts.alias("cut"))
    kept = F.coalesce("cut.kept", whole.cast("binary"))
    return joined.select("row.*", kept.alias("kept"), F.col("cut.removed").alias("removed"))


def _cut(data: bytes, starts, length: int, words: int | None, whole_characters: bool) -> tuple[bytes, list[dict]]:
    if starts is None or not len(starts):
        return data, []
    removed = _merged([s["first"], s["last"] + length] for s in starts if not s["in_words"])
    runs = _merged([s["first"], s["last"] + words] for s in starts if s["in_words"])
    if runs:
        word_starts, word_ends = word_bounds(data)
        removed = _merged([*removed, *([int(word_starts[a]), int(word_ends[b - 1])] for a, b in runs)])
    edges = [0, *(x for span in removed for x in span), len(data)]
    parts = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
    if whole_characters:
        parts = [part.decode("utf-8", "ignore").encode() for part in parts]
    return b"".join(parts), [{"start": a, "end": b} for a, b in removed]


def _merged(spans: Iterable[list[int]]) -> list[list[int]]:
    """Spans in order, with those that overlap or touch made one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
