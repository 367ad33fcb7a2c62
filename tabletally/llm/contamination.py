"""Benchmark passages inside documents, also with small edits.

A passage of n characters that occurs with at most e edits shares at least
n - q + 1 - q * e of its q-grams with the text, on diagonals that lie at most e apart
(the q-gram lemma).  Shared q-grams are therefore counted per passage in overlapping
diagonal bands; only bands that meet the bound are aligned, within the band.

The benchmark is the stated query set: it is read in blocks of bounded size, and all
documents are scanned against each block.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import release_memory

Q = 16
EDIT_RATE = 0.05
BLOCK_CHARS = 8_000_000
FILTER_BITS = 22
LEAKS = "array<struct<item: string, start: long, end: long, edits: long>>"


def normalized(text: str | None) -> str:
    """Lower case with single spaces, so that layout and case do not hide a passage."""
    return " ".join((text or "").lower().split())


def q_grams(points: np.ndarray) -> np.ndarray:
    """64-bit keys of all q-grams of a text of code points."""
    if len(points) < Q:
        return np.zeros(0, np.uint64)
    keys, width = points.astype(np.uint64), 1
    while width < Q:
        keys = keys[:-width] * np.uint64(0x9E3779B97F4A7C15) + keys[width:]
        keys ^= keys >> np.uint64(29)
        width *= 2
    return keys * np.uint64(0xD6E8FEB86659FD93)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: 5 percent, and no more than leave one shared q-gram."""
    return max(0, min(int(EDIT_RATE * length), (length - Q) // Q))


def band_alignment(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``passage`` into a part of ``region``, and where that part ends.

    Row i of the table holds cells whose region position lies in i .. i + band; the band
    is the part of the region that is longer than the passage.  None beyond ``budget``.
    """
    band = len(region) - len(passage)
    far = budget + 1
    padded = np.concatenate((region, np.full(budget + 1, 0xFFFFFFFF, np.uint32)))
    steps = np.arange(band + 1)
    row = np.zeros(band + 1, np.int64)
    for i, point in enumerate(passage):
        change = row + (padded[i : i + band + 1] != point)
        skip = np.append(row[1:], far) + 1
        row = np.minimum(change, skip)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return None
    at = int(row.argmin())
    return int(row[at]), len(passage) + at


class PassageIndex:
    """q-grams of one block of benchmark passages, with a bitmap in front."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids = [item for item, _ in items]
        self.points = [code_points(text) for _, text in items]
        grams = [q_grams(p) for p in self.points]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.bitmap = np.zeros(1 << FILTER_BITS, bool)
        self.bitmap[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, text: str | None) -> list[dict]:
        """Passages in ``text``, at their place in the normalised text."""
        points = code_points(normalized(text))
        grams = q_grams(points)
        at = np.flatnonzero(self.bitmap[grams >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        times = last - first
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[hit], np.repeat(at, times) - self.place[hit]
        found = []
        for number in np.unique(item):
            found.extend(self._regions(int(number), points, diagonal[item == number], self.place[hit][item == number]))
        return found

    def _regions(self, number: int, points: np.ndarray, diagonals: np.ndarray, places: np.ndarray) -> Iterator[dict]:
        passage = self.points[number]
        budget = edit_budget(len(passage))
        needed = len(passage) - Q + 1 - Q * budget
        width = 2 * (budget + 1)
        shown = -1
        bands = np.concatenate((diagonals // width * width, (diagonals + width // 2) // width * width - width // 2))
        marks = np.unique(np.stack((bands, np.concatenate((places, places)))), axis=1)
        starts, counts = np.unique(marks[0], return_counts=True)
        for start in starts[counts >= needed].tolist():
            # Beyond the text's ends the region holds symbols that match nothing, so edits there have room too.
            low, high = start - budget, start + width + budget + len(passage)
            inside = points[max(0, low) : high]
            region = np.pad(inside, (max(0, -low), max(0, high - len(points))), constant_values=0xFFFFFFFE)
            aligned = band_alignment(passage, region, budget)
            if aligned and low + aligned[1] > shown:
                shown = low + aligned[1] + budget
                end = min(low + aligned[1], len(points))
                yield {"item": self.ids[number], "start": max(0, end - len(passage)), "end": end, "edits": aligned[0]}


def passage_blocks(benchmark: DataFrame, id: str, text: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's passages of at least ``Q`` characters, in blocks of bounded size."""
    block, size = [], 0
    for item, passage in benchmark.select(F.col(id).cast("string"), text).distinct().toLocalIterator():
        passage = normalized(passage)
        if len(passage) >= Q:
            block.append((item, passage))
            size += len(passage)
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: the benchmark passages it holds, with place and edits.

    Places count characters of the normalised text.  Null and empty texts, and an empty
    benchmark, give empty lists; passages shorter than ``Q`` characters are not searched.
    Passages given twice under different ids are both reported.
    """
    share = docs.sparkSession.sparkContext.broadcast
    # Each block has at most block_chars characters, plus one passage.
    blocks = [share(PassageIndex(block)) for block in passage_blocks(benchmark, item_id, item_text, block_chars)]
    return docs.withColumn("leaks", F.concat(*[_search(block)(F.col(text)) for block in blocks]))


def _search(block):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        leaks = pd.Series([block.value.find(t) for t in texts], dtype=object)
        release_memory()
        return leaks

    return search
