"""Near-duplicate groups by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are linked.  Candidates share all bits of two
out of ``distance + 2`` blocks (one of these pairs of blocks must be free of
differences).  Among candidates, distances to a table of reference fingerprints
(pivots) are compared first: by the triangle inequality, two fingerprints cannot be
closer than the largest difference of their distances to any pivot.  Only
survivors are compared bit by bit.  Each group of candidates returns one link per
member to its local root instead of all its pairs, so large groups of near copies
stay linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import release_memory, releasing, staged
from tabletally.llm.components import connected_components

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 24, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CHUNK = 1 << 14


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the ``words``-word shingles of a text; 0 without any word."""
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    starts, ends = starts[: len(tokens) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        pairs = zip(starts[i : i + CHUNK].tolist(), ends[i : i + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text, words: int):
    """Column of fingerprints of a text column, as long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        prints = pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
        release_memory()
        return prints

    return compute(text)


def block_masks(distance: int) -> list[int]:
    """Bit masks of every pair of ``distance + 2`` near-equal blocks of 64 bits, as signed longs."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def local_roots(prints: np.ndarray, distance: int) -> np.ndarray:
    """Smallest index reachable from each fingerprint of one candidate group."""
    root = np.arange(len(prints))
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    table, sorted_prints = table[order], prints[order]
    reach = np.searchsorted(table[:, 0], table[:, 0] + distance, "right")
    for i in range(len(prints) - 1):
        near = np.arange(i + 1, reach[i])
        for pivot in range(1, len(PIVOTS), 4):
            gap = np.abs(table[near, pivot : pivot + 4] - table[i, pivot : pivot + 4])
            near = near[gap.max(axis=1, initial=0) <= distance]
        near = near[np.bitwise_count(sorted_prints[near] ^ sorted_prints[i]) <= distance]
        joined = np.unique(root[np.append(order[near], order[i])])
        if len(joined) > 1:
            root[np.isin(root, joined[1:])] = joined[0]
    return root


def _link_groups(distance: int):
    """Links of each run of equal keys; rows arrive sorted, and a run may span batches."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"mask": [], "bits": [], "print": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            last = rows.iloc[-1]
            open_run = (rows["mask"] == last["mask"]) & (rows["bits"] == last["bits"])
            held = rows[open_run]
            yield _links(rows[~open_run], distance)
        yield _links(held, distance)

    return link


def _links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    masks, bits, prints = (rows[c].to_numpy(np.int64) for c in ("mask", "bits", "print"))
    new = np.ones(len(rows), bool)
    new[1:] = (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(rows))
    node, root = [], []
    for a, b in zip(start[end - start > 1].tolist(), end[end - start > 1].tolist()):
        group = prints[a:b]
        roots = local_roots(group.view(np.uint64), distance)
        member = roots != np.arange(b - a)
        node.append(group[member])
        root.append(group[roots[member]])
    return pd.DataFrame({"node": np.concatenate(node or [prints[:0]]), "root": np.concatenate(root or [prints[:0]])})


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` bits: node, root."""
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in block_masks(distance)]))
    keyed = prints.select("print", masks.alias("mask")).withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
    keyed = keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "print").select("mask", "bits", "print")
    return keyed.mapInPandas(releasing(_link_groups(distance)), "node long, root long")


def near_duplicates(
    docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = 4, distance: int = 4
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``distance``
    differing bits; null ids do not count, so a component of null ids has a null one.
    Texts without words (null, empty, white space) have fingerprint 0 and are linked
    like all others.  Repeated rows stay and share a component.
    """
    marked = staged(docs.select(F.col(id).alias("id"), fingerprints(F.col(text), words).alias("print")), "fingerprints")
    distinct = staged(marked.groupBy("print").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(members, "print").select(F.col("id").alias(id), F.col("print").alias("fingerprint"), "component_id")
