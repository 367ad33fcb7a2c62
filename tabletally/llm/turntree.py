"""The tree of shared beginnings of conversations, and what storing each once would save.

A node is a sequence of first turns that at least one conversation starts with.
Conversations are range-partitioned by their sequence of turn ids, so that those which
start alike are neighbours, and every task works through slices of bounded size:

1. Turn ids become a padded matrix, one row per conversation, in sorted order.
2. Where a column differs from the row above, that node and all deeper ones start
   anew: an OR accumulated along the row marks the starts of nodes at every depth.
3. Sums and minima between starts give each depth's nodes.

Only nodes above the first and the last row of a slice can reach into another slice.
They are stored as lines from the root down, and a few windows over these short lines
put them together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletally.llm.common import releasing, staged

# Characters of a turn id, and cells of a slice's matrix.
ID = 32
CELLS = 1 << 21
NODES = (
    "slice long, line int, depth long, key string, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, ends string, shared boolean"
)
COLUMNS = [c.split()[0] for c in NODES.split(", ")]
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, words)``: each conversation's turn ids in a row, and the number of words per turn.

    A turn's id is half a SHA-256 of its role and text; texts go no further.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select("conv_id", F.struct("turn", F.substring(F.sha2(said, 256), 1, ID).alias("id"), words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    own = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.array_join(F.transform("turns", lambda t: t.id), "")
    return own.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t.words).alias("words"))


def slice_nodes(ids: np.ndarray, paths: list[str], words: list[np.ndarray], number: int = 0) -> pd.DataFrame:
    """All nodes of some conversations, as in :data:`NODES`.

    Nodes that may reach into another slice are ``shared``.  They are counted without
    each other, stand on line 0 (above the first row) or 1 (above the last), and hold
    the ids of conversations that end there; ``line`` of any other node names the line of its parent.
    """
    lengths = np.array([len(p) // ID for p in paths])
    depth = int(lengths.max())
    filled = np.arange(depth) < lengths[:, None]
    turns = np.zeros((len(ids), depth), np.int32)
    counts = np.zeros((len(ids), depth), np.int64)
    if depth:
        turns[filled] = np.unique(np.frombuffer("".join(paths).encode(), f"S{ID}"), return_inverse=True)[1] + 1
        counts[filled] = np.concatenate(words)
    # Padding sorts first, so a conversation stands before those that go on from it.
    order = np.lexsort((ids, *turns.T[::-1]))
    ids, turns, counts, lengths = ids[order], turns[order], counts[order], lengths[order]
    changed = np.ones(turns.shape, bool)
    changed[1:] = turns[1:] != turns[:-1]
    starts = np.logical_or.accumulate(changed, axis=1)
    first_path, last_path = paths[order[0]], paths[order[-1]]

    levels = []
    above = np.zeros(1, np.int64)
    for d in range(depth + 1):
        rows = np.flatnonzero(lengths >= d)
        at = np.flatnonzero(starts[rows, d - 1]) if d else np.zeros(1, np.int64)
        level = {
            "row": rows[at],
            "parent": np.searchsorted(above, rows[at], "right") - 1,
            "n_convs": np.diff(np.r_[at, len(rows)]),
            "conv_id": np.minimum.reduceat(ids[rows], at),
            "ends": np.add.reduceat((lengths[rows] == d).astype(np.int64), at),
            "words": counts[rows[at], d - 1] if d else np.zeros(1, np.int64),
            "line": np.full(len(at), -1),
        }
        if lengths[-1] >= d:
            level["line"][-1] = 1
        if lengths[0] >= d:
            level["line"][0] = 0
        levels.append(level)
        above = level["row"]

    for d in range(depth, -1, -1):
        level, alone = levels[d], levels[d]["line"] < 0
        below = levels[d + 1] if d < depth else None
        kids, leaves, saved = np.zeros((3, len(alone)), np.int64)
        if below is not None:
            np.add.at(kids, below["parent"], below["line"] < 0)
            np.add.at(leaves, below["parent"], below["n_leaves"])
            np.add.at(saved, below["parent"], below["saved_tokens"])
        level["n_children"] = kids
        level["n_leaves"] = leaves + (alone & (kids == 0))
        level["saved_tokens"] = saved + alone * (level["n_convs"] - 1) * level["words"]

    parts = []
    for d, level in enumerate(levels):
        alone = np.flatnonzero(level["line"] < 0)
        if len(alone):
            up, parent = levels[d - 1], level["parent"][alone]
            line = up["line"][parent]
            part = {c: level[c][alone] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")}
            ends = [_ends_hash(ids[r : r + n]) for r, n in zip(level["row"][alone], level["ends"][alone])]
            parent_id = pd.array(up["conv_id"][parent], "Int64")
            parent_id[line >= 0] = pd.NA
            parts.append(pd.DataFrame(part | {"depth": d, "line": line, "parent_conv_id": parent_id, "ends": ends, "shared": False, "key": None}))
    for line, path in enumerate((first_path, last_path)):
        digest, rows = hashlib.sha256(), []
        for d in range(len(path) // ID + 1):
            digest.update(path[(d - 1) * ID : d * ID].encode() if d else b"")
            level, node = levels[d], -line
            row = {"depth": d, "key": digest.hexdigest()[:ID], "words": level["words"][node], "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
            if level["line"][node] == line:  # otherwise line 0 holds the counts
                row |= {c: level[c][node] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}
                start, n = level["row"][node], level["ends"][node]
                row["ends"] = ",".join(map(str, ids[start : start + n].tolist())) if n else None
            rows.append(row)
        parts.append(pd.DataFrame(rows).assign(line=line, shared=True))
    found = pd.concat(parts, ignore_index=True).assign(slice=number).reindex(columns=COLUMNS)
    return found.astype({"conv_id": "Int64", "parent_conv_id": "Int64"}).astype({"ends": object, "key": object})


def _ends_hash(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest() if len(ids) else NO_ENDS


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of neighbouring conversations, a slice at a time."""
    number = TaskContext.get().partitionId() << 33
    ids, paths, words, longest = [], [], [], 0
    for batch in batches:
        for conv_id, path, own in zip(batch["conv_id"], batch["path"], batch["words"]):
            width = max(longest, len(path) // ID)
            if ids and (len(ids) + 1) * (width + 1) > CELLS:
                yield slice_nodes(np.array(ids), paths, words, number)
                number += 1
                ids, paths, words, width = [], [], [], len(path) // ID
            longest = width
            ids.append(conv_id)
            paths.append(path)
            words.append(own)
    if ids:
        yield slice_nodes(np.array(ids), paths, words, number)


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash per key over its rows of text, which arrive in order; only one row is held at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, text in zip(batch["key"], batch["ends"]):
            if k == key:
                digest.update(b"," + text.encode())
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = k, hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: a distinct sequence of first turns, down from the empty one.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    ``conv_id`` of further ones, so that those without turns count too.  Columns:

    * ``conv_id``: the smallest id among the conversations that start with the sequence,
      ``depth``: its number of turns, ``parent_conv_id``: ``conv_id`` of the node above;
    * ``n_convs``: how many conversations start with it, ``n_children``: nodes right below;
    * ``n_leaves``: nodes of its subtree with nothing below, ``saved_tokens``: words that
      need not be stored or computed again if each node of the subtree is kept once;
    * ``ends_sha256``: hash of the comma-joined ids of the conversations that end here.

    Null roles and texts are empty; null turn numbers come first; repeated rows are turns
    of their own, and rows with equal turn numbers take the order of their ids.  Other
    columns are ignored.  Without conversations there is no node.
    """
    paths = staged(turn_paths(turns, conversations), "turn-paths")
    near = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = staged(near.mapInPandas(releasing(_slices), NODES), "nodes")

    # Lines hold as many rows as their conversation has turns, and there are two per slice.
    same = Window.partitionBy("key")
    down = Window.partitionBy("slice", "line").orderBy("depth")
    up = Window.partitionBy("slice", "line").orderBy(F.desc("depth"))
    lines = nodes.where("shared").select(
        "*",
        (F.row_number().over(same.orderBy("slice", "line")) == 1).alias("counts"),
        F.sum("n_convs").over(same).alias("members"),
        F.min("conv_id").over(same).alias("smallest"),
    )
    child = F.coalesce(F.lead("counts").over(down).cast("long"), F.lit(0))
    lines = lines.select("*", F.lag("smallest").over(down).alias("parent"), (F.col("n_children") + child).alias("kids"))
    lines = lines.withColumn("kids", F.sum("kids").over(same))
    # Each shared node adds its own part once, on one line, to every node above it.
    leaf = F.when(F.col("counts") & (F.col("kids") == 0), 1).otherwise(0)
    saved = F.when(F.col("counts"), (F.col("members") - 1) * F.col("words")).otherwise(0)
    lines = lines.withColumn("leaves", F.sum(leaf).over(up)).withColumn("saved", F.sum(saved).over(up))
    lines = staged(lines, "lines")
    joined = lines.groupBy("key").agg(
        F.min("smallest").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent_conv_id"),
        F.min("members").alias("n_convs"),
        F.min("kids").alias("n_children"),
        F.sum(F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
    )
    ends = lines.where("ends is not null").select("key", "slice", "ends").repartition("key").sortWithinPartitions("key", "slice")
    ends = ends.select("key", "ends").mapInPandas(_hash_ends, "key string, ends_sha256 string")
    joined = joined.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    inner = nodes.where("not shared").withColumnRenamed("ends", "ends_sha256")
    parents = lines.select("slice", "line", (F.col("depth") + 1).alias("depth"), F.col("smallest").alias("parent"))
    inner = inner.join(parents, ["slice", "line", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return joined.select(*RESULT).unionByName(inner.select(*RESULT))
