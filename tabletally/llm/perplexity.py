"""Document quality: repetition and length rules, then language-model perplexity bands.

The model of each language is a modified Kneser-Ney model of word pairs, counted over
all documents.  It grows with the corpus, so no task holds it whole.  Documents are
read in blocks; a block turns its pairs into sorted hash arrays, cut by hash range.
Each range adds up the arrays of all blocks and answers every block with the totals of
its own pairs.  The same exchange adds up what each word does as a context and as a
continuation.  Frequent pairs and words reach a range once a block.

Pairs take the most room on their way, so they go in ``PASSES`` passes, each over its
own hash ranges.  The blocks lie in buckets, and only the answers move to them.

A document is scored by what the others say: its own occurrences are taken off the
counts.  Copies still predict each other, so a second measure uses the lower order of
the model alone, which counts the different words before a word; copies add none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabletally.llm.common import discard, reading, release_memory, releasing, staged

WINDOW = 8
SYMBOL_CHARACTERS = "#*$%&|<>"
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_BYTES = 16 << 20
RANGE_WORDS = 1 << 20
PASSES = 2
KEY_BITS = 40  # within a hash range, so one key in a million meets another
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ENCODED = f"model_lang string, measures struct<{', '.join(f'{c}: long' for c in COUNTS)}>, block long, place long, words binary, stream binary, lengths binary"
SENT = "lang string, block long, hash_range long, keys binary, amounts binary"
SEEN = ["n1", "n2", "n3", "n4", "n_keys"]
TOTALS = f"lang string, block long, hash_range long, totals binary, {', '.join(f'{c} long' for c in SEEN)}"


def language_key(lang: Column) -> Column:
    """The language of a code such as ``en`` or ``en-US``, in lower case; ``und`` for null and anything else."""
    code = F.regexp_extract(F.lower(F.trim(lang)), "^([a-z]{2,3})([-_].*)?$", 1)
    return F.when(code != "", code).otherwise(F.lit("und"))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed by byte place, first the lowest byte of all; equal high bytes then take no room."""
    places = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.compress(places.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


class Block:
    """The words of some documents of one language, numbered from 1, and their pairs; 0 stands before a text."""

    def __init__(self, words: bytes, stream: bytes, lengths: bytes):
        self.words = np.concatenate((np.zeros(1, np.uint64), unpacked(words, np.uint64)))
        self.stream = unpacked(stream, np.uint32).astype(np.int64)
        self.lengths = unpacked(lengths, np.int64)
        self.previous = np.concatenate((np.zeros(1, np.int64), self.stream))[:-1]
        starts = np.cumsum(self.lengths) - self.lengths
        self.previous[starts[self.lengths > 0]] = 0
        pairs, self.at, self.counts = np.unique(self.previous * len(self.words) + self.stream, return_inverse=True, return_counts=True)
        self.before, self.after = np.divmod(pairs, len(self.words))

    def pair_keys(self) -> np.ndarray:
        keys = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.after]
        keys ^= keys >> np.uint64(32)
        return keys * np.uint64(0xD6E8FEB86659FD93)

    def in_documents(self, items: np.ndarray) -> np.ndarray:
        """For each word position, how often its item occurs in its document."""
        doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, at, counts = np.unique(doc * (items.max(initial=0) + 1) + items, return_inverse=True, return_counts=True)
        return counts[at]

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean of a value over the words of each document; NaN without words."""
        doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        sums = np.bincount(doc, values, len(self.lengths))
        return np.divide(sums, self.lengths, out=np.full(len(sums), np.nan), where=self.lengths > 0)


def discounts(seen: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, given how many pairs occur 1 to 4 times."""
    y = seen[0] / max(seen[0] + 2 * seen[1], 1)
    steps = [k - (k + 1) * y * seen[k] / max(seen[k - 1], 1) for k in (1, 2, 3)]
    return np.concatenate((np.zeros(1), np.clip(steps, 0.1, (1, 2, 3))))


def numbered(texts: list[list[bytes]]) -> dict[str, bytes]:
    """Hashes of the different words of some texts, frequent ones first, the words as numbers from 1, and the texts' lengths."""
    stream, known = pd.factorize(np.array([word for text in texts for word in text], dtype=object))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)) & ~np.uint64(0xFFFF)  # 48 bits tell words apart
    order = np.argsort(-np.bincount(stream, minlength=len(known)), kind="stable")
    number = np.empty(len(known), np.uint32)
    number[order] = np.arange(1, len(known) + 1)
    lengths = np.array([len(text) for text in texts], np.int64)
    return {"words": packed(hashes[order]), "stream": packed(number[stream]), "lengths": packed(lengths)}


def encode_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Word counts of every document and its place in a block; a block's first document carries its words.

    The columns of ``docs`` but ``text`` stay, in the struct ``row``.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    rows = docs.select(others, F.col(f"`{text}`").alias("text"), language_key(F.col(f"`{lang}`")).alias("lang"))
    added = StructType.fromDDL(ENCODED)
    kinds = [pa.string(), pa.struct([(c, pa.int64()) for c in COUNTS]), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [int(c) for c in np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1]
            for start, end in zip([0, *cuts], [*cuts, len(size)]):
                part = batch.slice(start, end - start)
                texts = [t or "" for t in part.column("text").to_pylist()]
                langs = part.column("lang").to_pylist()
                found = [{"model_lang": code, "measures": dict(zip(COUNTS, word_measures(t)))} for code, t in zip(langs, texts)]
                for code in sorted(set(langs)):
                    own = [i for i, other in enumerate(langs) if other == code]
                    for place, i in enumerate(own):
                        found[i] |= {"block": block, "place": place}
                    found[own[0]] |= numbered([texts[i].encode().split() for i in own])
                    block += 1
                columns = [pa.array([f.get(name) for f in found], kind) for name, kind in zip(added.names, kinds)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", *added.names])
                release_memory()

    return rows.mapInArrow(encode, StructType([rows.schema["row"], *added]))


def by_range(lang: str, block: int, keys: np.ndarray, amounts: list[np.ndarray], ranges: int, step: int = 1, first: int = 0) -> pd.DataFrame:
    """A block's keys in order, cut into hash ranges, with one or more amounts for each key.

    Of the ranges, every ``step``-th from ``first`` is given.
    """
    order = np.argsort(keys)
    place = (keys[order] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    short = keys[order] >> np.uint64(max(0, 64 - KEY_BITS - ranges.bit_length()))
    found, starts = np.unique(place, return_index=True)
    rows = []
    for hash_range, part, own in zip(found, np.split(order, starts[1:]), np.split(short, starts[1:])):
        if hash_range % step == first:
            gaps = np.diff(own, prepend=np.uint64(0))
            values = np.concatenate([a[part] for a in amounts]).astype(np.int64)
            rows.append((lang, block, int(hash_range), packed(gaps), packed(values)))
    return pd.DataFrame(rows, columns=["lang", "block", "hash_range", "keys", "amounts"])


def add_up(group: pd.DataFrame) -> pd.DataFrame:
    """Answer every block of a hash range for its keys: 1 if it is the first to hold the key, else 0, then the total of each amount.

    The first row also tells how many keys have a first amount of 1 to 4, and how many there are.
    """
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in group["keys"]]
    amounts = np.concatenate([unpacked(a, np.int64).reshape(-1, len(k)) for a, k in zip(group["amounts"], keys)], axis=1)
    known, holder, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.stack([np.bincount(at, amount).astype(np.int64) for amount in amounts])
    is_first = np.zeros((1, len(at)), np.int64)
    is_first[0, holder] = 1
    answers = np.split(np.concatenate((is_first, totals[:, at])), np.cumsum([len(k) for k in keys])[:-1], axis=1)
    result = group[["lang", "block", "hash_range"]].assign(totals=[packed(a.ravel()) for a in answers])
    first = np.arange(len(group)) == 0
    return result.assign(**dict(zip(SEEN, [first * int(n) for n in (*[(totals[0] == k).sum() for k in (1, 2, 3, 4)], len(known))])))


def read_totals(answers: pd.DataFrame, kind: str, n_totals: int, keys: np.ndarray) -> np.ndarray:
    """What came back for a block's ``keys``, one row per number of :func:`add_up`."""
    parts = answers[answers["kind"] == kind].sort_values("hash_range")
    ordered = np.concatenate([unpacked(t, np.int64).reshape(n_totals, -1) for t in parts["totals"]], axis=1)
    totals = np.empty_like(ordered)
    totals[:, np.argsort(keys)] = ordered
    return totals


def word_roles(blocks: pd.DataFrame, answers: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """A block's part in what each word does: different words before it, words after it, and different pairs it begins.

    Those pairs are told apart by whether they occur once, twice or more.  A pair of many
    blocks counts in the first.
    """
    own = blocks.iloc[0]
    block = Block(own["words"], own["stream"], own["lengths"])
    if not len(block.stream):
        return pd.DataFrame(columns=["lang", "block", "hash_range", "keys", "amounts"])
    is_first, total = read_totals(answers, "pairs", 2, block.pair_keys())
    n = len(block.words)
    begins = [np.bincount(block.before, is_first * (np.minimum(total, 3) == k), n) for k in (1, 2, 3)]
    amounts = [np.bincount(block.after, is_first, n), np.bincount(block.before, block.counts, n), *begins]
    return by_range(own["lang"], own["block"], block.words, amounts, ranges)


def score_block(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Bits per word of each document of a block, under word pairs and under the lower order alone."""
    own = blocks.iloc[0]
    block = Block(own["words"], own["stream"], own["lengths"])
    result = pd.DataFrame({"block": own["block"], "place": np.arange(len(block.lengths))})
    if not len(block.stream):
        return result.assign(pair_bits=np.nan, word_bits=np.nan)
    taken_off = discounts(own["seen"])
    _, total = read_totals(answers, "pairs", 2, block.pair_keys())
    _, befores, followers, *begins = read_totals(answers, "words", 6, block.words)
    cut = taken_off[1:] @ np.array(begins)
    lower = befores[block.stream] / own["seen"][4]
    others = total[block.at] - block.in_documents(block.at)
    context = followers[block.previous] - block.in_documents(block.previous)
    left = np.where(context > 0, (cut / np.maximum(followers, 1))[block.previous], 1.0)
    pairs = others - taken_off[np.clip(others, 0, 3)]
    p = np.maximum(pairs, 0) / np.maximum(context, 1) + left * lower
    return result.assign(pair_bits=block.means(-np.log2(p)), word_bits=block.means(-np.log2(lower)))


def word_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbol characters, repeated lines and words in repeated 8-word windows."""
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOL_CHARACTERS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated_lines = len(lines) - len(set(lines))
    repeated = 0
    if len(words) > WINDOW:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        count = len(words) - WINDOW + 1
        keys = codes[:count].copy()
        for k in range(1, WINDOW):
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys += codes[k : k + count]
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            edges = np.zeros(len(words) + 1, np.int64)
            hits = np.flatnonzero(np.isin(keys, twice))
            edges[hits] += 1
            edges[hits + WINDOW] -= 1
            repeated = int((np.cumsum(edges) > 0).sum())
    return len(words), chars, symbols, repeated_lines, repeated


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Word counts and bits per word of every row of ``docs``: ``model_lang``, ``measures``, ``pair_bits``, ``word_bits``.

    The text itself is left out of the result, and columns with the names of added ones
    are replaced.  The model is counted over all of ``docs``.  Texts without words, null
    included, have no bits.  The result reads a stored table of all words, which goes with
    ``discard`` once the result is no longer needed.
    """
    added = ["model_lang", "measures", "pair_bits", "word_bits"]
    encoded = staged(encode_words(docs, text, lang), "encoded-documents", "zstd", bucketed_by="block")
    ranges = 1 + (encoded.agg(F.sum("measures.n_words")).first()[0] or 0) // RANGE_WORDS
    blocks = encoded.where("words is not null").select(F.col("model_lang").alias("lang"), "block", "words", "stream", "lengths")

    def send_pairs(first: int):
        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    block = Block(row.words, row.stream, row.lengths)
                    if len(block.stream):
                        yield by_range(row.lang, row.block, block.pair_keys(), [block.counts], ranges, PASSES, first)

        return blocks.mapInPandas(releasing(send), SENT)

    def answered(sent: DataFrame, kind: str) -> DataFrame:
        totals = staged(sent.groupBy("lang", "hash_range").applyInPandas(add_up, TOTALS), f"{kind}-totals", "zstd")
        return reading(totals.withColumn("kind", F.lit(kind)), totals)

    pairs = [answered(send_pairs(first), "pairs") for first in range(min(PASSES, ranges))]
    totals = reduce(DataFrame.unionByName, pairs)
    # One row per language code, at most 26**2 + 26**3 + 1.
    seen = F.broadcast(totals.groupBy("lang").agg(F.array(*[F.sum(c) for c in SEEN]).alias("seen")))
    with_seen = blocks.join(seen, "lang", "left").groupBy("block")

    def answers(table: DataFrame):
        return with_seen.cogroup(table.select("block", "kind", "hash_range", "totals").groupBy("block"))

    words = answered(answers(totals).applyInPandas(lambda own, found: word_roles(own, found, ranges), SENT), "words")
    scores = staged(answers(totals.unionByName(words)).applyInPandas(score_block, "block long, place long, pair_bits double, word_bits double"), "document-bits")
    discard(*pairs, words)
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in (text, *added)]
    bits = [F.nanvl(c, F.lit(None)).alias(c) for c in added[2:]]
    return reading(encoded.join(scores, ["block", "place"]).select(*kept, *added[:2], *bits), encoded)


def judge(measured: DataFrame, spread: float = 6.0, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the bands ``low``, ``high`` and ``pair_high`` to measured documents.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` percent of
    them in repeated windows.  The rest is kept if its bits per word lie near those of its
    language: at most ``spread`` times as far from the median as the quartile on that side,
    and farther in texts shorter than the median one, whose means vary more.  Word pairs
    have an upper limit only, because copies of a document lower their bits.
    """
    n, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    measured = measured.withColumn("base_failed", (n < min_words) | (100 * repeated > max_repeated * n))
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(name) for c, name in (("word_bits", "words"), ("pair_bits", "pairs"))]
    typical = measured.where("not base_failed").groupBy("model_lang").agg(F.percentile_approx(n, 0.5, 1000).alias("length"), *quartiles)
    # One row per language code, at most 26**2 + 26**3 + 1.
    typical = F.broadcast(typical.select("model_lang", F.struct("length", "words", "pairs").alias("typical")))
    room = spread * F.greatest(F.lit(1.0), F.sqrt(F.col("typical.length") / F.nullif(n, F.lit(0))))

    def limit(bits: str, quartile: int) -> Column:
        middle = F.col(f"typical.{bits}")[1]
        return middle + room * (F.col(f"typical.{bits}")[quartile] - middle)

    judged = measured.join(typical, "model_lang", "left")
    judged = judged.withColumns({"low": limit("words", 0), "high": limit("words", 2), "pair_high": limit("pairs", 2)}).drop("typical")
    inside = F.col("word_bits").between(F.col("low"), F.col("high")) & (F.col("pair_bits") <= F.col("pair_high"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
