"""Packing of tokenised documents into training sequences of several context sizes.

Every partition packs its own documents, so nothing is shuffled.  Per buffer of
documents:

1. Full windows of the longest tier are cut from long documents.
2. Each rest goes to the tier of the smallest window that holds it.
3. Every tier packs its rests, longest first; the gap left in a window is filled
   with rests of shorter tiers, and closed by cutting the last of them.
4. Sequences are dealt to step groups, each to the group with the fewest tokens, so
   that the steps of a training run carry equal work.

Windows are full except for the last one or two of a partition.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.llm.common import releasing

TIERS = (2048, 1024, 512, 256)
BUFFER_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16
WORD_CACHE = 1 << 19
# Characters of the texts whose new words are encoded together.
GROUP_CHARS = 1 << 20
# Plain words, alone or before one of these signs, need no normalising and go straight to the merges.
SIGNS = ".,"
# Latin letters that are one character in every normal form and in lower case.
PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e]+")
PIECES = (
    "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, window long, step_group long"
)

# Characters at which Python splits words but a tokenizer may not.
OTHER_SPACES = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

Piece = tuple[int, int, int]


@cache
def load_tokenizer(path: str):
    """The tokenizer of a file, once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that lower-case, drop white space, part letters from signs and mark word ends.

    Words are kept as little-endian 32-bit ids.  Once there are ``WORD_CACHE`` of them, a
    new table starts, and only words met again move over from the last one.  New plain
    words of many texts go through the merges in one call, and the marked ends part
    their ids again.  A word in capitals or before a sign takes the ids of its plain form.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = load_tokenizer(path)
        self.merges = Tokenizer(self.tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        pieces = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(pieces.values()) + 1, bool)
        self.is_end[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.last_words: dict[str, bytes] = {}
        ends = {sign: self.tokenizer.encode(sign, add_special_tokens=False).ids for sign in ("", *SIGNS)}
        self.signs = {sign: np.array(ids, "<u4").tobytes() for sign, ids in ends.items()}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.words) > WORD_CACHE:
            self.words, self.last_words = {}, self.words
        split = [None if OTHER_SPACES.search(text) else text.split() for text in texts]
        known, last = self.words, self.last_words
        missing = set().union(*filter(None, split)).difference(known)
        again = last.keys() & missing
        known.update(zip(again, map(last.__getitem__, again)))
        self._learn(missing - again)
        for text, words in zip(texts, split):
            if words is None:
                found = self.tokenizer.encode(text, add_special_tokens=False)
                yield np.array(found.ids, "<u4").tobytes()
            else:
                yield b"".join(map(known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        plain, other = {}, []
        for word in words:
            body = word[:-1] if word[-1] in SIGNS else word
            if PLAIN.fullmatch(body):
                plain[word] = body.lower()
            else:
                other.append(word)
        letters = list(set(plain.values()).difference(self.words))
        if letters:
            (found,) = self.merges.encode_batch_fast([" ".join(letters)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self.is_end[ids]) + 1) * 4
            if len(ends) != len(letters):
                raise ValueError("the tokenizer does not mark the ends of plain words")
            pieces = map(slice, np.r_[0, ends[:-1]].tolist(), ends.tolist())
            self.words.update(zip(letters, map(ids.tobytes().__getitem__, pieces)))
        for word, body in plain.items():
            if word != body:
                self.words[word] = self.words[body] + self.signs.get(word[-1], b"")
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, "<u4").tobytes()


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS, last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of pieces (document, start, length) for documents of these lengths, and pieces left over.

    Every sequence fills a window of ``tiers`` exactly.  What no full window can be
    made of is left over; with ``last`` it is packed too, into ever smaller windows and
    one short sequence.
    """
    longest = tiers[0]
    sequences: list[list[Piece]] = []
    rests: dict[int, list[Piece]] = {tier: [] for tier in tiers}
    for doc, length in enumerate(lengths):
        full = length - length % longest
        sequences.extend([(doc, start, longest)] for start in range(0, full, longest))
        if length > full:
            tier = min(t for t in tiers if t >= length - full)
            rests[tier].append((doc, full, length - full))
    for waiting in rests.values():
        waiting.sort(key=lambda piece: piece[2])
    for place, window in enumerate(tiers):
        own = rests[window]
        shorter = [rests[t] for t in tiers[place + 1 :]]
        while own:
            sequence, gap = [own.pop()], window
            gap -= sequence[0][2]
            while gap:
                fitting = next((r for r in shorter if r and r[-1][2] <= gap), None)
                source = fitting or next((r for r in (own, *shorter) if r), None)
                if source is None:
                    break
                doc, start, length = source.pop()
                used = min(length, gap)
                sequence.append((doc, start, used))
                gap -= used
                if used < length:
                    rest = (doc, start + used, length - used)
                    home = rests[min(t for t in tiers if t >= rest[2])] if rest[2] > tiers[-1] else rests[tiers[-1]]
                    home.insert(next((i for i, p in enumerate(home) if p[2] >= rest[2]), len(home)), rest)
            if gap:
                return sequences + (_tail(sequence, tiers) if last else []), [] if last else sequence
            sequences.append(sequence)
    return sequences, []


def _tail(pieces: list[Piece], tiers: tuple[int, ...]) -> list[list[Piece]]:
    """Cut the last pieces of a partition into full smaller windows and one short sequence."""
    sequences: list[list[Piece]] = []
    left = sum(length for _, _, length in pieces)
    pieces = pieces[::-1]
    while left:
        room = next((t for t in tiers if t <= left), left)
        left -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            used = min(room, length)
            sequence.append((doc, start, used))
            room -= used
            if used < length:
                pieces.append((doc, start + used, length - used))
        sequences.append(sequence)
    return sequences


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Group of each sequence, so that groups hold nearly equal tokens: longest first, to the lightest group."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = heapq.heappop(groups)
        chosen[i] = group
        heapq.heappush(groups, (tokens + sizes[i], group))
    return chosen


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_token: int, text: str = "text", id: str = "doc_id", tiers: tuple[int, ...] = TIERS
) -> DataFrame:
    """One row per piece of a document: its id and the columns of :data:`PIECES`.

    ``tokens`` holds the piece's ids as little-endian 32-bit integers.  A document's ids
    are those of its text followed by ``end_token``, so a null or empty text gives one
    id.  ``sequence_id`` and ``step_group`` are unique over all partitions.  Ids may be
    null or repeated; each row is packed as a document of its own.
    """
    kind = dict(docs.dtypes)[id]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ending = word_tokenizer(tokenizer_path), np.array([end_token], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 33
        next_sequence = next_group = base
        ids, tokens, size = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal next_sequence, next_group
            lengths = [len(t) // 4 for t in tokens]
            sequences, _ = pack(lengths, tiers)
            sizes = [sum(p[2] for p in s) for s in sequences]
            groups = step_groups(sizes)
            rows = []
            for number, (sequence, total, group) in enumerate(zip(sequences, sizes, groups)):
                window = total if total in tiers else tiers[0]
                offset = 0
                for doc, start, length in sequence:
                    piece = tokens[doc][4 * start : 4 * (start + length)]
                    rows.append((ids[doc], start, length, piece, lengths[doc], next_sequence + number, offset, window, next_group + group))
                    offset += length
            next_sequence += len(sequences)
            next_group += max(groups, default=-1) + 1
            return pd.DataFrame(rows, columns=["id", *(c.split()[0] for c in PIECES.split(", "))])

        for batch in batches:
            for doc, body in zip(batch["id"], encoder.encode([t or "" for t in batch["text"]])):
                ids.append(doc)
                tokens.append(body + ending)
                size += len(body) // 4 + 1
                if size >= BUFFER_TOKENS:
                    yield flush()
                    ids, tokens, size = [], [], 0
        yield flush()

    columns = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return columns.mapInPandas(releasing(run), f"id {kind}, {PIECES}").withColumnRenamed("id", id)
