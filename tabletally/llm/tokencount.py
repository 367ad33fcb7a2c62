"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word; dynamic programming
keeps, for each end, the best score and the number of pieces of its best path.  Ties
follow the tokenizer: the path whose last piece starts first wins, and neighbouring
unknown characters count as one piece.  Pieces never cross a space, so each distinct
word is solved once.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORD_CACHE = 1 << 18


class PieceCounter:
    """Counts the pieces of texts under scored vocabulary pieces."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best path through one word."""
        scores: list[float | None] = [0.0] + [None] * len(word)
        counts = [0] * (len(word) + 1)
        unknown = [False] * (len(word) + 1)
        single = [False] * (len(word) + 1)
        done = 0

        def close(upto: int) -> None:
            nonlocal done
            while done < upto:
                done += 1
                if not single[done]:
                    score = scores[done - 1] + self.unknown
                    if scores[done] is None or score > scores[done]:
                        scores[done] = score
                        counts[done] = counts[done - 1] + (not unknown[done - 1])
                        unknown[done] = True

        for last, (length, piece_score) in self.automaton.iter(word):
            end = last + 1
            if end - 1 > done:
                close(end - 1)
            score = scores[end - length] + piece_score
            if scores[end] is None or score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
            if length == 1:
                single[end] = True
        close(len(word))
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text whose spaces are word starts; 0 for null and empty texts."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            words = words[1:]
        if len(self.words) > WORD_CACHE:
            self.words.clear()
        total, known = 0, self.words
        for word in words:
            n = known.get(word)
            if n is None:
                n = known[word] = self.count_word(SPACE + word)
            total += n
        return total


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Scored pieces of a SentencePiece model file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain]


@cache
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of a text column, as long.  The model file must exist on every executor."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model_path)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
