"""Toxicity scores from a linear classifier that does not react to identity terms.

Training swaps the identity terms of labelled texts (one religion for another, say)
and penalises the square of the change in score.  Terms that merely go along with
toxic texts thus lose their weight, and neutral mentions of a group stay neutral.

Features are words and word beginnings that occur in a text, hashed.  The classifier
is fitted on a bounded sample of labelled rows; all texts are scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

# Groups of terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
)
SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
FEATURE_BITS = 20
BEGINNINGS = (4, 5, 6)
SAMPLE_PER_LABEL = 4000
# Weights of the ridge penalty to choose from, strongest first.
RIDGES = (1e-2, 1e-3, 1e-4, 1e-5)
WORD_CACHE = 1 << 18
EDGES = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> list[int]:
    """Hashes of a word and its beginnings."""
    word = EDGES.sub("", word.lower())
    parts = [word + "$"] + [word[:n] for n in BEGINNINGS if len(word) >= n] if word else []
    return [xxh32_intdigest(part) >> (32 - FEATURE_BITS) for part in parts]


def text_features(text: str | None, swap: bool = False) -> np.ndarray | None:
    """Distinct features of a text; with ``swap`` those after its identity terms are swapped, None without such terms."""
    words = set((text or "").split())
    if swap:
        swapped = {SWAP.get(EDGES.sub("", w.lower()), w) for w in words}
        if swapped == words:
            return None
        words = swapped
    return np.unique(np.array([f for w in words for f in word_features(w)], np.int32))


class Classifier:
    """Logistic regression over the few features that go along with either label."""

    def __init__(self, penalty: float = 10.0, ridge: float = RIDGES[0], steps: int = 600, min_z: float = 5.0):
        self.penalty, self.ridge, self.steps, self.min_z = penalty, ridge, steps, min_z
        self.weights: dict[int, float] = {}
        self.bias = 0.0

    def fit(self, texts: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, prior: float) -> Classifier:
        """``prior`` is the share of label 1 outside the sample."""
        size, positive = 1 << FEATURE_BITS, labels == 1
        sides = [np.bincount(np.concatenate([t for t, p in zip(texts, positive) if p == side] or [np.zeros(0, np.int32)]), minlength=size) for side in (True, False)]
        n1, n0 = max(1, positive.sum()), max(1, (~positive).sum())
        p1, p0, p = sides[0] / n1, sides[1] / n0, (sides[0] + sides[1]) / (n1 + n0)
        z = np.abs(p1 - p0) / np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / n1 + 1 / n0))
        chosen = np.flatnonzero(z > self.min_z)
        row, column = self._present(texts, chosen)
        # A swap takes away the features of the old terms and adds those of the new ones.
        swapped_row, swapped_column = self._present(swapped, chosen)
        gap_row, gap_column = np.append(row, swapped_row), np.append(column, swapped_column)
        sign = np.repeat([-1.0, 1.0], [len(row), len(swapped_row)])
        w, b = np.zeros(len(chosen)), 0.0
        weight = np.where(positive, prior / n1, (1 - prior) / n0)
        moments = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
        for step in range(1, self.steps + 1):
            scores = np.bincount(row, w[column], len(texts)) + b
            error = weight * (1 / (1 + np.exp(-scores)) - labels)
            change = np.bincount(gap_row, sign * w[gap_column], len(texts))
            slope = np.bincount(column, error[row], len(chosen)) + self.ridge * w
            slope += 2 * self.penalty / len(texts) * np.bincount(gap_column, sign * change[gap_row], len(chosen))
            slope = np.append(slope, error.sum())
            moments[0][:] = 0.9 * moments[0] + 0.1 * slope
            moments[1][:] = 0.99 * moments[1] + 0.01 * slope**2
            move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            w, b = w - move[:-1], b - move[-1]
        self.weights, self.bias = dict(zip(chosen.tolist(), w.tolist())), float(b)
        return self

    @staticmethod
    def _present(texts: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and feature number of every chosen feature in the texts."""
        features = np.concatenate([np.zeros(0, np.int32), *texts])
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        keep = np.isin(features, chosen)
        return row[keep], np.searchsorted(chosen, features[keep])

    def loss(self, texts: list[np.ndarray], labels: np.ndarray, prior: float) -> float:
        """Mean log loss over the features of ``texts``, each label weighed as in :meth:`fit`."""
        scores = np.array([self.bias + sum(self.weights.get(f, 0.0) for f in t.tolist()) for t in texts])
        losses = np.logaddexp(0, np.where(labels == 1, -scores, scores))
        return sum(share * losses[labels == side].mean() for side, share in ((1, prior), (0, 1 - prior)))

    def score_all(self, texts: Iterator[str | None]) -> Iterator[float]:
        """Probability of label 1 for each text."""
        known: dict[str, tuple[int, ...]] = {}
        for text in texts:
            if len(known) > WORD_CACHE:
                known.clear()
            present: set[int] = set()
            for word in set((text or "").split()):
                features = known.get(word)
                if features is None:
                    features = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if features:
                    present.update(features)
            yield float(1 / (1 + np.exp(-(self.bias + sum(self.weights[f] for f in present)))))


def choose_ridge(texts: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, part: np.ndarray, prior: float) -> float:
    """The ridge penalty that does best on the labelled rows of part 0 when fitted on all others.

    Of equal ones the strongest is taken, also where a part lacks one of the labels.
    """
    test = part == 0
    if len(set(labels[test])) < 2 or len(set(labels[~test])) < 2:
        return RIDGES[0]
    known, unseen = np.flatnonzero(~test), np.flatnonzero(test)

    def loss(ridge: float) -> float:
        fitted = Classifier(ridge=ridge).fit([texts[i] for i in known], [swapped[i] for i in known], labels[known], prior)
        return fitted.loss([texts[i] for i in unseen], labels[unseen], prior)

    return min(RIDGES, key=loss)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = SAMPLE_PER_LABEL
) -> Classifier:
    """Fit on at most ``per_label`` rows of each label, chosen by a hash of the id.

    The strength of the ridge penalty is chosen on a fifth of these rows.  Rows without a
    label of 0 or 1 do not count.  Without any labelled row, every text
    scores 0.5.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    totals = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    if not totals:
        return Classifier()
    sides = [usable.where(F.col("label") == side).orderBy(F.xxhash64("id"), "id").limit(per_label) for side in (0, 1)]
    # At most 2 * per_label rows of an id and a label.
    sample = F.broadcast(sides[0].unionByName(sides[1]))

    @F.pandas_udf("plain array<int>, swapped array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"plain": [text_features(t) for t in texts], "swapped": [text_features(t, swap=True) for t in texts]})

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(sample, "id")
    part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(5)).alias("part")
    found = rows.select("label", part, features("text").alias("f")).select("label", "part", "f.*").toPandas()
    plain = [np.asarray(f, np.int32) for f in found["plain"]]
    swapped = [p if s is None else np.asarray(s, np.int32) for p, s in zip(plain, found["swapped"])]
    marks, prior = found["label"].to_numpy(np.float32), totals.get(1, 0) / sum(totals.values())
    ridge = choose_ridge(plain, swapped, marks, found["part"].to_numpy(), prior)
    return Classifier(ridge=ridge).fit(plain, swapped, marks, prior)


def with_scores(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row; null and empty texts get the score of no features."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.score_all(texts)), dtype="float64")

    return docs.withColumn("score", score(F.col(text)))
