"""From raw documents to packed token sequences, in five stages.

Each stage is a function of (spark, docs, data_folder).  Stages before the last keep
the columns of ``docs`` and drop or shorten documents; the last returns sequences.
Inside a stage the user's columns travel in one struct, so their names may be any.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletally.llm import contamination, packing, perplexity, repeats, simhash
from tabletally.llm.common import discard, read_table, staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length and repetition rules and their language's perplexity band."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    measured = perplexity.measure(rows)
    good = staged(perplexity.judge(measured).where("kept").select("row.*"), "good-documents", "zstd")
    discard(measured)
    return good


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Each row has its own key, so that of rows without an id, or with the same one, one stays too.
    """
    keyed = staged(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "keyed-documents", "zstd")
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "row_key")
    groups = simhash.near_duplicates(keyed.select("row.text", place.alias("place")), id="place", words=4, distance=4)
    copies = groups.where("place != component_id").select("place.row_key")
    return keyed.join(copies, "row_key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur elsewhere; those left without a word go.

    A passage is any run of more than 50 words, or a string of 400 bytes, which also
    covers scripts that do not part words by spaces.  A character that a cut splits is dropped.  ``n_chars`` follows the new text.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")])
    cut = repeats.remove_repeats(docs.select(others.alias("row"), "doc_id", "text"), length=400, words=51, whole_characters=True)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    left = cut.select("row", text.alias("text")).where(F.col("text").rlike(r"\S"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = contamination.find_passages(docs.select(F.struct("*").alias("row"), "text"), read_table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_token=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage, which replaces it."""
    docs, last = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
        if last is not None:
            discard(last)
        last = docs
    return docs
