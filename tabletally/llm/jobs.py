"""Ready-to-run text jobs: each takes (spark, data_folder) and reads its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletally.llm import chat, contamination, divergence, packing, perplexity, repeats, simhash, tokencount, toxicity, warc
from tabletally.llm.common import read_table


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats of 400 bytes, and the hash of what is kept."""
    docs = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, words=4, distance=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether rules and perplexity bands keep it."""
    judged = perplexity.judge(perplexity.measure(read_table(spark, folder, "documents").select("doc_id", "text", "lang")))
    counts = [f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "word_bits", "low", "high", "pair_bits", "pair_high")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of up to 2048 tokens, with a checksum of their ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_token=1)
    places = ["doc_tokens", "sequence_id", "offset", "window", "step_group"]
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), *places)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").cast("long").alias("item_id"), "leak.start", "leak.end", "leak.edits"
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read every capture back through the index."""
    pages = read_table(spark, folder, "pages")
    index = warc.build_index(warc.write_archives(pages))
    wanted = pages.select(warc.url_key(F.col("url")).alias("url_key"), "page_id")
    return warc.read_captures(warc.find_captures(index, wanted))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classifier = toxicity.fit_classifier(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.with_scores(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = read_table(spark, folder, "documents")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", tokencount.token_count(F.col("text"), model).alias("n_tokens"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that set each source off."""
    return divergence.source_divergence(read_table(spark, folder, "documents").select("lang", "source", "text"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as training windows, then read every conversation back: sizes and hashes of what they hold."""
    read = chat.read_turns(chat.chat_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    part = F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned"))
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
