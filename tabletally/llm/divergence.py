"""How the vocabulary of each source differs from that of its language.

Splitting text into terms is the costly step, and most words occur again and again.
So texts are only cut at white space at first, each distinct chunk of the whole table is
split into terms once, and its terms go back to the documents that hold the chunk:

1. Documents are taken in blocks of bounded size.  A block numbers its distinct
   chunks; every document keeps the numbers and counts of its own.  The chunks are
   packed by a hash, one row per hash bucket, as rows of single words would take
   several times the space.
2. Equal chunks of all blocks meet in their bucket, where each is split into terms once.
3. The terms return to their blocks, which count documents and occurrences per term.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletally.llm.common import discard, releasing, staged

# Runs of letters: ASCII letters and everything outside ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
BLOCK_BYTES = 1 << 24
BUCKETS = 1 << 10
# Cells of the table of terms and sources that a task compares at a time.
CELLS = 1 << 21
SHARES = 1_000_000_000
BLOCKS = "block long, lang string, source string, places binary, counts binary, bucket int, first int, chunks string"
TERMS = "lang string, source string, term string, docs long, occurrences long"


def count_chunks(docs: DataFrame) -> DataFrame:
    """One row per document and one per bucket of a block's chunks, as in :data:`BLOCKS`.

    Chunks hold no space, so those of a bucket are joined by spaces; they are numbered from ``first``.
    """
    columns = [c.split()[0] for c in BLOCKS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 33

        def closed() -> Iterator[pd.DataFrame]:
            chunks = list(numbers)
            buckets = np.fromiter(map(crc32, chunks), np.int64, len(chunks)) % BUCKETS
            order = np.argsort(buckets, kind="stable")
            place = np.empty(len(chunks), "<u4")
            place[order] = np.arange(len(chunks))
            places = [place[own].tobytes() for own in held]
            docs = pd.DataFrame({"lang": langs, "source": sources, "places": places, "counts": counts})
            yield docs.assign(block=block, bucket=None, first=None, chunks=None)[columns]
            present, firsts = np.unique(buckets[order], return_index=True)
            ends = np.r_[firsts[1:], len(chunks)]
            packed = [b" ".join([chunks[i] for i in order[a:b]]).decode() for a, b in zip(firsts, ends)]
            words = pd.DataFrame({"bucket": present, "first": firsts, "chunks": packed})
            yield words.assign(block=block, lang=None, source=None, places=None, counts=None)[columns]

        langs, sources, held, counts, numbers, size = [], [], [], [], defaultdict(count().__next__), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                data = text.encode()
                # Bytes split at ASCII white space only; other spaces may be part of a term.
                found = Counter(data.split())
                langs.append(lang)
                sources.append(source)
                held.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), "<u4", len(found)).tobytes())
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield from closed()
                    block += 1
                    langs, sources, held, counts, numbers, size = [], [], [], [], defaultdict(count().__next__), 0
        if held:
            yield from closed()

    return docs.mapInPandas(releasing(run), BLOCKS)


def split_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The terms of each chunk, joined by commas, in place of the chunk; rows come bucket by bucket."""
    bucket, known = None, {}
    for batch in batches:
        found = []
        for own, chunks in zip(batch["bucket"], batch["chunks"]):
            if own != bucket:
                bucket, known = own, {}
            chunks = chunks.split(" ")
            for chunk in chunks:
                if chunk not in known:
                    known[chunk] = ",".join(TERM.findall(chunk.translate(LOWER)))
            found.append(" ".join([known[chunk] for chunk in chunks]))
        yield pd.DataFrame({"block": batch["block"], "first": batch["first"], "terms": found})


def count_terms(docs: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    """Documents and occurrences of each term per language and source, for one block."""
    names = [c.split()[0] for c in TERMS.split(", ")]
    nothing = pd.DataFrame({n: [] for n in names}).astype({"docs": "int64", "occurrences": "int64"})
    by_place = " ".join(terms.sort_values("first")["terms"]).split(" ")
    lengths = np.array([t.count(",") + 1 if t else 0 for t in by_place])
    if not lengths.any():
        return nothing
    codes, words = pd.factorize(np.array(",".join([t for t in by_place if t]).split(","), object))
    firsts = np.cumsum(lengths) - lengths
    places = np.frombuffer(b"".join(docs["places"]), "<u4")
    # One entry per document, chunk and term of the chunk.
    times = lengths[places]
    entry = np.repeat(np.arange(len(places), dtype=np.int32), times)
    nth = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
    term = codes[firsts[places[entry]] + nth]
    del places, times, nth
    doc = np.repeat(np.arange(len(docs)), docs["places"].map(len).to_numpy() // 4)[entry]
    # Groups are numbered as they first appear.
    group = docs.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
    keys = docs[["lang", "source"]].drop_duplicates().to_numpy()
    # Group, term and document in one number.
    key = (group[doc] * len(words) + term) * len(docs) + doc
    del term, doc
    order = np.argsort(key)
    key = key[order]
    counts = np.frombuffer(b"".join(docs["counts"]), "<u4")[entry[order]].astype(np.int64)
    del entry, order
    new_doc = np.r_[True, key[1:] != key[:-1]]
    key //= len(docs)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    group, term = np.divmod(key[starts], len(words))
    found = (*keys[group].T, words[term], np.add.reduceat(new_doc.astype(np.int64), starts), np.add.reduceat(counts, starts))
    return pd.DataFrame(dict(zip(names, found)))


def term_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of every term per block as in :data:`TERMS`, and a number for each source of a language, also without terms."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    blocks = staged(count_chunks(texts), "chunks", "zstd")
    counted = blocks.where("places is not null").select("block", "lang", "source", "places", "counts")
    numbers = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    numbered = staged(counted.select("lang", "source").distinct().withColumn("number", numbers), "sources")
    packed = blocks.where("chunks is not null").select(F.col("block").alias("block"), "bucket", "first", "chunks")
    met = packed.repartition("bucket").sortWithinPartitions("bucket")
    terms = met.mapInPandas(releasing(split_chunks), "block long, first int, terms string")
    per_block = staged(counted.groupBy("block").cogroup(terms.groupBy("block")).applyInPandas(count_terms, TERMS), "block-terms")
    discard(blocks)
    return per_block, numbered


def share(occurrences: Column, total: Column) -> Column:
    """One more than the billionths that a smoothed count has in the smoothed total; exact."""
    return F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * (occurrences + 2).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def shares(occurrences: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """:func:`share` for whole numbers in numpy, by long division, as the product may not fit."""
    left, found = occurrences + 2, np.zeros_like(occurrences)
    for _ in range(3):
        left = left * 1000
        found = found * 1000 + left // totals
        left = left % totals
    return found + 1


def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums of the divergence of every two sources of a language, over the terms of a task."""
    for batch in batches:
        langs = batch["lang"].to_pandas().to_numpy()
        for lang in pd.unique(langs):
            rows = batch.filter(pa.array(langs == lang))
            totals = rows["totals"][0].values.to_numpy()
            n, step = len(totals), max(1, CELLS // len(totals))
            sums = np.zeros((n, n), np.int64)
            for start in range(0, rows.num_rows, step):
                lists = rows["counts"].slice(start, step)
                held = lists.flatten()
                table = np.zeros((len(lists), n), np.int64)
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                table[row, held.field("number").to_numpy()] = held.field("occurrences").to_numpy()
                p = shares(table, totals)
                for a in range(n - 1):
                    gap = p[:, a + 1 :] - p[:, a : a + 1]
                    sums[a, a + 1 :] += (gap * gap // (p[:, a + 1 :] + p[:, a : a + 1])).sum(0)
            a, b = np.triu_indices(n, 1)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(sums[a, b])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far sources of a language lie apart, and by which terms.

    A language keeps the terms found in at least ``min_docs`` of its documents.  With p
    and q the smoothed shares of a term in two texts, in billionths, the term adds
    (p - q)² / (p + q).  Part ``pair`` compares a source with each other source of its
    language over all kept terms; part ``term`` lists the ``top`` terms that a source uses
    more than its language does.  All arithmetic is in whole numbers.

    Null texts, languages and sources count as empty ones.  A source without terms is
    compared too; where a language keeps no term, all values are 0.  Other columns are
    ignored, repeated rows are documents of their own, and an empty table gives no rows.
    """
    per_block, numbered = term_counts(docs)
    # Blocks have summed up their documents, so both sums below share one shuffle.
    together = per_block.join(numbered, ["lang", "source"]).drop("source").repartition("lang", "term")
    totals = together.groupBy("lang", "term", "number").agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"))
    # At most one entry per source in each list.
    kept = totals.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"),
        F.sum("occurrences").alias("in_lang"),
        F.collect_list(F.struct("number", "occurrences")).alias("counts"),
    )
    kept = staged(kept.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    discard(per_block)
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("n_lang"))
    sizes = kept.select("lang", F.inline("counts")).groupBy("lang", "number").agg(F.sum("occurrences").alias("n"))
    smoothed = F.coalesce("n", F.lit(0)) + 2 * F.col("n_terms")
    sized = numbered.join(sizes, ["lang", "number"], "left").join(languages, "lang").groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("number", smoothed.alias("total")))), lambda x: x.total).alias("totals"),
        F.first(F.col("n_lang") + 2 * F.col("n_terms")).alias("lang_total"),
    )
    table = kept.join(sized, "lang")

    sums = table.select("lang", "counts", "totals").mapInArrow(pair_sums, "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = numbered.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = numbered.withColumnRenamed("number", "a").join(others, "lang").where("a != b")
    pairs = pairs.join(both, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = table.select("lang", "term", "in_lang", "lang_total", "totals", F.inline("counts"))
    p = share(F.col("occurrences"), F.element_at("totals", F.col("number") + 1))
    used = used.select("lang", "number", "term", p.alias("p"), share(F.col("in_lang"), F.col("lang_total")).alias("q")).where("p > q")
    value = F.expr("(p - q) * (p - q) div (p + q)")
    terms = ranked(used.select("lang", "number", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")), "number")
    terms = terms.where(F.col("rank") <= top).join(numbered, ["lang", "number"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(pairs, "source").select(*columns).unionByName(terms.select(*columns))


def ranked(rows: DataFrame, source: str) -> DataFrame:
    """``rank`` within a source, largest value first, then by item."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", source).orderBy(F.desc("value"), "item")))
