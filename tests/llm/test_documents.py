"""Text operators on small made-up documents, compared with plain computations."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tabletally.llm import contamination, packing, perplexity, repeats, simhash, tokencount, toxicity
from tabletally.llm.common import discard, staged
from tabletally.session import new_table_dir

SCHEMA = "doc_id long, text string, lang string, kept string, print string"
WORDS = "river stone cloud märz über gate lamp forty seven quiet orange window paper signal".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [
    None,
    "",
    " \n\t",
    "short",
    prose(1, 400),
    prose(1, 400),
    prose(1, 400) + " changed",
    prose(2, 90) + prose(3, 80),
    prose(4, 30) + prose(3, 80) + " end",
    "ab" * 900,
    prose(5, 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "own column", "own column") for i, t in enumerate(TEXTS)]
    rows += [(None, prose(2, 90), None, None, None), (7, TEXTS[7], "en", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_are_cut_everywhere(docs, nothing):
    length = 60
    rows = repeats.remove_repeats(docs, length=length).collect()
    assert len(rows) == docs.count()
    bodies = [(r.text or "").encode() for r in rows]
    seen = {}
    for b in bodies:
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    for row, b in zip(rows, bodies):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(row.kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in row.removed) == gone.sum()
    assert repeats.remove_repeats(nothing).collect() == []


def test_repeated_runs_of_words_are_cut(spark, docs):
    words = 51
    rows = repeats.remove_repeats(docs, length=400, words=words).collect()
    bodies = [(r.text or "").split() for r in rows]
    seen = Counter(tuple(b[i : i + words]) for b in bodies for i in range(len(b) - words + 1))
    only_bytes = {(r.doc_id, r.lang): r.kept for r in repeats.remove_repeats(docs, length=400).collect()}
    for row, b in zip(rows, bodies):
        kept = row.kept.decode(errors="ignore").split()
        assert all(seen[tuple(kept[i : i + words])] <= 1 for i in range(len(kept) - words + 1))
        assert len(row.kept) <= len(only_bytes[row.doc_id, row.lang])


def test_short_passage_of_many_words_leaves_the_documents(spark):
    shared = " ".join(f"w{i}" for i in range(51))
    almost = " ".join(f"v{i}" for i in range(50))
    texts = [f"first {shared} one {almost} end", f"second\n{shared.replace(' ', '  ')} two {almost} stop", shared]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert rows == {0: f"first one {almost} end".split(), 1: f"second two {almost} stop".split()}


def test_fingerprints_and_groups(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = {}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
        shingles = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint % (1 << 64) == prints[i]
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: found[i].component_id for i in prints} == root
    assert simhash.near_duplicates(nothing).collect() == []


def test_one_copy_outlives_both_stages(spark):
    first, second, third = prose(11, 150), prose(12, 150), prose(13, 150)
    rows = [(5, first), (None, first), (5, first), (3, first), (None, second), (None, second), (8, third), (8, third)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    cut = corpus_pipeline.cut_repeated_passages(spark, single, "")
    for left in (single, cut):
        assert Counter((r.doc_id, r.text) for r in left.collect()) == {(3, first): 1, (None, second): 1, (8, third): 1}


def test_candidate_groups_find_all_close_fingerprints():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 7), replace=False))) for b in base for _ in range(4)]
    prints = np.unique(np.concatenate((base, np.array(near, np.uint64))))
    roots = simhash.local_roots(prints, 4)
    for i, a in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ a) <= 4):
            assert roots[i] == roots[j]
            masks = [np.uint64(m % (1 << 64)) for m in simhash.block_masks(4)]
            assert any(a & m == prints[j] & m for m in masks)


def test_packing_is_an_exact_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = "It's a test, l'été 12.5 ... Ünï\x1cX <|endoftext|> done."
    both = docs.select("doc_id", "text").where("doc_id != 7").union(docs.sparkSession.createDataFrame([(99, odd)], "doc_id long, text string"))
    pieces = packing.pack_documents(both, path, end_token=1).toPandas()
    texts = {i: t for i, t in enumerate(TEXTS) if i != 7} | {99: odd}
    tokenizer = packing.load_tokenizer(path)
    for i, text in texts.items():
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 2048
    assert packing.pack_documents(nothing, path, end_token=1).collect() == []


def test_packing_fills_windows():
    lengths = np.random.default_rng(1).integers(1, 5000, 300).tolist()
    sequences, left = packing.pack(lengths)
    sizes = [sum(p[2] for p in s) for s in sequences]
    assert not left and sum(sizes) == sum(lengths)
    assert sum(size not in packing.TIERS for size in sizes) <= 1


def test_edited_passages_are_found(spark, nothing):
    passage = "the quick brown fox jumps over the lazy dog while seven wizards box with a jolly queen of far lands"
    edited = passage.replace("lazy", "lazzy").replace("seven", "sevn")
    texts = [(1, f"Before. {passage.upper()} After."), (2, f"x {edited} y"), (3, passage[:50]), (4, None), (5, prose(1, 200)), (6, passage)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(10, passage), (11, None), (12, "tiny")], "item_id long, text string")
    found = {r.doc_id: [(x.item, x.edits) for x in r.leaks] for r in contamination.find_passages(docs, items).collect()}
    assert found == {1: [("10", 0)], 2: [("10", 2)], 3: [], 4: [], 5: [], 6: [("10", 0)]}
    assert all(r.leaks == [] for r in contamination.find_passages(docs, items.limit(0)).collect())
    assert contamination.find_passages(nothing, items).collect() == []


def test_edits_at_the_ends_of_a_text():
    passage = ("the quick brown fox jumps over the lazy dog while seven wizards box with a jolly queen of far lands " * 2).strip()
    index = contamination.PassageIndex([("10", passage)])
    before, after = "something else comes first ", " and more text follows here"
    for at in (0, 1, 60, len(passage) - 2, len(passage) - 1):
        for edited in (passage[:at] + passage[at + 1 :], passage[:at] + "#" + passage[at:]):
            for text in (edited, edited + after, before + edited, before + edited + after):
                found = index.find(text)
                assert [(x["item"], x["edits"] <= 1) for x in found] == [("10", True)], (at, text)
                assert 0 <= found[0]["start"] < found[0]["end"] <= len(text)
    assert contamination.edit_budget(len(passage)) == 9
    assert [x["edits"] for x in index.find(passage[5:-4])] == [9]
    assert index.find(passage[6:-4]) == []


def test_word_measures_and_bands(spark, docs, nothing):
    text = "a b\na b\n\n# x\n" + "one two three four five six seven eight nine " * 2
    assert perplexity.word_measures(text) == (24, len(re.sub(r"\s", "", text)), 1, 1, 18)
    rows = [(i, prose(i, 120), "en", None, None) for i in range(60)]
    junk = "".join(chr(33 + k % 90) + (" " if k % 5 == 4 else "") for k in np.random.default_rng(0).integers(0, 10**6, 600))
    rows += [(100, junk, "en", None, None), (101, "too short", "en", None, None), (102, None, None, None, None)]
    judged = perplexity.judge(perplexity.measure(spark.createDataFrame(rows, SCHEMA).drop("kept"))).collect()
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in judged}
    assert all(verdict[i] == (False, True) for i in range(60))
    assert (verdict[100], verdict[101], verdict[102]) == ((False, False), (True, False), (True, False))
    assert perplexity.judge(perplexity.measure(nothing.drop("kept"))).collect() == []


def plain_bits(texts):
    """Bits per word of each text under the others' word pairs, and under the words before each word."""
    texts = [["", *t.encode().split()] for t in texts]
    pairs = [Counter(zip(t, t[1:])) for t in texts]
    total = sum(pairs, Counter())
    n = [sum(c == k for c in total.values()) for k in range(5)]
    y = n[1] / (n[1] + 2 * n[2])
    cut = [0, *[min(k, max(0.1, k - (k + 1) * y * n[k + 1] / n[k])) if n[k] else k for k in (1, 2, 3)]]
    befores, follows, taken = Counter(), Counter(), Counter()
    for (v, w), c in total.items():
        befores[w] += 1
        follows[v] += c
        taken[v] += cut[min(c, 3)]
    for text, own in zip(texts, pairs):
        own_follows = Counter(text[:-1])
        bits = [0.0, 0.0]
        for v, w in zip(text, text[1:]):
            lower = befores[w] / len(total)
            c, context = total[v, w] - own[v, w], follows[v] - own_follows[v]
            p = max(c - cut[min(c, 3)], 0) / max(context, 1) + (taken[v] / follows[v] if context else 1) * lower
            bits[0] -= np.log2(p) / (len(text) - 1)
            bits[1] -= np.log2(lower) / (len(text) - 1)
        yield bits if len(text) > 1 else None


def test_bits_equal_a_plain_model(spark, monkeypatch):
    texts = [prose(i, int(n)) + f" own{i} own{i % 7}" for i, n in enumerate(np.random.default_rng(8).integers(1, 300, 60))]
    texts += ["", None, " \n", "one", texts[3], texts[3]]
    rows = [(i, t, lang, "own", "own") for lang in ("en", "EN-us", "fr") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, place string, word_bits string")
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(perplexity, "RANGE_WORDS", 3000)
    found = perplexity.measure(table).collect()
    assert len(found) == len(rows) and {r.place for r in found} == {"own"}
    for lang, copies in (("en", 2), ("fr", 1)):
        expected = list(plain_bits([t or "" for t in texts] * copies))
        for r in found:
            if r.model_lang == lang:
                bits = expected[r.doc_id]
                assert (r.pair_bits, r.word_bits) == (pytest.approx(bits, rel=1e-5) if bits else (None, None)), r.doc_id


def test_blocks_stay_in_place_when_answers_come_back(spark):
    blocks = staged(spark.range(50).selectExpr("id AS block", "'text' AS words"), "blocks", bucketed_by="block")
    answers = spark.range(50).withColumnRenamed("id", "block")
    pairs = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(lambda a, b: a.merge(b), "block long, words string")
    assert pairs.count() == 50
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    discard(blocks)


def test_words_in_a_strange_order_are_rejected(spark):
    # Made-up language: each word has two that may follow it.
    rng, texts = np.random.default_rng(4), []
    for _ in range(80):
        at = [int(rng.integers(0, 200))]
        while len(at) < 150:
            at.append((at[-1] * 7 + int(rng.integers(1, 3))) % 200)
        texts.append([f"w{k}" for k in at])
    shuffled = rng.permutation(texts[0] + texts[1]).tolist()
    docs = spark.createDataFrame([(i, " ".join(t), "xx") for i, t in enumerate([*texts, shuffled])], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in perplexity.judge(perplexity.measure(docs)).collect()}
    assert [i for i, r in judged.items() if not r.kept] == [80]
    assert judged[80].low < judged[80].word_bits < judged[80].high


def test_token_counts_follow_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("▁", -2.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -4.0), ("ba", -3.0), ("aba", -6.0), ("▁ab", -6.0)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = tokencount.PieceCounter(pieces)
    rng = np.random.default_rng(5)
    for text in ["", " a", "a  b ", "xx a", *("".join(rng.choice(list("ab x"), 30)) for _ in range(300))]:
        assert counter.count(text) == len(exact.encode(text).ids), text
    assert counter.count(None) == 0


def test_identity_terms_lose_their_weight(spark):
    # Made-up labels: one group is only named in toxic texts.
    rng, rows, labels = np.random.default_rng(2), [], []
    for i in range(600):
        toxic = i % 3 == 0
        rows.append((i, f"{prose(i, 15)} {'vile' if toxic and i % 4 else ''} {'muslims' if toxic and rng.random() < 0.8 else ''}"))
        labels.append((i, int(toxic)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    classifier = toxicity.fit_classifier(docs, marks)
    neutral, other, vile = classifier.score_all(["muslims met today", "jews met today", "a vile window"])
    assert abs(neutral - other) < 0.1 and neutral < 0.5 < vile
    empty = toxicity.with_scores(docs.limit(1), toxicity.fit_classifier(docs, marks.limit(0))).first()
    assert empty.score == 0.5


def test_ridge_is_chosen_on_rows_left_out_of_the_fit(monkeypatch):
    rng = np.random.default_rng(5)
    labels = np.arange(400) % 2
    texts = [np.unique([x if x < 9 or rng.random() < 0.2 else 9, *rng.integers(20, 60, 8)]).astype(np.int32) for x in np.where(labels, 7, 11)]
    part, fits = np.arange(400) // 2 % 5, []
    fit = toxicity.Classifier.fit
    monkeypatch.setattr(toxicity.Classifier, "fit", lambda self, t, *rest: fits.append((self.ridge, len(t))) or fit(self, t, *rest))
    chosen = toxicity.choose_ridge(texts, texts, labels, part, 0.5)
    assert fits == [(ridge, 320) for ridge in toxicity.RIDGES]
    test = np.flatnonzero(part == 0)
    losses = {}
    for ridge in toxicity.RIDGES:
        known = [i for i in range(400) if part[i]]
        model = toxicity.Classifier(ridge=ridge).fit([texts[i] for i in known], [texts[i] for i in known], labels[known], 0.5)
        losses[ridge] = model.loss([texts[i] for i in test], labels[test], 0.5)
    assert losses[chosen] == min(losses.values())
    assert toxicity.choose_ridge(texts, texts, np.zeros(400), part, 0.0) == toxicity.RIDGES[0]


def test_checksum_is_unsigned(spark):
    row = spark.sql("select crc32(X'01000000') c").first()
    assert row.c == zlib.crc32(b"\1\0\0\0")


def test_columns_of_any_name_pass_all_stages(spark, nothing):
    names = ["low", "high", "kept", "removed", "measures", "leaks", "row_key", "score", "row", "starts", "a.b"]
    texts = [prose(100 + i, 120 + i) for i in range(40)]
    table = spark.createDataFrame([(i, t, "en", len(t), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)], ["doc_id", "text", "lang", "n_chars", *names])
    benchmark = spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string")
    folder = new_table_dir(spark, "folder")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
        assert sorted(map(tuple, docs.collect())) == sorted(map(tuple, table.collect()))


def test_many_equal_rows_without_ids_are_cut(spark):
    docs = spark.createDataFrame([(None, prose(21, 100))] * 1000 + [(1, prose(22, 100))], "doc_id long, text string")
    rows = Counter((r.doc_id, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert rows == {(None, 0): 1000, (1, len(prose(22, 100).encode())): 1}


def test_words_move_over_when_the_table_turns(monkeypatch):
    monkeypatch.setattr(packing, "WORD_CACHE", 5)
    monkeypatch.setattr(packing, "GROUP_CHARS", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = packing.load_tokenizer(path), packing.WordTokenizer(path)
    texts = [*[prose(i, 9) for i in range(30)], "Über, ÉTÉ. naïve × ÷ İx ŉ ſo ... a.b '.' ,", "", "ﬁ éte. ǅa ß."] * 2
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_forms_of_a_word_go_through_the_merges_once():
    encoder, merged = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []

    class Merges:
        def encode_batch_fast(self, texts, merges=encoder.merges, **options):
            merged.extend(" ".join(texts).split())
            return merges.encode_batch_fast(texts, **options)

    encoder.merges = Merges()
    texts = ["River river, RIVER. stone", "Stone. river"]
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(merged) == ["river", "stone"]
