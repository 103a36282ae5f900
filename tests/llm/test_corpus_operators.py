"""Corpus operators against brute-force versions, library results and exact round trips, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import (language, length_histogram, main_text, markov_model, near_copies, packed_ids,
                          pattern_packing, piece_codec, quality_rules, text_fingerprints)
from ratewise.llm.page_layouts import MARK, PageMaker
from ratewise.llm.tokens import WordEncoder, read_vocabulary

SPACE = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng, words, letters="etaoinsh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(words)).capitalize() + "."


def odd_texts():
    """Made-up texts: null, blank, marks, copies, near copies, repeated lines and one very long text."""
    rng = random.Random(5)
    base = prose(rng, 120)
    menu = "Home | News | Sport | Shop | Help | About | Contact | More | Jobs | Press | Terms | Map"
    return [None, "", " \n\t ", "¡!? 123", "One", "A<|endoftext|>b it's  ½ é́ ▁x\x01 CUMHURİYETİ, ΟΔΟΣ.", base, base,
            base.replace(" ", " very ", 1), base.upper(), "\n".join([base, "", base, menu]), menu * 3,
            "Go go " * 60, prose(rng, 9000), *(prose(rng, rng.randint(5, 300)) for _ in range(20)),
            *(prose(rng, rng.randint(5, 300), "аеинос") for _ in range(20))]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(7 * i, t, "xx" if t and "а" in t else "yy" if t else None, None, len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def lower(text):
    return (text or "").encode().lower()


def test_encoder_equals_whole_text_encoding(texts):
    encoder = WordEncoder(read_vocabulary())
    ids, ends = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == encoder.full.encode(text or "", add_special_tokens=False).ids


def test_length_histogram(docs, texts, empty):
    lengths = WordEncoder(read_vocabulary()).lengths(pa.array(texts))
    histogram = length_histogram.length_histogram(docs).cache()
    assert {r["n_tokens"]: r["n_docs"] for r in histogram.collect()} == Counter(lengths.tolist())
    for row in histogram.collect():
        assert row["tokens_truncated"] == np.minimum(lengths, row["n_tokens"]).sum()
    for row in length_histogram.at_context_limits(histogram, [0, 33, 512, 10**6]).collect():
        assert row["docs_cut"] == (lengths > row["context_limit"]).sum()
        assert row["tokens_kept"] == np.minimum(lengths, row["context_limit"]).sum()
    half = length_histogram.length_quantile(histogram, 0.5).first()["n_tokens"]
    assert half == np.sort(lengths)[-(-len(lengths) // 2) - 1]
    assert length_histogram.length_histogram(empty).count() == 0


def test_packing_is_gapless_and_tight(docs, texts, empty):
    rows = pattern_packing.pack_documents(docs).collect()
    encoder, by_sequence = WordEncoder(read_vocabulary()), {}
    for row in rows:
        ids = [*encoder.full.encode(texts[row["doc_id"] // 7] or "", add_special_tokens=False).ids, 0]
        own = np.array(ids[row["start"]:row["start"] + row["length"]], "<u4")
        assert len(own) == row["length"] and zlib.crc32(own) == row["ids_crc32"]
        assert row["start"] == 2048 * row["piece"]
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= 1 + -(-sum(r["length"] for r in rows) // 2048)
    assert pattern_packing.pack_documents(empty).count() == 0


def test_plan_places_every_piece():
    histogram = np.random.default_rng(1).integers(0, 90, 257)
    histogram[0] = 0
    plan = pattern_packing.packing_plan(histogram, units=32)
    placed = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 256
        for n in lengths:
            placed[n] += times
    assert [placed[n] for n in range(257)] == histogram.tolist()
    bound = (histogram * np.arange(257)).sum() / 256
    assert sum(times for _, times in plan) <= 1.01 * bound + 1


def test_packed_ids_round_trip(docs, texts):
    encoder = WordEncoder(read_vocabulary())
    found = by_id(packed_ids.unpack(packed_ids.packed_ids(docs)))
    for i, text in enumerate(texts):
        assert found[7 * i]["ids"] == [*encoder.full.encode(text or "", add_special_tokens=False).ids, 0]


def test_position_ids_restart(docs):
    for row in packed_ids.packed_ids(docs).collect():
        positions, cuts = np.frombuffer(row["position_ids"], "<u4"), row["cu_seqlens"]
        for a, b in zip(cuts, cuts[1:]):
            assert positions[a:b].tolist() == list(range(b - a))


def test_quality_measures_and_verdicts(docs, texts, empty):
    found = by_id(quality_rules.quality_rules(docs))
    for i, text in enumerate(texts):
        words, row = re.findall(SPACE, text or ""), found[7 * i]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = (text or "").split("\n")
        again = sum(bool(re.search(SPACE, x)) and x in lines[:k] for k, x in enumerate(lines))
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)]
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert found[7 * 6]["kept"] and not found[7 * 11]["kept"] and not found[7 * 12]["kept"]
    assert "Home |" not in found[7 * 10]["clean_text"]
    assert quality_rules.quality_rules(empty).count() == 0


def test_notices_fail_short_lines_only(spark):
    """Made-up lines: an article in one line that names JavaScript, and site notices under an article."""
    rng = random.Random(8)
    article = f"{prose(rng, 150)} The page runs on JavaScript and keeps no cookies. {prose(rng, 150)}"
    notices = ["We use cookies to make sure that you get the best experience on our website.",
               "Please enable JavaScript to view this page.", "Copyright 2020 by the owners. All rights reserved."]
    table = spark.createDataFrame([(1, article), (2, "\n".join([prose(rng, 90), *notices]))], "doc_id long, text string")
    found = by_id(quality_rules.quality_rules(table))
    assert found[1]["kept"] and found[1]["clean_text"] == article
    assert found[2]["kept"] and found[2]["n_failed_lines"] == 3 and found[2]["n_words_left"] == 90


def test_text_scores(docs, texts, empty):
    found = by_id(markov_model.text_scores(docs))
    tokens = [lower(t).split() + [b""] for t in texts]
    held = [zlib.crc32(str(7 * i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        row = found[7 * i]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["held_out"]) == (
            len(words), sum(w in counts for w in words), total, held[i])
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert markov_model.text_scores(empty).count() == 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    model = markov_model.HiddenMarkovModel(*(x / x.sum(axis=a, keepdims=True) for x, a in (
        (rng.random(3), 0), (rng.random((3, 3)), 1), (rng.random((5, 3)), 0))))
    codes = np.array([1, 4, 0, 2])
    every = [model.start[a] * model.emit[1, a] * model.move[a, b] * model.emit[4, b] * model.move[b, c]
             * model.emit[0, c] * model.move[c, d] * model.emit[2, d]
             for a in range(3) for b in range(3) for c in range(3) for d in range(3)]
    assert model.log_likelihood(codes, np.array([0, 4]))[0] == pytest.approx(math.log(sum(every)))
    start, move, emit = model.expected_counts(codes, np.array([4]), np.array([True]))
    assert (start.sum(), move.sum(), emit.sum()) == pytest.approx((1, 3, 4), rel=1e-5)


def test_main_text_of_unseen_pages(spark):
    trees = main_text.fit_node_trees(spark, 300)
    pages = [PageMaker(10**6 + k).page() for k in range(60)]
    table = spark.createDataFrame([*enumerate(pages), (60, None), (61, ""), (62, "<p")], "page_id long, html string")
    found = {r["page_id"]: r for r in main_text.main_text(table.selectExpr("*", "'u' AS url"), trees).collect()}
    right = 0
    for k, page in enumerate(pages):
        blocks = main_text.Pages([page]).text
        right += found[k]["text"] == "\n".join(t for t in blocks if MARK in t)
    assert right >= 48
    assert found[60]["text"] == found[61]["text"] == "" and len(found) == 63


@pytest.mark.parametrize("page, blocks", [
    ("<head><title>T</title><p>Article<p>More", ["Article", "More"]),
    ("<head><meta charset=utf-8><title>T</title>Article <b>text</b>", ["Article text"]),
    ("<head><style>p {}</style><link rel=icon></head><body><p>Article</body>", ["Article"]),
    ("<div><svg class='icon'/>Article<p>More</div>", ["Article", "More"]),
    ("<div><svg><text>Icon</text></svg>Article</div>", ["Article"]),
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a = 2</annotation></math> holds.", ["So a=2 holds."]),
    ("<p>So <math><mi>a</mi><annotation-xml><ci>a</ci><p>Article", ["So a", "Article"]),
    ("<p>Text <svg viewBox='0'><path/><text>Icon</text></svg> goes on.</p>", ["Text goes on."]),
    ("<p>A <picture><source srcset=x><img src=y></picture>b <x-note>c</x-note><input> <nobr>d</nobr></p>e", ["A b c d", "e"]),
    ("<p>One<button>Menu</p><p>Two", ["One", "Two"]),
    ("<p title=\"It\"s\">Text</p><p title='a > b'>More <a href=\"/x>link</a>", ["Text", "More link"]),
])
def test_lines_end_only_where_blocks_do(page, blocks):
    assert [text for text in main_text.Pages([page]).text if text] == blocks


def test_fingerprints_edits_and_neighbours(docs, texts, empty):
    found = by_id(text_fingerprints.text_fingerprints(docs, every=7))
    bits = [int(found[7 * i]["fingerprint"], 16) for i in range(len(texts))]
    same = {}
    for i, text in enumerate(texts):
        text, behind, row = text or "", texts[(i + 1) % len(texts)] or "", found[7 * i]
        edited = text[:len(text) - len(text) // 4] + behind[:len(text) // 4]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert same.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        far = (bits[i] ^ bits[(i + 1) % len(texts)]).bit_count()
        assert row["near_next"] == pytest.approx(max(0.0, math.cos(math.pi * far / 64)), abs=1e-9)
        assert row["n_near"] == sum((b ^ bits[i]).bit_count() <= 3 for b in bits)
    assert text_fingerprints.text_fingerprints(empty).count() == 0


def test_edits_follow_ids_far_apart(spark):
    """Ids in a cluster, one far below it and some missing: the next text is right and blocks stay small."""
    ids = [-(1 << 62), *range(10**12, 10**12 + 960), (1 << 62) + 5, None, None]
    texts = [f"text {i} of a row" * (1 + i % 3) for i in range(len(ids))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    found = by_id(text_fingerprints.text_fingerprints(docs).where("doc_id is not null"))
    assert len(found) == len(ids) - 2
    for i in range(len(ids) - 3):
        quarter = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - quarter] + texts[i + 1][:quarter]
        assert found[ids[i]]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    sizes = docs.groupBy(text_fingerprints.id_blocks(docs)).count().agg(F.max("count")).first()[0]
    assert sizes <= 40


def test_language_of_held_out_texts(docs, texts, empty):
    found = by_id(language.identify_language(docs, language.fit_language_model(docs)))
    for i, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (found[7 * i]["lang_pred"] == "und") == (not has_letter)
        if i >= 14:
            assert found[7 * i]["lang_pred"] == ("xx" if "а" in text else "yy")
    assert language.fit_language_model(empty) is None
    assert {r["lang_pred"] for r in language.identify_language(docs, None).collect()} == {"und"}


def test_rare_language_is_learned_beside_a_common_one(spark):
    """Made-up words: one language in 403 documents, another in 9, and a sample of 16."""
    rng = random.Random(6)
    rows = [(i, prose(rng, 40, "аеинос" if i % 50 == 0 else "etaoinsh"), "xx" if i % 50 == 0 else "yy")
            for i in range(412)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language.identify_language(table, language.fit_language_model(table, 16)))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)


def test_unlabelled_documents_with_letters_stay(docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.fit_language_model(unlabelled) is None
    left = {r["doc_id"] for r in language.settle_languages(unlabelled, None).collect()}
    assert left == {7 * i for i, t in enumerate(texts) if any(map(str.isalpha, t or ""))}


def test_languages_are_settled_by_prediction(spark, docs):
    """Made-up words: unlabelled texts get a language, and one that is half of each goes."""
    rng, model = random.Random(9), language.fit_language_model(docs)
    known = [prose(rng, 40, "аеинос"), prose(rng, 40)]
    rows = [(1, known[0], None), (2, known[1], None), (3, known[1], "zz"), (4, known[0], "xx"), (5, "¡!? 123", "xx"), (6, None, "xx")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["lang"] for r in language.settle_languages(table, model).collect()} == {
        1: "xx", 2: "yy", 3: "zz", 4: "xx"}
    assert language.settle_languages(table, model, least_score=1.1).count() == 0


def test_columns_of_any_name_stay(spark, texts):
    """Columns named like those that the stages use inside."""
    names = ["part", "row_key", "ROW_KEY_", "bits", "root", "word", "block", "n", "sequence_id", "Rank"]
    rows = [(i, t, "xx" if i % 2 else None, *range(i, i + len(names))) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"`{n}` long" for n in names)).coalesce(2)
    for name, step in corpus_pipeline.STAGES[:-1]:
        table = step(spark, table, "")
        assert table.columns[3:] == names
    for row in table.collect():
        assert list(row)[3:] == list(range(row["doc_id"], row["doc_id"] + len(names)))
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= table.count() > 0


def test_words_of_notices_are_no_notices(spark):
    """Made-up articles about cookies and JavaScript."""
    recipe = "\n".join(["Bake the cookies for ten minutes until golden.", "Let all the cookies cool on a rack first.",
                        "These cookies keep for a week in a tin.", "JavaScript runs in every browser of today."])
    found = by_id(quality_rules.quality_rules(spark.createDataFrame([(1, recipe)], "doc_id long, text string")))
    assert found[1]["kept"] and found[1]["clean_text"] == recipe


def test_near_copies_equal_pairwise_comparison(spark, empty):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    bits = {0, *base}
    for b in base[:12]:  # chains of small changes, so groups are wider than one link
        for _ in range(25):
            for _ in range(rng.randint(1, 3)):
                b ^= 1 << rng.randrange(64)
            bits.add(b)
    bits = sorted(near_copies.signed(b) for b in bits)
    parent = {b: b for b in bits}

    def root(b):
        while parent[b] != b:
            b = parent[b]
        return b

    for a in bits:
        for b in bits:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    groups = near_copies.link_groups(spark.createDataFrame([(b,) for b in bits], "bits long")).collect()
    assert {r["bits"]: r["root"] for r in groups} == {b: root(b) for b in bits}
    assert near_copies.near_copies(empty).count() == 0


@pytest.fixture
def written_plans(monkeypatch):
    """The plans of the tables that the near-copy steps stage."""
    plans, stage = [], near_copies.stage

    def noted(spark, df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(spark, df, name)

    monkeypatch.setattr(near_copies, "stage", noted)
    return plans


def test_fingerprints_are_not_broadcast(docs, written_plans):
    found = near_copies.near_copies(docs)
    written_plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)


def test_documents_are_not_broadcast_when_copies_are_dropped(docs, written_plans):
    left = near_copies.drop_near_copies(docs)
    assert not any("Broadcast" in plan for plan in [*written_plans, left._jdf.queryExecution().executedPlan().toString()])


def test_near_copy_fingerprints(docs, texts):
    found = by_id(near_copies.near_copies(docs))
    for i, text in enumerate(texts):
        words = lower(text).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
        assert found[7 * i]["fingerprint"] == f"{want:016x}"
    assert found[49]["component_id"] == found[63]["component_id"] == found[42]["component_id"]


def test_only_near_copies_are_dropped(spark):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 200) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (2, c), (2, d), (2, d), (3, e), (None, e)]
    left = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, left)) == Counter([(None, a), (None, b), (1, c), (2, d), (3, e)])


def test_codec_equals_library(texts):
    model = piece_codec.read_model()
    codec, library = piece_codec.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    cases = texts + ["".join(rng.choices("the ro▁ ", k=rng.randint(1, 70))) for _ in range(500)]
    ids, ends = codec.encode(pa.array(cases))
    for i, text in enumerate(cases):
        own = ids[ends[i]:ends[i + 1]].tolist()
        assert own == library.encode(text or "", add_eos=True)
        assert codec.decode(own) == library.decode(own)


def test_codec_on_long_words():
    """Words of many thousand letters: whole runs of merges, and letters at random."""
    rng = random.Random(3)
    model = piece_codec.read_model()
    codec, library = piece_codec.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    long = ["a" * 5001, "ab" * 3000, "".join(rng.choices("etaoinshr漢", k=30_000)), "short words behind it"]
    ids, ends = codec.encode(pa.array(long))
    for text, a, b in zip(long, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode(text) + [library.eos_id()]


def test_encoding_digests(docs, texts, empty):
    """Every row, null and repeated texts included, against the library."""
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_codec.read_model())
    found = by_id(piece_codec.encoding_digests(docs))
    assert len(found) == len(texts) and piece_codec.encoding_digests(empty).count() == 0
    for i, text in enumerate(texts):
        ids, row = library.encode(text or "") + [library.eos_id()], found[7 * i]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_pipeline_keeps_clean_documents(spark, docs, texts, empty):
    left = docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, left, "")
        assert left.columns == docs.columns
    kept = {r["doc_id"] for r in left.collect()}
    assert 42 in kept and not kept & {0, 7, 14, 21, 49, 77, 84}
    assert {7 * i for i, t in enumerate(texts) if i >= 14 and len(t.split()) >= 20} <= kept
    for _, step in corpus_pipeline.STAGES:
        empty = step(spark, empty, "")
    assert empty.count() == 0
