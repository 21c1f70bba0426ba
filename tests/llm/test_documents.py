"""Operators on documents against plain recomputations; all texts are made up for the tests."""

import collections
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from logferry.llm.components import connected_components
from logferry.llm.decontamination import leaks, without_leaks
from logferry.llm.exact_dedup import drop_exact_duplicates, exact_groups
from logferry.llm.language_id import detect, document_languages, keep_known_languages, learn
from logferry.llm.line_dedup import drop_repeated_lines
from logferry.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from logferry.llm.segmentations import default_model, draw, lattice_of, sampled_texts, segmentations, vocabulary_of
from logferry.llm.text import shingles, similarity
from logferry.llm.token_counts import token_counts
from logferry.llm.toxicity import document_toxicity, toxicity

DOCS = "doc_id long, text string, row string"  # ``row`` clashes with a name the operators use
ODD = ["", None, " ", "\n\n", "a", "日本 語\t x　y", "▁ ▁▁ a▁b", "<s> </s>", "x " * 30_000, "é 😀  😀", "a", "a"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "r") for i, t in enumerate(ODD)] + [(None, "a b c", "r"), (4, "a", "r")]
    return spark.createDataFrame(rows, DOCS)


def passage(seed, n=60):
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def test_token_counts_equal_whole_encodings(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=default_model())
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for row in token_counts(odd, default_model()).collect():
        assert (row.n_bytes, row.n_tokens) == (len(texts[row.doc_id].encode()), len(model.encode(texts[row.doc_id])))


def test_exact_groups_match_grouping_by_text(odd):
    groups = collections.defaultdict(list)
    rows = odd.collect()
    bare = {r: "".join(c for c in r.text or "" if c not in " \t\n\x0b\x0c\r") for r in rows}
    for r in rows:
        groups[bare[r]].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    found = exact_groups(odd).collect()
    assert len(found) == len(rows)
    for r in found:
        own = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min(own)[2], len(own))
    assert sum(r.kept for r in found) == len(groups)
    kept = drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups)


def test_near_duplicates_match_all_pairs(spark):
    texts = [passage(i) for i in range(20)]
    for i in range(10):  # one, two or more words changed
        copy = list(texts[i])
        for k in range(i):
            copy[(k * 17) % 60] = "changed"
        texts.append(copy)
    texts += [texts[0], [], [], ["few", "words"]]
    frame = spark.createDataFrame([(i, " ".join(t), "r") for i, t in enumerate(texts)], DOCS)
    hashed, at = shingles(pa.array([" ".join(t) for t in texts]))
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if similarity(hashed[at[a] : at[a + 1]], hashed[at[b] : at[b + 1]]) >= 0.8:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()}
    assert found == dict(enumerate(parent))
    assert sorted(r.doc_id for r in drop_near_duplicates(frame).collect()) == sorted(set(parent))


def test_links_among_texts_that_share_a_long_passage_are_found(spark):
    shared, texts = ["again", "and"] * 60 + passage(50, 60), []
    for i in range(60):  # pairs with the same own words, of which some differ, beside shared ones of any number
        own = passage(100 + i // 2, 50)
        texts.append(shared[i // 2 : 180 - i // 3] + own[: 50 - 4 * (i % 2)])
    frame = spark.createDataFrame([(i, " ".join(t), "r") for i, t in enumerate(texts)], DOCS)
    hashed, at = shingles(pa.array([" ".join(t) for t in texts]))
    links = [(a, b) for a in range(60) for b in range(a) if similarity(hashed[at[a] : at[a + 1]], hashed[at[b] : at[b + 1]]) >= 0.8]
    assert 30 <= len(links) < 300
    parent = list(range(60))
    for a, b in links:
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()} == dict(enumerate(parent))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_one_of_nearly_equal_lines_stays(spark):
    line = "This line of made up text is long enough to be changed a little without being another line"
    rows = [(1, f"{line}\nown line one", "r"), (2, f"own line two\n{line.replace('little', 'litle')}", "r"), (3, None, "r"), (4, f"{line}\n\n{line}", "r")]
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("own line two", 1), 3: (None, 0), 4: ("", 2)}


def test_benchmark_items_are_found_with_small_changes(spark):
    items = {1: passage(1, 40), 2: passage(2, 25), 3: ["too", "short"]}
    changed = items[1][:20] + ["other"] + items[1][21:]
    docs = [passage(9) + items[1] + passage(8), ["start", *changed], items[2], passage(7), ["too", "short"], items[1][:15]]
    frame = spark.createDataFrame([(i, " ".join(t), "r") for i, t in enumerate(docs)] + [(90, None, "r")], DOCS)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(4, None)], "item_id long, text string")
    found = {(r.row, r.item_id, r.start) for r in leaks(frame.selectExpr("doc_id AS row", "text"), bench).collect()}
    assert found == {(0, 1, 60), (1, 1, 1), (2, 2, 0), (4, 3, 0)}
    assert sorted(r.doc_id for r in without_leaks(frame, bench).collect()) == [3, 5, 90]


def test_near_duplicate_ids_may_be_of_any_size(spark):
    one, other = " ".join(passage(1)), " ".join(passage(2))
    big = (1 << 63) - 1
    rows = [(big, one), (big - 5, one + " end"), (1 << 62, other), (-3, "alone"), (None, "nameless text")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_size, r.kept) for r in found} == {(big, 2, False), (big - 5, 2, True), (1 << 62, 1, True), (-3, 1, True), (None, 1, True)}
    assert {r.doc_id: r.class_id for r in found}[big] == big - 5


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = [(1, "Name four blue rivers"), (2, "世界で一番高い山は何ですか"), (3, "?!"), (4, None)]
    texts = [
        (1, "name four blue rivers"), (2, "Please name: four blue rivers, now"), (3, "name four rivers blue"),
        (4, "質問。世界で一番高い山は何ですか。答え"), (5, "世界で一番長い川"), (6, None), (7, "?!"),
        (8, "nothing here"), (8, "name four blue rivers"),  # two documents of one number
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = leaks(spark.createDataFrame(texts, "row long, text string"), bench).collect()
    assert {(r.row, r.item_id, r.start, r.similarity) for r in found} == {(1, 1, 0, 1.0), (2, 1, 1, 1.0), (4, 2, 2, 1.0), (8, 1, 0, 1.0)}


def test_benchmark_items_with_replaced_ends_are_found(spark):
    items = [passage(1000 + i, 40) for i in range(300)]
    # 29 of 36 runs of five words are left, which is just above 0.8.
    docs = [passage(5000 + i, 20) + item[:33] + passage(9000 + i, 27) for i, item in enumerate(items)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "row long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert sorted((r.row, r.item_id, r.start) for r in leaks(frame, bench).collect()) == [(i, i, 20) for i in range(300)]


def test_segmentations_differ_and_decode(odd):
    rows = segmentations(odd.distinct(), default_model(), 3).collect()
    # The model reads the mark in text 6 as a space, so that text alone cannot come back.
    assert all(r.round_trip == (r.doc_id != 6) and 0 <= r.inclusion <= 1 for r in rows)
    by_doc = collections.Counter((r.doc_id, tuple(r.ids)) for r in rows)
    assert max(by_doc.values()) == 1
    assert [r.ids for r in rows if r.doc_id == 0] == [[]]


def test_every_segmentation_of_a_text_can_be_sampled(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=default_model())
    number = {model.id_to_piece(i): i for i in range(model.get_piece_size())}

    def ways(text):
        return [[number[text[:k]], *rest] for k in range(1, len(text) + 1) if text[:k] in number for rest in ways(text[k:])] if text else [[]]

    expected = {tuple(a + b) for a in ways("▁there") for b in ways("▁is")}
    assert max(map(len, expected)) == 9
    rows = segmentations(spark.createDataFrame([(1, "there is")], "doc_id long, text string"), default_model(), 1000).collect()
    assert len(rows) == len(expected) and {tuple(r.ids) for r in rows} == expected
    assert abs(sum(np.exp(r.log_prob) for r in rows) - 1) < 1e-9
    assert all(r.inclusion == 1 for r in rows)


def test_inclusion_scores_weigh_samples_back_to_one():
    lattice = lattice_of(pa.array([" the", " cat"]), vocabulary_of(default_model()))
    total, runs = 0.0, 3000
    starts = 2 * np.arange(runs)
    seeds = np.random.default_rng(0).integers(0, 1 << 63, runs).astype(np.uint64)
    for paths, left_out in sampled_texts(lattice, np.tile([0, 1], runs), starts, starts + 2, seeds, 2):
        total += sum(np.exp(p) / -np.expm1(-np.exp(p - left_out)) for _, p in paths)
    assert abs(total / runs - 1) < 0.03
    assert draw(lattice, np.zeros(0, np.int64), np.zeros(0, np.uint64))[0].size == 0


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).where("held_out").collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    assert np.mean([lang[r.doc_id] == r.lang_pred for r in found]) > 0.97


def test_mixed_and_letterless_texts(spark, odd):
    labelled = [("the quick brown fox and the lazy dog with that thing " * 3, "en"), ("der schnelle fuchs und die katze nicht mit dem hund " * 3, "de")]
    model = learn(spark.createDataFrame(labelled, "text string, lang string"), "text", "lang")
    mixed = "the fox and the dog with that thing " * 3 + "die katze und der hund nicht mit dem fuchs " * 3
    rows = detect(spark.createDataFrame([(mixed,), ("12 !",), (None,)], "text string"), model).collect()
    assert [s.lang for s in rows[0].spans] == ["en", "de"]
    assert [r.lang_pred for r in rows[1:]] == ["und", "und"]
    assert keep_known_languages(odd.selectExpr("*", "'en' AS lang")).count() < odd.count()


def test_texts_in_three_languages_are_kept(spark):
    parts = {
        "en": "the quick brown fox and the lazy dog with that thing ",
        "de": "der schnelle fuchs und die katze nicht mit dem hund ",
        "fr": "le renard rapide et les chiens paresseux dans une maison ",
    }
    rows = [(f"{i}", text * 3, lang) for lang, text in parts.items() for i in range(9)] + [("mixed", "".join(x * 3 for x in parts.values()), None)]
    frame = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    assert "mixed" in {r.doc_id for r in keep_known_languages(frame).collect()}


def test_toxicity_of_held_out_documents(spark, sf001):
    scores = document_toxicity(spark, sf001).where("held_out")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("toxic IS NOT NULL")
    rows = scores.join(labels, "doc_id").collect()
    clean = [r.predicted for r in rows if r.toxic == 0]
    toxic = [r.predicted for r in rows if r.toxic == 1]
    assert np.mean(clean) < 0.05 and np.mean(toxic) > 0.5
    assert toxicity(spark.createDataFrame([("x",)], "text string"), None).first().predicted == 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    for operator in (exact_groups, drop_exact_duplicates, near_duplicate_classes, drop_near_duplicates, drop_repeated_lines):
        assert operator(none).count() == 0
    assert token_counts(none, default_model()).count() == segmentations(none, default_model()).count() == 0
    assert keep_known_languages(none.selectExpr("*", "'en' AS lang")).count() == 0
    assert without_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
