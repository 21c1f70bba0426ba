"""Token files, periodic runs and prefix tries against plain recomputations; all texts are made up."""

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from logferry.llm.periodic_runs import periodic_runs, runs
from logferry.llm.prefix_trie import prefix_trie
from logferry.llm.token_files import SEQUENCES_PER_BATCH, TokenFile, read_documents, write_token_files

DOCS = "doc_id long, text string, ids string, start string"  # the last two clash with names the operators use
ODD = ["", None, " ", "\n\n", "a", "日本 語\t x　y", "<|startoftext|> a<|endoftext|>b", "É ́a it's \x01 x\x01", "x " * 30_000, "é 😀  😀", "a", "a"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_hold_every_document_in_order(spark, tokenizer_path, tmp_path):
    from tokenizers import Tokenizer

    rows = [(7 * i % 12, t, "i", "s") for i, t in enumerate(ODD)] + [(None, "a b", "i", "s"), (4, "second of this id", "i", "s")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    shards = write_token_files(docs, tokenizer_path, str(tmp_path / "tokens"), end_id=1, sequence_length=16)
    model = Tokenizer.from_file(tokenizer_path)
    found = sorted(read_documents(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    expected = collections.Counter((i, tuple(model.encode(t or "", add_special_tokens=False).ids + [1])) for i, t, *_ in rows)
    assert collections.Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    before = 0
    for r in found:
        assert (r.start, r.n_tokens * 4) == (before, len(r.ids))
        before += r.n_tokens


def test_any_sequence_of_a_token_file_can_be_read_alone(spark, tokenizer_path, tmp_path):
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 900)) for i in range(60)], "doc_id long, text string").coalesce(1)
    shards = write_token_files(docs, tokenizer_path, str(tmp_path / "tokens"), end_id=1, sequence_length=8)
    for shard in shards.collect():
        file = TokenFile(shard.tokens)
        whole = file.tokens(0, shard.n_tokens).tolist()
        last = (shard.n_tokens - 1) // 8
        for number in {0, last // 2, min(last, SEQUENCES_PER_BATCH), last}:
            ids, mask = file.sequence(number)
            real = whole[number * 8 : number * 8 + 8]
            assert ids.to_pylist() == real + [0] * (8 - len(real)) and mask.to_pylist() == [True] * len(real) + [False] * (8 - len(real))


def plain_runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("min_words", [2, 5, 12, 20])
def test_runs_equal_a_search_with_every_period(min_words):
    rng = np.random.default_rng(min_words)
    for _ in range(150):
        unit = np.tile(rng.integers(0, 2, rng.integers(1, 6)), 20)[: rng.integers(1, 40)]
        fibonacci = [0]
        for _ in range(int(rng.integers(2, 8))):
            fibonacci = fibonacci + fibonacci[: len(fibonacci) * 5 // 8 + 1]
        parts = [rng.integers(0, 2, rng.integers(0, 60)), np.concatenate([unit, rng.integers(0, 3, 2), unit]), np.array(fibonacci[:90])]
        text = np.concatenate([x for i, part in enumerate(parts) for x in (part, [100 + i])]).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
        expected = sorted((s + starts[i], n, p) for i, part in enumerate(parts) for s, n, p in plain_runs(part.tolist(), min_words))
        low, high, period = runs(text, starts, min_words)
        assert sorted(zip(low, high - low, period)) == expected


def test_periodic_runs_of_odd_texts(spark):
    texts = [*ODD, "say it " * 6 + "once more", "a b c\n" * 2]
    rows = [(i, t, "i", "s") for i, t in enumerate(texts)] + [(None, None, "i", "s")]
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for i, t in enumerate(texts[:-2]):
        if i != 8:
            words = (t or "").replace("\t", " ").split(" ")
            assert found[i].runs == [] and found[i].collapsed == " ".join(w for w in words if w.strip("\n"))
    assert [tuple(r) for r in found[8].runs] == [(0, 30_000, 1)] and found[8].collapsed == "x"
    assert [tuple(r) for r in found[12].runs] == [(0, 12, 2)] and found[12].collapsed == "say it once more"
    assert found[13].runs == []
    assert periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


def plain_trie(conversations):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
        ends[conversations[c]].append(c)
    children = collections.Counter(path[:-1] for path in members if path)
    out = collections.Counter()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = members[path[:-1]][0] if path else None
        out[own[0], len(path), parent, len(own), children[path], sum(not children[p] for p in below), saved, tuple(ends[path])] += 1
    return out


def test_trie_equals_comparing_all_beginnings(spark):
    rng = np.random.default_rng(3)
    conversations = {}
    for c in range(0, 300, 2):
        lead = conversations.get(int(rng.integers(0, c + 1)), ())
        own = tuple((str(rng.choice(["user", "assistant"])), "é" * int(rng.integers(0, 3))) for _ in range(rng.integers(0, 4)))
        conversations[c] = lead[: rng.integers(0, 9)] + own
    for c in range(1, 200, 2):  # many copies of one conversation
        conversations[c] = conversations[0] + (("user", "copied"),) * 5
    rows = [(c, i or None, role, text or None, "n") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", "n")], "conv_id long, turn long, role string, text string, node string")
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    ends = trie.ends.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("conv_ids"))).alias("ends"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    found = trie.nodes.join(ends, "node", "left").select(*columns, F.coalesce("ends", F.array().cast("array<long>")).alias("ends"))
    assert collections.Counter((*r[:-1], tuple(r.ends)) for r in found.collect()) == plain_trie(conversations)


def test_trie_without_conversations_is_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).nodes.count() == 0
