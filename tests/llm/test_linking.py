"""Groups of similar texts against comparing every pair; all texts are made up for the tests."""

import itertools

import numpy as np
import pyarrow as pa

from logferry.llm import linking
from logferry.llm.line_dedup import sorted_shingles
from logferry.llm.tables import BATCH_BYTES_KEY, stored
from logferry.llm.text import similarity


def variants(seeds=4, each=12):
    """Lines that differ from a common one in a few words, so that some pairs are just not similar."""
    rng = np.random.default_rng(7)
    out = []
    for _ in range(seeds):
        base = [f"w{x}" for x in rng.integers(0, 900, 50)]
        for _ in range(each):
            words = list(base)
            for at in rng.integers(0, 50, rng.integers(0, 6)):
                words[at] = f"x{rng.integers(0, 900)}"
            out.append(" ".join(words))
    return out


def parts(n, links):
    """The smallest member of each number's component."""
    own = list(range(n))
    for a, b in links:
        low, high = sorted((own[a], own[b]))
        own = [low if x == high else x for x in own]
    return own


def similar_pairs(texts):
    ordered, at = sorted_shingles(pa.array(texts))
    sets = [ordered[a:b] for a, b in itertools.pairwise(at)]
    return [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if similarity(sets[i], sets[j]) >= 0.8]


def test_joining_links_are_few_and_join_all():
    texts = variants()
    pairs = similar_pairs(texts)
    links = linking.joining_links(*sorted_shingles(pa.array(texts)), np.arange(len(texts)), 0.8)
    assert parts(len(texts), links) == parts(len(texts), pairs)
    assert len(links) == len(texts) - len(set(parts(len(texts), pairs))) < len(pairs)


def test_a_group_cut_into_blocks_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 3000)
    texts = variants()
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    groups = rows.selectExpr("1L AS group", "row", "row AS class")
    found = linking.links_within(groups, rows, sorted_shingles, 0.8).collect()
    assert parts(len(texts), [(r.a, r.b) for r in found]) == parts(len(texts), similar_pairs(texts))


def test_texts_compared_in_several_steps_are_joined_alike(monkeypatch):
    texts = variants()
    shingled = sorted_shingles(pa.array(texts))
    wanted = parts(len(texts), similar_pairs(texts))
    for at_once in (1, 5000, 1 << 20):
        monkeypatch.setattr(linking, "COMPARED_AT_ONCE", at_once)
        assert parts(len(texts), linking.joining_links(*shingled, np.arange(len(texts)), 0.8)) == wanted


def test_long_texts_reach_python_tasks_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows], pa.int64())})

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('made up ', 1000) AS text")
    before = spark.conf.get(BATCH_BYTES_KEY, None)
    assert stored(texts.mapInArrow(sizes, "rows long"), "batch-sizes").selectExpr("max(rows)").first()[0] < 1000
    assert spark.conf.get(BATCH_BYTES_KEY, None) == before
