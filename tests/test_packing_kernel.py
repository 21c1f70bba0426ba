"""The vectorised next-fit arithmetic against the plain sequential definition."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logferry.operators import packing_kernel as K

EDGE_CASES = [
    ([4, 6], [0, 0]),
    ([4, 7], [0, 1]),
    ([6, 6, 6], [0, 1, 2]),
    ([6, 5, 4], [0, 1, 1]),
    ([3, 11, 3], [0, 1, 2]),
    ([11, 3], [0, 1]),
    ([11, 0], [0, 1]),
    ([0, 0, 10, 0], [0, 0, 0, 0]),
]


def test_edge_cases_limit_10():
    for sizes, expected in EDGE_CASES:
        assert K.sequential_next_fit(sizes, 10) == expected
        got, _, _ = K.assign(np.array(sizes, dtype=np.int64), K.NO_BATCH, 0, 10)
        assert got.tolist() == expected, sizes


def test_empty_run_opens_nothing():
    got, used, n = K.assign(np.zeros(0, dtype=np.int64), K.NO_BATCH, 0, 10)
    assert got.tolist() == [] and n == 0


def _stitched(sizes, limit, cuts):
    """Number a run chunk by chunk: summaries give each chunk's entry state."""
    chunks = np.split(np.array(sizes, dtype=np.int64), cuts)
    chunks = [c for c in chunks if len(c)]
    state = (K.NO_BATCH, 0, -1)
    out = []
    for i, c in enumerate(chunks):
        total, thr, rk, us, ow, _ = K.summarize(c, limit, i)
        numbers, _, _ = K.assign(c, state[0], state[1], limit)
        out.extend(numbers.tolist())
        state = K.evaluate((total, thr, rk, us, ow), state[0], state[1], state[2], limit)
    return out, state


sizes_st = st.lists(
    st.one_of(st.integers(0, 12), st.integers(0, 3), st.just(5)), min_size=1, max_size=60
)


@settings(max_examples=400, deadline=None)
@given(sizes=sizes_st, limit=st.integers(1, 15), data=st.data())
def test_chunked_equals_sequential(sizes, limit, data):
    cuts = sorted(set(data.draw(st.lists(st.integers(1, max(1, len(sizes) - 1)), max_size=6))))
    got, _ = _stitched(sizes, limit, cuts)
    assert got == K.sequential_next_fit(sizes, limit)


@settings(max_examples=300, deadline=None)
@given(sizes=sizes_st, limit=st.integers(1, 15), data=st.data())
def test_composed_summary_equals_chunk_by_chunk(sizes, limit, data):
    cuts = sorted(set(data.draw(st.lists(st.integers(1, max(1, len(sizes) - 1)), max_size=6))))
    chunks = [c for c in np.split(np.array(sizes, dtype=np.int64), cuts) if len(c)]
    summaries = [K.summarize(c, limit, i)[:5] for i, c in enumerate(chunks)]
    composed = summaries[0]
    for s in summaries[1:]:
        composed = K.compose(composed, s, limit)
    for used in [K.NO_BATCH] + list(range(0, limit + 1)):
        state = (used, 3, -7)
        for s in summaries:
            state = K.evaluate(s, *state, limit)
        assert K.evaluate(composed, used, 3, -7, limit) == state
