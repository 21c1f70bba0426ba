"""Vectorised next-fit arithmetic on one ordered run of event sizes (numpy, no Spark).

Next-fit: the first event opens batch 0 with ``used = s``; each next event joins when
``used + s <= limit``, otherwise it opens the next batch with ``used = s``. An event larger
than the limit therefore stands alone, after the open batch is flushed.

Two views of a run are used by :mod:`logferry.operators.batching`:

* :func:`assign` numbers the events of a run given the state it is entered with.
* :func:`summarize` describes the whole run as a function of its entry state, so that runs
  (offset chunks of one log partition) can be packed in parallel and stitched exactly.

A *state* is ``(used, n_batches)``: the bytes in the open batch (``-1`` when no batch is open)
and how many batches were opened so far. A *summary* of a run is ``(total, thr, rank, used,
owner)``: entering with ``used = u`` the first new batch opens at the first event whose
inclusive prefix sum exceeds ``limit - u``. ``thr`` are the prefix sums at which that event
changes, ``rank[j]`` the batches opened from there to the end, ``used[j]`` the open batch's
bytes at the end and ``owner[j]`` the chunk holding the last opened batch. When ``limit - u``
reaches past the last threshold, nothing opens and the run adds ``total`` to ``u``.
"""

from __future__ import annotations

import numpy as np

NO_BATCH = -1


def next_start(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Inclusive prefix sums and, per event, where the next batch starts if one starts here."""
    n = len(sizes)
    prefix = np.cumsum(sizes, dtype=np.int64)
    before = prefix - sizes
    nxt = np.searchsorted(prefix, before + limit, side="right")
    np.maximum(nxt, np.arange(1, n + 1), out=nxt)
    return prefix, nxt.astype(np.int64)


def _rank_and_tail(nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointer jumping over ``nxt``: batches opened from each start, and the last start."""
    n = len(nxt)
    succ = np.append(nxt, n)
    rank = np.ones(n + 1, dtype=np.int64)
    rank[n] = 0
    tail = np.arange(n + 1, dtype=np.int64)
    active = np.nonzero(succ[:n] < n)[0]
    while active.size:
        s = succ[active]
        rank[active] += rank[s]
        tail[active] = tail[s]
        succ[active] = succ[s]
        active = active[succ[active] < n]
    return rank[:n], tail[:n]


def _first_start(prefix: np.ndarray, used: int, limit: int) -> int:
    if used < 0:
        return 0
    return int(np.searchsorted(prefix, limit - used, side="right"))


def assign(sizes: np.ndarray, used: int, n_batches: int, limit: int):
    """Batch numbers of one ordered run entered in state ``(used, n_batches)``.

    Returns ``(batch_no, used_out, n_batches_out)``. Events before the first start belong to
    the batch already open (number ``n_batches - 1``).
    """
    m = len(sizes)
    if m == 0:
        return np.zeros(0, dtype=np.int64), used, n_batches
    prefix, nxt = next_start(sizes, limit)
    j = _first_start(prefix, used, limit)
    flags = np.zeros(m, dtype=np.int64)
    last = -1
    while j < m:
        flags[j] = 1
        last = j
        j = int(nxt[j])
    batch_no = n_batches - 1 + np.cumsum(flags)
    opened = int(flags.sum())
    if last < 0:
        return batch_no, used + int(prefix[-1]), n_batches
    used_out = int(prefix[-1] - (prefix[last] - sizes[last]))
    return batch_no, used_out, n_batches + opened


def _compress(thr, rank, used, owner):
    keep = np.ones(len(thr), dtype=bool)
    keep[:-1] = (rank[:-1] != rank[1:]) | (used[:-1] != used[1:]) | (owner[:-1] != owner[1:])
    return thr[keep], rank[keep], used[keep], owner[keep]


def summarize(sizes: np.ndarray, limit: int, chunk: int):
    """Summary of one run (an offset chunk) as a function of its entry state."""
    n = len(sizes)
    prefix, nxt = next_start(sizes, limit)
    rank, tail = _rank_and_tail(nxt)
    total = int(prefix[-1])
    used_out = total - (prefix[tail] - sizes[tail])
    m = min(int(np.searchsorted(prefix, limit, side="right")), n - 1) + 1
    owner = np.full(m, chunk, dtype=np.int64)
    thr, rk, us, ow = _compress(prefix[:m].copy(), rank[:m].copy(), used_out[:m].copy(), owner)
    head = prefix[:m].copy()
    return total, thr, rk, us, ow, head


def evaluate(summary, used: int, n_batches: int, owner: int, limit: int):
    """Exit state ``(used, n_batches, owner)`` of a summarised run entered in the given state."""
    total, thr, rk, us, ow = summary
    j = 0 if used < 0 else int(np.searchsorted(thr, limit - used, side="right"))
    if j == len(thr):
        return used + total, n_batches, owner
    return int(us[j]), n_batches + int(rk[j]), int(ow[j])


def compose(a, b, limit: int):
    """Summary of run ``a`` followed by run ``b``."""
    ta, thra, rka, usa, owa = a
    tb, thrb, rkb, usb, owb = b
    jb = np.searchsorted(thrb, limit - usa, side="right")
    through = jb < len(thrb)
    jc = np.minimum(jb, len(thrb) - 1)
    rk1 = rka + np.where(through, rkb[jc], 0)
    us1 = np.where(through, usb[jc], usa + tb)
    ow1 = np.where(through, owb[jc], owa)
    if ta <= limit:
        thr2 = thrb + ta
        m = min(int(np.searchsorted(thr2, limit, side="right")), len(thr2) - 1) + 1
        thr = np.concatenate([thra, thr2[:m]])
        rk = np.concatenate([rk1, rkb[:m]])
        us = np.concatenate([us1, usb[:m]])
        ow = np.concatenate([ow1, owb[:m]])
    else:
        thr, rk, us, ow = thra, rk1, us1, ow1
    thr, rk, us, ow = _compress(thr, rk, us, ow)
    return ta + tb, thr, rk, us, ow


def sequential_next_fit(sizes, limit: int) -> list[int]:
    """Plain sequential next-fit, the definition the vectorised code must agree with."""
    out, used, batch = [], None, -1
    for s in sizes:
        if used is None or used + s > limit:
            batch += 1
            used = s
        else:
            used += s
        out.append(batch)
    return out
