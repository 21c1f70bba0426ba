"""Several different SentencePiece segmentations of each text, sampled without replacement.

A text's lattice holds every piece of the vocabulary that matches at any of its characters, and
single bytes for a character without a piece of its own. Rarer pieces weigh less; a path's
probability is the product of its weights over the sum of those of all paths, which is summed from
the end of each pre-token. No piece crosses pre-tokens, so each distinct one has its lattice built once.

The Gumbel top-k method adds Gumbel noise to the log probability of every path and takes the best ones,
which is sampling without replacement. An A* search finds them without listing paths: a set of
paths that share a beginning has one noisy maximum, which can be drawn for the set as a whole, so
only the best set is opened each time. The noise is seeded by the row's key; any run gives the same.

The noisy value of the first path left out tells how likely each of the others was to be included.
"""

from __future__ import annotations

import os
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logferry.llm.tables import table
from logferry.llm.text import mix, raw, slices
from logferry.llm.token_counts import plain_model, pre_tokens

SAMPLES = 2
#: Weight of the n-th piece is n to this power, inverted; lower values sample more cuts.
EVENNESS = 0.5


@dataclass
class Vocabulary:
    """For each piece its UTF-8 bytes and log weight, and the tree of all pieces' bytes.

    ``steps`` has 256 times a state of the tree plus the byte that leads on to the state in
    ``reached``. ``ends`` is the piece that ends in a state, or -1. ``single`` is the piece of each
    byte value.
    """

    data: np.ndarray
    offsets: np.ndarray
    weight: np.ndarray
    steps: np.ndarray
    reached: np.ndarray
    ends: np.ndarray
    single: np.ndarray
    table: np.ndarray | None = None

    def following(self) -> np.ndarray:
        """The state after each state and byte, 0 for none; made where it is used, as it is large."""
        if self.table is None:
            self.table = np.zeros(256 * len(self.ends), np.int32)
            self.table[self.steps] = self.reached
        return self.table


@dataclass
class Lattice:
    """All segmentations of some texts. A node is a place in a text, an edge a piece from one to another.

    ``begin`` is the first node of each text. Edges of a node are neighbours and form a group:
    ``group`` is that of each node (-1 at the end of a text), ``owner`` that of each edge, and
    ``first`` where each starts. An edge has its ``piece``, the node it leads to, the log chance to
    be taken from its node, the log chance of all others there, and the sum of the chances up to it.
    """

    begin: np.ndarray
    group: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    piece: np.ndarray
    target: np.ndarray
    log_chance: np.ndarray
    log_others: np.ndarray
    summed: np.ndarray


def vocabulary_of(model_path: str) -> Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(size)]
    texts = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() * plain[i] for i, n in enumerate(names)]
    rank = np.where(plain, np.arange(size), size)  # pieces are ordered from frequent to rare; bytes have no rank
    tree: dict[int, int] = {}
    ends = {}
    for i in np.flatnonzero(plain).tolist():
        state = 0
        for byte in texts[i]:
            state = tree.setdefault(state << 8 | byte, len(tree) + 1)
        ends[state] = i
    steps = np.array(sorted(tree), np.int32)
    single = np.full(256, model.unk_id())
    for i in range(size):
        if model.is_byte(i):
            single[texts[i][0]] = i
    return Vocabulary(
        np.frombuffer(b"".join(texts), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in texts])]),
        -EVENNESS * np.log(2.0 + rank),
        steps,
        np.array([tree[x] for x in steps.tolist()], np.int32),
        np.array([ends.get(x, -1) for x in range(len(tree) + 1)]),
        single,
    )


def lattice_of(texts: pa.Array, vocabulary: Vocabulary) -> Lattice:
    """The lattice of each text. A line break ends it, as no piece holds one."""
    data, offsets = raw(pc.binary_join_element_wise(pc.replace_substring(texts.cast(pa.string()), "▁", " "), "", "\n"))
    last = np.repeat(offsets[1:] - 1, np.diff(offsets))
    place = np.arange(len(data))
    head = (data & 0xC0) != 0x80
    heads = np.flatnonzero(head)
    width = np.diff(np.append(heads, len(data)))
    inside = heads < last[heads]
    at, wide, state, length = heads[inside], width[inside], np.zeros(inside.sum(), np.int32), 0
    following = vocabulary.following()
    own = np.zeros(len(data), bool)
    found = []
    while len(at):
        state = following[state << 8 | data[at + length]]
        on = np.flatnonzero(state)
        at, wide, state = at[on], wide[on], state[on]
        length += 1
        piece = vocabulary.ends[state]
        own[at[(piece >= 0) & (wide == length)]] = True
        found.append((at[piece >= 0], at[piece >= 0] + length, piece[piece >= 0]))
    bare = np.flatnonzero(~np.repeat(own[heads], width) & (place < last))
    found.append((bare, bare + 1, vocabulary.single[data[bare]]))
    source, target, piece = (np.concatenate(x) for x in zip(*found))

    # Nearest to the end first, so that the sums behind an edge are known before it is used.
    left = last[source] - source
    order = np.argsort(left * len(data) + source)
    source, target, piece, left = source[order], target[order], piece[order], left[order]
    new = np.ones(len(source), bool)
    new[1:] = source[1:] != source[:-1]
    first = np.append(np.flatnonzero(new), len(source))
    owner = np.cumsum(new) - 1
    weight = vocabulary.weight[piece]
    behind = np.zeros(len(data))
    levels = np.append(np.flatnonzero(np.diff(left[first[:-1]], prepend=-1)), len(first) - 1).tolist()
    for a, b in zip(levels, levels[1:]):
        low, high = first[a], first[b]
        behind[source[first[a:b]]] = np.logaddexp.reduceat(weight[low:high] + behind[target[low:high]], first[a:b] - low)
    log_chance = weight + behind[target] - behind[source]
    chance = np.exp(log_chance)
    # Of an edge that is nearly certain, the others are summed, as 1 less its chance would be inexact.
    likely = chance > 0.5
    others = np.where(likely, np.bincount(owner, np.where(likely, 0, chance), len(first) - 1)[owner], 1 - chance)
    before = np.cumsum(chance) - chance
    group = np.full(len(data), -1)
    group[source[first[:-1]]] = np.arange(len(first) - 1)
    with np.errstate(divide="ignore"):
        return Lattice(offsets[:-1], group, first, owner, piece, target, log_chance, np.log(others), owner + before + chance - before[first[:-1]][owner])


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i]`` to ``starts[i] + lengths[i]`` for every i in a row."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The UTF-8 text of a segmentation."""
    at = vocabulary.offsets[ids]
    return vocabulary.data[gather(at, vocabulary.offsets[ids + 1] - at)].tobytes()[1:]


def taken(lattice: Lattice, group: np.ndarray, dice: np.ndarray) -> np.ndarray:
    """An edge of each group by their chances, for ``dice`` from 0 to 1. Groups are small, so their
    edges are tried one after another."""
    edges, last, wanted = lattice.first[group], lattice.first[group + 1] - 1, group + dice
    on = np.flatnonzero((edges < last) & (lattice.summed[edges] <= wanted))
    while len(on):
        edges[on] += 1
        on = on[(edges[on] < last[on]) & (lattice.summed[edges[on]] <= wanted[on])]
    return edges


def draw(lattice: Lattice, texts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A path through each of ``texts``, drawn by its chance: the edges of all, and where each path starts."""
    owner, group, steps = np.arange(len(texts)), lattice.group[lattice.begin[texts]], []
    sizes = np.zeros(len(texts), np.int64)
    while True:
        on = group >= 0
        owner, group, seeds = owner[on], group[on], seeds[on] + np.uint64(0x9E3779B97F4A7C15)
        if not len(owner):
            break
        edges = taken(lattice, group, (mix(seeds) >> np.uint64(11)) * 2.0**-53)
        steps.append((owner, edges))
        sizes[owner] += 1
        group = lattice.group[lattice.target[edges]]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    path = np.empty(bounds[-1], np.int64)
    for n, (owner, edges) in enumerate(steps):
        path[bounds[owner] + n] = edges
    return path, bounds


def sampled_paths(
    lattice: Lattice, samples: int, rng: np.random.Generator
) -> Generator[int, tuple[np.ndarray, np.ndarray], tuple[list[tuple[np.ndarray, float]], float]]:
    """Different paths through the pre-tokens of a text as edges and log probability, best noisy value
    first, and the noisy value of the next one (minus infinity if there is none).

    There are as many as ``samples`` or as many as exist. For each path the search yields the
    pre-token from which on it needs a drawn one, and takes the edges and where each pre-token starts.
    """

    def opened(path, begin, before, top, others=None):
        """The path's sets of siblings from edge ``begin`` on: their noisy maxima, none above ``top``."""
        edges = path[begin:]
        reached = np.concatenate([[before], before + np.cumsum(lattice.log_chance[edges])])
        place = lattice.log_others[edges]
        if others is not None:
            place[0] = others
        place += reached[:-1]
        return place - np.log(rng.standard_exponential(len(place)) + np.exp(place - top)), reached

    path, begins = yield 0
    top = -np.log(rng.standard_exponential())
    values, reached = opened(path, 0, 0.0, top)
    paths = [(path, float(reached[-1]))]
    # Path, where its pre-tokens begin, first edge of its own sets, their maxima, log probabilities, edges taken before at the first
    nodes = [(path, begins, 0, values, reached, [])]
    while True:
        path, begins, begin, values, reached, before = max(nodes, key=lambda x: x[3].max(initial=-np.inf))
        at = int(values.argmax()) if len(values) else 0
        top = float(values[at]) if len(values) else -np.inf
        if len(paths) == samples or top == -np.inf:
            return paths, top
        values[at] = -np.inf
        spent = float(reached[at])
        used = [*(before if at == 0 else []), int(path[begin + at])]
        at += begin
        group = lattice.owner[path[at]]
        options = np.setdiff1d(np.arange(lattice.first[group], lattice.first[group + 1]), used)
        chance = np.exp(lattice.log_chance[options])
        summed = np.cumsum(chance)
        choice = min(int(np.searchsorted(summed, rng.random() * summed[-1], side="right")), len(options) - 1)
        rest = float(np.delete(chance, choice).sum())
        tail = [int(options[choice])]
        while (group := lattice.group[lattice.target[tail[-1]]]) >= 0:
            tail.append(int(taken(lattice, np.array([group]), rng.random())[0]))
        word = int(np.searchsorted(begins, at, side="right"))
        later, later_begins = yield word
        begins = np.concatenate([begins[:word], later_begins + at + len(tail)])
        path = np.concatenate([path[:at], tail, later])
        values, reached = opened(path, at, spent, top, np.log(rest) if rest else -np.inf)
        paths.append((path, float(reached[-1])))
        nodes.append((path, begins, at, values, reached, used))


def sampled_texts(lattice: Lattice, index: np.ndarray, starts: np.ndarray, stops: np.ndarray, seeds: np.ndarray, samples: int) -> list:
    """What ``sampled_paths`` finds for every text, given the lattice's number of each pre-token in
    ``index`` and where each text starts and stops there. What the searches ask for is drawn together."""
    place = np.arange(len(index), dtype=np.uint64) - np.repeat(starts, np.diff(starts, append=len(index))).astype(np.uint64)
    word = mix(np.repeat(seeds, np.diff(starts, append=len(index))) + place)
    searches = [sampled_paths(lattice, samples, np.random.Generator(np.random.SFC64(seed))) for seed in seeds.tolist()]
    found = [None] * len(searches)
    waiting = [(i, next(search)) for i, search in enumerate(searches)]
    for n in range(samples):
        texts, begins = np.array(waiting, np.int64).reshape(-1, 2).T
        lengths = stops[texts] - starts[texts] - begins
        at = gather(starts[texts] + begins, lengths)
        edges, bounds = draw(lattice, index[at], mix(word[at] + np.uint64(n)))
        cuts, waiting = np.concatenate([[0], np.cumsum(lengths)]).tolist(), []
        for i, a, b in zip(texts.tolist(), cuts, cuts[1:]):
            try:
                waiting.append((i, searches[i].send((edges[bounds[a] : bounds[b]], bounds[a:b] - bounds[a]))))
            except StopIteration as end:
                found[i] = end.value
    return found


def segmentations(docs: DataFrame, model_path: str, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``samples`` rows for each row of ``docs``: ``id_col``, ``sample`` (from 1, best noisy value
    first), ``ids``, ``log_prob``, ``inclusion`` and ``round_trip``, whether the pieces decode to the text.

    A text with fewer segmentations gives fewer rows, all with inclusion 1; a null or empty text
    has one, without pieces. Rows that repeat id and text repeat their samples. The seed of a null
    id is made from the text. The model reads the character ``▁`` as a space, so a text that holds
    it does not come back.
    """
    plain_model(model_path)  # refuses a model whose pieces cross pre-tokens
    vocabulary = vocabulary_of(model_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.col(text_col))).alias("seed"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL("sample int, ids array<int>, log_prob double, inclusion double, round_trip boolean").fields])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, starts = pre_tokens(part["text"])
            lattice = lattice_of(found.dictionary, vocabulary)
            index = found.indices.to_numpy()
            ends = np.append(starts, len(index))
            seeds = pc.fill_null(part["seed"], 0).to_numpy().view(np.uint64)
            data, offsets = raw(part["text"])
            # The model puts a space before an empty text too, but that has no pieces.
            sampled = sampled_texts(lattice, index, starts, np.where(np.diff(offsets) > 0, ends[1:], starts), seeds, samples)
            owner, number, lists, logs, scores, same = [], [], [], [], [], []
            for i, (paths, left_out) in enumerate(sampled):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                for n, (path, log_prob) in enumerate(paths):
                    ids = lattice.piece[path].astype(np.int32)
                    owner.append(i), number.append(n + 1), lists.append(ids), logs.append(log_prob)
                    scores.append(-np.expm1(-np.exp(min(log_prob - left_out, 700.0))))
                    same.append(decode(ids, vocabulary) == text)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(lists)))
            columns = [part["id"].take(pa.array(owner)), pa.array(number, pa.int32()), arrays, pa.array(logs), pa.array(scores), pa.array(same)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(sample, schema).withColumnRenamed("id", id_col)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segmentations(table(spark, data_dir, "documents"), default_model())
