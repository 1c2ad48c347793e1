"""Encoding of texts into sentence pieces by sampling distinct segmentations.

The pieces that fit a text form a lattice. A segmentation's probability is the
product of its pieces' weights, normalised over the whole lattice; weights fall
with a piece's rank in the vocabulary by Zipf's law. The k samples without
replacement are those with the largest Gumbel-perturbed log-probabilities. They are
found without listing all segmentations, by a best-first search over sets of them:
the bound of a set is the largest perturbed value in it, drawn from its exact mass.

Pieces do not reach over the start of a word, so a text's lattice is a chain of its
words' lattices, and the search has one node for each word: all segmentations that
agree with a sample up to this word and differ there. Taking such a set out of the
queue fixes this word; the words after it are drawn anew. Both the lattices of the
different words and the draws of many texts at once are made with NumPy.

Each sample carries its inclusion score, the probability that it would exceed the
first value that was not sampled; weighting by its inverse gives unbiased sums over
all segmentations.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.wordhash import U, mix

SAMPLES = 4
SLICE = 1_000_000  # characters encoded together, which bounds a task's memory; one text may be longer
NEAR = 48  # words of a sample with sets of their own in the queue; all later ones share one until it is needed
CHUNK = re.compile("▁+[^▁]*|[^▁]+")
SPACE = "▁"
STEP = U(0x9E3779B97F4A7C15)  # between the seeds of successive draws


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """A number in (0, 1) for each seed."""
    return ((mix(seeds) >> U(12)).astype(float) + 0.5) / 2**52


class Vocabulary:
    """The pieces of a SentencePiece model as a tree of characters, with their log-weights."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.weights = -np.log(np.arange(n) + 10.0)
        self.weights -= np.log(np.exp(self.weights).sum())
        self.bytes, nodes, ids = {}, {}, [-1]
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                node = 0
                for character in piece:
                    key = node << 21 | ord(character)
                    if key not in nodes:
                        nodes[key] = len(ids)
                        ids.append(-1)
                    node = nodes[key]
                ids[node] = i
        self.keys = np.array(sorted(nodes))  # parent and character of each node
        self.nodes = np.array([nodes[key] for key in self.keys.tolist()])
        self.ids = np.array(ids)
        self.decode = model.decode


class Lattices:
    """The lattices of many words. A node is a place in a word and an edge a piece that
    starts there; the edges of a node lie together, from ``first``. ``weight`` is an edge's
    log-probability at its node, ``upto`` the sum of probabilities up to it, and
    ``others`` that of the node's other edges."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        codes = np.frombuffer("".join([w + "\0" for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), int, len(words))
        ends = np.cumsum(lengths + 1) - 1
        self.start = ends - lengths
        n = len(codes)
        left = np.repeat(ends, lengths + 1) - np.arange(n)  # characters to the end of the word
        at, node, depth, found = np.flatnonzero(left), 0, 0, []
        while len(at):
            key = node << 21 | codes[at + depth]
            place = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
            hit = np.flatnonzero(vocabulary.keys[place] == key)
            at, node, depth = at[hit], vocabulary.nodes[place[hit]], depth + 1
            ids = vocabulary.ids[node]
            whole = np.flatnonzero(ids >= 0)
            found.append((at[whole], at[whole] + depth, ids[whole], vocabulary.weights[ids[whole]]))
            longer = np.flatnonzero(left[at] > depth)
            at, node = at[longer], node[longer]
        bare = left > 0  # characters that are no piece are written as bytes
        if found:
            bare[found[0][0]] = False
        bare = np.flatnonzero(bare)
        spelled = [[vocabulary.bytes[b] for b in chr(c).encode("utf-8", "replace")] for c in codes[bare].tolist()]
        found.append((bare, bare + 1, np.array([s[0] for s in spelled], int), vocabulary.weights[-1] * np.array([len(s) for s in spelled])))
        # Long pieces come first at each node: they are the most probable, so a draw ends early.
        source, to, self.id, weight = (np.concatenate(x) for x in zip(*reversed(found)))
        order = np.argsort(source, kind="stable")
        spelled_edges = np.flatnonzero(order < len(bare))  # in the order of ``bare``
        source, to, self.id, weight = source[order], to[order], self.id[order], weight[order]

        mass = np.zeros(n)  # log-mass of all ways to the end of the word
        distance = left[source]
        order = np.argsort(distance.astype(np.uint16) if len(left) and left.max() < 1 << 16 else distance, kind="stable")
        cuts = np.flatnonzero(np.diff(distance[order], prepend=0, append=0))
        for a, b in zip(cuts, cuts[1:]):
            edges = order[a:b]
            begins = np.flatnonzero(np.diff(source[edges], prepend=-1))
            mass[source[edges[begins]]] = np.logaddexp.reduceat(weight[edges] + mass[to[edges]], begins)
        self.weight = weight + mass[to] - mass[source]

        edges_at = np.bincount(source, minlength=n)
        self.first = np.cumsum(edges_at) - edges_at
        self.first[edges_at == 0] = -1  # the end of a word
        share = np.exp(self.weight)
        self.upto, self.others, after = np.empty(len(share)), np.empty(len(share)), np.zeros(n)
        most = int(edges_at.max(initial=0))
        sums = np.zeros(n)
        for k in range(most):
            nodes = np.flatnonzero(edges_at > k)
            edge = self.first[nodes] + k
            self.others[edge] = sums[nodes]
            sums[nodes] += share[edge]
            self.upto[edge] = sums[nodes]
        for k in reversed(range(most)):
            nodes = np.flatnonzero(edges_at > k)
            edge = self.first[nodes] + k
            self.others[edge] += after[nodes]
            after[nodes] += share[edge]
        last = np.flatnonzero(edges_at)
        self.upto[self.first[last] + edges_at[last] - 1] = 2  # the last edge takes what rounding leaves
        self.to, self.edges_at, self.first = to.astype(np.int32), edges_at, self.first.astype(np.int32)
        more = np.array([len(s) - 1 for s in spelled], int)
        if more.any():  # further bytes of a character: nodes with one edge each
            ids = np.array([i for s in spelled for i in s[1:]])
            following, ends = n + 1 + np.arange(len(ids)), np.cumsum(more)
            long = more > 0
            following[ends[long] - 1] = bare[long] + 1
            self.to[spelled_edges[long]] = n + (ends - more)[long]
            self.first = np.concatenate([self.first, len(to) + np.arange(len(ids), dtype=np.int32)])
            self.edges_at = np.concatenate([edges_at, np.ones(len(ids), int)])
            self.to, self.id = np.concatenate([self.to, following.astype(np.int32)]), np.concatenate([self.id, ids])
            self.upto = np.concatenate([self.upto, np.full(len(ids), 2.0)])
            self.weight, self.others = (np.concatenate([x, np.zeros(len(ids))]) for x in (self.weight, self.others))

    def draws(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One random segmentation of each of ``words``: all edges in order, where each
        word's edges begin (and the last ones end), and its log-probability."""
        node, seed, at = self.start[words], seeds, np.arange(len(words), dtype=np.int32)
        weight, steps = np.zeros(len(words)), np.zeros(len(words), np.int32)
        taken = []
        while len(at):
            edge = self.first[node]
            drawn = _uniform(seed)
            open_ = np.flatnonzero(drawn >= self.upto[edge])
            while len(open_):
                edge[open_] += 1
                open_ = open_[drawn[open_] >= self.upto[edge[open_]]]
            taken.append((at, edge))
            weight[at] += self.weight[edge]
            steps[at] += 1
            node = self.to[edge]
            on = np.flatnonzero(self.first[node] >= 0)
            at, node, seed = at[on], node[on], seed[on] + STEP
        begins = np.concatenate([[0], np.cumsum(steps)])
        edges = np.empty(begins[-1], np.int32)
        for k, (at, edge) in enumerate(taken):
            edges[begins[at] + k] = edge
        return edges, begins, weight

    def other_mass(self, edges: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For words whose segmentations are ``edges`` from ``begins`` to ``ends``, the
        log-probability of all their other segmentations, -inf if there are none."""
        mass, before, at = np.zeros(len(begins)), np.ones(len(begins)), np.arange(len(begins))
        edge = begins.copy()
        while len(at := at[edge[at] < ends[at]]):
            now = edges[edge[at]]
            mass[at] += before[at] * self.others[now]
            before[at] *= np.exp(self.weight[now])
            edge[at] += 1
        with np.errstate(divide="ignore"):
            return np.log(mass)


def _below(bound: float, mass, exponential):
    """The largest perturbed value of a set of log-mass ``mass``, given that it is below ``bound``."""
    return bound - np.logaddexp(0, bound - mass + np.log(exponential))


class _Search:
    """The queue of one text: the best sets of segmentations not sampled yet. An entry
    has its bound, what its segmentations share (ids, log-probability, and the word
    after them), and what they differ from (``FROM``, edges of this word, or
    ``LATER``, edges and bounds of all words from here) or go on with (``WITH``, edges)."""

    FROM, WITH, LATER = range(3)

    def __init__(self, seed: int, first: int, end: int):
        self.seed, self.end = seed, end
        self.queue: list[tuple] = []
        self.samples: list[tuple[np.ndarray, float]] = []
        # What the sample that is being drawn begins with.
        self.ids, self.weight, self.word = np.empty(0, np.int32), 0.0, first
        self.bound = -math.log(-math.log(random.Random(seed).random() or 1e-300))

    def keep(self, entries: list[tuple], room: int) -> None:
        self.queue = sorted(self.queue + entries, key=lambda e: -e[0])[:room]

    def add_sample(self, edges: np.ndarray, begins: np.ndarray, weights: np.ndarray, ids: np.ndarray, others: np.ndarray,
                   draws: np.ndarray, room: int) -> None:
        """Note a sample whose words from ``word`` on are ``edges``, and queue the sets
        that agree with it up to one of the next words, or up to one after these.
        ``others`` has the log-masses by which the next words may differ, and ``draws``
        an exponential draw for each set."""
        sample, n = np.concatenate([self.ids, ids]), len(others)
        before = np.cumsum(np.concatenate([[self.weight], weights]))
        self.samples.append((sample, float(before[-1])))
        values = _below(self.bound, before[:n] + others, draws[:n])
        entries = [(float(values[i]), sample[: len(self.ids) + begins[i]], float(before[i]), self.word + i,
                    edges[begins[i] : begins[i + 1]].tolist(), self.FROM) for i in np.argsort(-values)[:room].tolist() if values[i] > -math.inf]
        if n < len(weights) and before[-1] < before[n]:
            mass = float(before[n]) + math.log(-math.expm1(float(before[-1] - before[n])))
            entries.append((float(_below(self.bound, mass, draws[n])), sample, float(before[n]), self.word + n,
                            (edges, begins[n:], len(self.ids)), self.LATER))
        self.keep(entries, room)

    def branch(self, lattices: Lattices, starts: np.ndarray, room: int) -> None:
        """Take the best set out of the queue, fix its word, and queue what else it holds.
        ``starts`` has the first node of each word."""
        bound, ids, weight, word, edges, kind = self.queue.pop(0)
        draw = random.Random(self.seed + len(self.samples))
        rest = []

        def siblings(node: int, but: int) -> list[tuple[int, float]]:
            first = int(lattices.first[node])
            return [(e, w) for e, w in enumerate(lattices.weight[first : first + int(lattices.edges_at[node])].tolist(), first) if e != but]

        def perturbed(mass: float) -> float:
            return mass - math.log(-math.log(draw.random() or 1e-300))

        def low(mass: float) -> float:
            gap = bound - mass + math.log(-math.log(draw.random() or 1e-300))
            return bound - max(gap, 0.0) - math.log1p(math.exp(-abs(gap)))

        if kind == self.LATER:  # it differs from ``edges`` at one of the words
            edges, begins, shared = edges
            words = [float(lattices.weight[edges[a:b]].sum()) for a, b in zip(begins.tolist(), begins[1:].tolist())]
            befores = (weight + np.cumsum([0.0, *words[:-1]])).tolist()
            masses = lattices.other_mass(edges, begins[:-1], begins[1:]).tolist()
            values = [perturbed(x + m) if m > -math.inf else -math.inf for x, m in zip(befores, masses)]
            best = values.index(max(values))
            sets = [(bound if i == best else low(befores[i] + m), ids[: shared + begins[i]], befores[i], word + i,
                     edges[begins[i] : begins[i + 1]].tolist(), self.FROM) for i, m in enumerate(masses) if m > -math.inf]
            self.keep(sets, room + 1)
            return self.branch(lattices, starts, room)
        if kind == self.FROM:  # it differs from ``edges`` at one of their nodes
            ways, so_far, node = [], weight, int(starts[word])
            for k, edge in enumerate(edges):
                ways += [(so_far + w, [*edges[:k], e]) for e, w in siblings(node, edge)]
                so_far, node = so_far + float(lattices.weight[edge]), int(lattices.to[edge])
            values = [perturbed(mass) for mass, _ in ways]
            best = values.index(max(values))
            so_far, edges = ways[best]
            rest = [(low(mass), ids, weight, word, way, self.WITH) for k, (mass, way) in enumerate(ways) if k != best]
        else:
            so_far = weight + float(lattices.weight[edges].sum())
        node = int(lattices.to[edges[-1]])
        while (first := int(lattices.first[node])) >= 0:
            upto = lattices.upto[first : first + int(lattices.edges_at[node])].tolist()
            drawn = draw.random()
            edge = first + next(i for i, share in enumerate(upto) if drawn < share)
            rest += [(low(so_far + w), ids, weight, word, [*edges, e], self.WITH) for e, w in siblings(node, edge)]
            edges = [*edges, edge]
            so_far, node = so_far + float(lattices.weight[edge]), int(lattices.to[edge])
        self.keep(rest, room)
        self.bound, self.weight, self.word = bound, so_far, word + 1
        self.ids = np.concatenate([ids, lattices.id[edges]])


def sampled_segmentations(vocabulary: Vocabulary, texts: list[str], seeds: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` distinct segmentations, best perturbed value first: ids,
    log-probability and inclusion score (1 when all segmentations are listed)."""
    types: dict[str, int] = {}
    words, cuts = [], [0]
    for text in texts:
        if text:
            words += [types.setdefault(c, len(types)) for c in CHUNK.findall(SPACE + text.replace(" ", SPACE))]
        cuts.append(len(words))
    lattices, words = Lattices(vocabulary, list(types)), np.array(words, int)
    searches = [_Search(seed, a, b) for seed, a, b in zip(seeds, cuts, cuts[1:])]
    text_seeds, text_starts, starts = np.array(seeds, U), np.array(cuts[:-1], U), lattices.start[words]
    active = np.arange(len(texts))
    for n in range(1, k + 1):
        firsts = np.array([searches[t].word for t in active], int)
        sizes = np.array([searches[t].end for t in active], int) - firsts
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(bounds[-1]) + np.repeat(firsts - bounds[:-1], sizes)
        draw_seeds = np.repeat(mix(text_seeds[active] + U(n * 2**32)) - text_starts[active] * STEP, sizes) + places.astype(U) * STEP
        edges, begins, weights = lattices.draws(words[places], mix(draw_seeds))
        ids = lattices.id[edges].astype(np.int32)
        near = np.minimum(sizes, NEAR)
        near_bounds = np.concatenate([[0], np.cumsum(near)])
        near_words = np.arange(near_bounds[-1]) + np.repeat(bounds[:-1] - near_bounds[:-1], near)
        others = lattices.other_mass(edges, begins[near_words], begins[near_words + 1])
        draws = -np.log(_uniform(np.concatenate([draw_seeds[near_words], mix(text_seeds[active] + U(n))])))
        tails = draws[len(near_words) :]
        for i, t in enumerate(active.tolist()):
            a, b, c, d = bounds[i], bounds[i + 1], near_bounds[i], near_bounds[i + 1]
            first, end = begins[a], begins[b]
            searches[t].add_sample(edges[first:end], begins[a : b + 1] - first, weights[a:b], ids[first:end], others[c:d],
                                   np.append(draws[c:d], tails[i]), k + 1 - n)
        if n < k:
            active = np.array([t for t in active.tolist() if searches[t].queue], int)
            for t in active.tolist():
                searches[t].branch(lattices, starts, k - n)
    out = []
    for search in searches:
        limit = search.queue[0][0] if search.queue else None
        out.append([(ids, weight, 1.0 if limit is None else -math.expm1(-math.exp(min(weight - limit, 700.0))))
                    for ids, weight in search.samples])
    return out


def _slices(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts that are encoded together."""
    parts = np.cumsum(lengths) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(lengths)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def sampled_encodings(rows: DataFrame, keys: list[str], model_path: str, k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations of each row's text: ``keys``,
    sample (from 1), ids, log_probability and inclusion.

    Draws depend only on ``seed`` and the row's keys, so repeated rows get equal
    samples. A null or empty text has one segmentation, the empty one. Columns
    other than ``keys`` and text are ignored."""
    kept = rows.select(*keys, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])

    def encoded(part: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
        names = zip(*(c.to_pylist() for c in part.columns[:-1]))
        seeds = [int.from_bytes(hashlib.blake2b(repr((seed, name)).encode(), digest_size=7).digest()) for name in names]
        found = sampled_segmentations(vocabulary, [t or "" for t in part.column(len(keys)).to_pylist()], seeds, k)
        source = [row for row, samples in enumerate(found) for _ in samples]
        number = [n for samples in found for n in range(1, len(samples) + 1)]
        ids, weight, inclusion = zip(*(sample for samples in found for sample in samples))
        ends = np.cumsum([0, *map(len, ids)])
        return pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(source)) for c in part.columns[:-1]), pa.array(number, pa.int32()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
             pa.array(weight), pa.array(inclusion)], [*keys, "sample", "ids", "log_probability", "inclusion"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_path)
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(len(keys))), 0).to_numpy(zero_copy_only=False)
            for a, b in _slices(lengths):
                yield encoded(batch.slice(a, b - a), vocabulary)

    return kept.mapInArrow(run, f"{schema}, sample int, ids array<int>, log_probability double, inclusion double")


def _table_encodings(spark: SparkSession, data_dir: str, table: str, keys: list[str]) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_encodings(spark.read.parquet(f"{data_dir}/{table}.parquet"), keys, path)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four sampled encodings of every text of ``documents``, one for each epoch of
    training, with the vocabulary in ``TOKENIZER_DIR``."""
    return _table_encodings(spark, data_dir, "documents", ["doc_id"])


def conversation_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four sampled encodings of every turn of ``conversations``, one for each epoch of
    fine-tuning, with the vocabulary in ``TOKENIZER_DIR``."""
    return _table_encodings(spark, data_dir, "conversations", ["conv_id", "turn"])
