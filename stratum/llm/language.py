"""Language of each word in mixed texts by a linear-chain conditional random field.

A line of text is a chain of words. A word's features are its two- and
three-letter runs, with the word's ends as letters of their own (so they include
prefixes and suffixes), and the whole word as a lexicon entry, all hashed into
one table of weights per language. Learned transition weights tie neighbouring
words together, and the forward-backward algorithm gives every word its
probability for each language. A document gets the language with most words.

The field is fitted on a bounded sample of labelled lines. As a labelled line
mostly keeps to one language, training chains are spliced from pieces of two
lines, so that transitions see switches too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.wordhash import U, mix

TABLE_BITS = 17
LANGUAGE_DOCUMENTS = 300  # about so many sampled documents of each language
SAMPLE_LINES = 6000
LINE_CHARS = 600  # of a sampled training line
EPOCHS = 8
SLICE_CHARS = 1_000_000
UNKNOWN = "und"
_K2, _K3, _KW = (U(0x9E3779B97F4A7C15), U(0xC2B2AE3D27D4EB4F), U(0x165667B19E3779F9))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class Features:
    """Words of some lines: table rows of their letter runs, where each word's runs
    begin, the table row of each whole word, and the line of each word."""

    runs: np.ndarray
    begins: np.ndarray
    words: np.ndarray
    line: np.ndarray


def features(lines: list[str]) -> Features:
    """Row 0 of the table stands for no feature."""
    joined = ("\n" + "\n".join(lines).lower() + "\n\n").encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, np.uint32)
    inside = _letters()[codes]
    letter = np.where(inside, codes, 0).astype(U)
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])  # the place before each word
    if not len(begins):
        return Features(np.empty((0, 2), np.int32), begins, begins, begins)
    shift = U(64 - TABLE_BITS)
    a, b = letter[begins[0] : -2], letter[begins[0] + 1 : -1]
    pair = a * _K2 + b * _K3
    runs = np.empty((len(a), 2), np.int32)
    runs[:, 0] = (pair >> shift) | U(1)
    runs[:, 1] = ((pair * _KW + letter[begins[0] + 2 :] * _K2) >> shift) | U(1)
    within = b > 0
    after = np.flatnonzero(~within)
    runs[after, 1] = 0  # three letters from a word's last one would reach into the next word
    runs[after[a[after] == 0], 0] = 0
    starts = begins - begins[0]
    place = np.arange(len(a)) - np.repeat(starts, np.diff(starts, append=len(a)))
    spelled = (b + (place.astype(U) << U(21))) * _KW
    spelled = (spelled ^ (spelled >> U(29))) * _K2 * within
    words = (mix(np.add.reduceat(spelled, starts)) >> shift) | U(1)
    return Features(runs, starts, words.astype(np.int32), np.cumsum(codes == 10)[begins] - 1)


@dataclass
class Field:
    """A fitted model: languages, weights (features x languages), transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, found: Features) -> np.ndarray:
        each = self.weights.take(found.runs[:, 0], axis=0)
        each += self.weights.take(found.runs[:, 1], axis=0)
        return np.add.reduceat(each, found.begins, axis=0) + self.weights[found.words]

    def _messages(self, found: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward messages, local scores and moves; all chains advance together."""
        scores = self.word_scores(found)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.transitions)
        firsts = np.flatnonzero(np.diff(found.line, prepend=-1))
        lengths = np.diff(firsts, append=len(found.line))
        order = np.argsort(-lengths, kind="stable")
        firsts, lengths = firsts[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        forward, backward = local.copy(), np.ones_like(local)
        forward[firsts] /= forward[firsts].sum(axis=1, keepdims=True)
        for t in range(1, lengths[0]):
            at = firsts[: running[t]] + t
            now = forward[at - 1] @ move * local[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(lengths[0] - 1, 0, -1):
            at = firsts[: running[t]] + t
            now = (backward[at] * local[at]) @ move.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        return forward, backward, local, move

    def marginals(self, found: Features) -> np.ndarray:
        """Each word's probability for each language."""
        forward, backward, _, _ = self._messages(found)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def expectations(self, found: Features) -> tuple[np.ndarray, np.ndarray]:
        """The marginals, and the expected transitions summed over all chains."""
        forward, backward, local, move = self._messages(found)
        both = forward * backward
        second = np.flatnonzero(np.diff(found.line, prepend=-1) == 0)
        pairs = forward[second - 1][:, :, None] * move * (local[second] * backward[second])[:, None, :]
        return both / both.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_field(lines: list[str], labels: list[str], seed: int = 5) -> Field:
    """A field fitted by adaptive gradient steps on chains spliced from two lines each."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    n = len(languages)
    field = Field(languages, np.zeros((1 << TABLE_BITS, n), np.float32), np.zeros((n, n)))
    paces = [np.full_like(field.weights, 1e-3), np.full((n, n), 1e-3)]
    code = {name: k for k, name in enumerate(languages)}
    runs = [(line.split(), code[label]) for line, label in zip(lines, labels)]
    for _ in range(EPOCHS):
        order = rng.permutation(len(runs))
        for some in np.array_split(order, max(1, len(order) // 200)):
            halves: list[list[str]] = [[], []]
            partners = rng.permutation(some)
            for one, two in zip(some, partners):
                (a, _), (b, _) = runs[one], runs[two]
                halves[0].append(" ".join(a[int(rng.integers(0, len(a) + 1)):]))
                halves[1].append(" ".join(b[: int(rng.integers(0, len(b) + 1))]))
            found = features([" ".join(pair) for pair in zip(*halves)])
            counts = np.column_stack([np.bincount(features(half).line, minlength=len(some)) for half in halves])
            spoken = np.column_stack([[runs[k][1] for k in some], [runs[k][1] for k in partners]])
            wanted = np.repeat(spoken.ravel(), counts.ravel())
            if not len(found.begins):
                continue
            likely, moves = field.expectations(found)
            gap = np.eye(n)[wanted] - likely
            seen = np.zeros((n, n))
            inner = np.flatnonzero(np.diff(found.line, prepend=-1) == 0)
            np.add.at(seen, (wanted[inner - 1], wanted[inner]), 1)
            word = np.repeat(np.arange(len(gap)), np.diff(found.begins, append=len(found.runs)))
            slope = np.zeros_like(field.weights)
            np.add.at(slope, found.words, gap.astype(np.float32))
            for run in found.runs.T:
                np.add.at(slope, run[run > 0], gap[word[run > 0]].astype(np.float32))
            for value, step, pace in ((field.weights, slope, paces[0]), (field.transitions, seen - moves, paces[1])):
                step = step / len(some)
                pace += step**2
                value += 0.1 * step / np.sqrt(pace)
            field.weights[0] = 0
    return field


def _predicted(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            votes = np.zeros((len(texts), len(field.languages)))
            start = 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= SLICE_CHARS:
                    size += len(texts[stop])
                    stop += 1
                lines = [t.split("\n") for t in texts[start:stop]]
                found = features([line for part in lines for line in part])
                if len(found.begins):
                    text_of = np.repeat(np.arange(start, stop), [len(part) for part in lines])[found.line]
                    np.add.at(votes, text_of, field.marginals(found))
                start = stop
            total = votes.sum(axis=1)
            best = votes.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([field.languages[k] if n else UNKNOWN for k, n in zip(best, total)], pa.string()),
                pa.array(np.minimum(votes.max(axis=1) / np.maximum(total, 1e-300), 1.0))], ["doc_id", "lang_pred", "score"])
    return run


def training_lines(documents: DataFrame) -> tuple[list[str], list[str]]:
    """A bounded sample of lines with their document's language, about as many
    documents of each; it depends only on doc_id and text."""
    counts = {r["lang"]: r["count"] for r in documents.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, LANGUAGE_DOCUMENTS / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    lines = documents.filter(draw < share[F.col("lang")]).select("lang", F.explode(F.split("text", "\n")).alias("line"))
    rows = (lines.select("lang", F.substring("line", 1, LINE_CHARS).alias("line")).filter(F.col("line").rlike("\\p{L}"))
            .orderBy(F.xxhash64("line"), "line", "lang").limit(SAMPLE_LINES).collect())
    return [r["line"] for r in rows], [r["lang"] for r in rows]


def predicted_languages(documents: DataFrame, training: Column) -> DataFrame:
    """doc_id, lang_pred and score (the share of the text's words, by
    probability) for each row of ``documents`` (doc_id, text, lang).

    The field learns from the rows where ``training`` holds and text and lang are
    not null, and sees only the text of a row when it predicts. A null text, one
    without letters, or any text if there is nothing to learn from, gives ``und``
    and 0. Ties go to the language first in the alphabet.
    """
    lines, labels = training_lines(documents.filter(training & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    field = fit_field(lines, labels) if lines else Field([UNKNOWN], np.zeros((1 << TABLE_BITS, 1), np.float32), np.zeros((1, 1)))
    found = documents.select("doc_id", "text").mapInArrow(_predicted(field), "doc_id long, lang_pred string, score double")
    return found if lines else found.withColumn("score", F.lit(0.0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by doc_id, is never learned from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return predicted_languages(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
