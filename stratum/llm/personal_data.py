"""Personal data in text: exact patterns, and further spans by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Looser patterns propose further candidates, such as addresses written
with "at" and "dot", numbers without a country code, or numbers that the fixed
patterns miss because other digits follow. Labelers (format checks,
small gazetteers, words around the span) vote on every candidate or abstain.
Expectation-maximisation estimates from their agreement how reliable each
labeler is for each kind and how probable each pattern of votes makes personal
data. A logistic classifier is trained on these probabilities and decides.

One pass over the texts gives candidates with votes. Only counts per pattern of
votes, whose number is bounded, reach the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.storage import saved

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WRITTEN_AT = re.compile(r"[(\[{]at[)\]}]", re.IGNORECASE)
LOOSE = {
    "email": re.compile(r"\b[\w.+-]{2,40}\s?(?:@|\(at\)|\[at\]|\{at\})\s?[\w-]{2,40}\s?(?:\.|\(dot\)|\[dot\]|\{dot\})\s?[a-z]{2,12}\b",
                        re.IGNORECASE),
    "card": re.compile(r"(?<![\w.-])[3-6][0-9]{3}(?:[\x20./_-]?[0-9]{4}){3}(?![\w-])"),
    "phone": re.compile(r"(?<![\w+.,-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.\x20-][0-9]{4}(?![\w-])"),
}
DOMAIN_ENDS = frozenset("com org net edu gov info io co uk de fr es it nl eu ca au ch at be".split())
CUES = {
    "email": re.compile(r"e-?mail|contact|write to|reach|kontakt|courriel|correo", re.IGNORECASE),
    "card": re.compile(r"card|visa|master|amex|credit|karte|carte|tarjeta|pay", re.IGNORECASE),
    "phone": re.compile(r"phone|call|tel|fax|mobile|cell|dial|ruf|appel|llam", re.IGNORECASE),
}
OTHER_NUMBERS = re.compile(r"isbn|order|invoice|version|part no|serial|article|ref\b|id\b|[$€£#]\s?$", re.IGNORECASE)
CONTEXT = 40  # characters before a span that cue words are looked for in
N_LABELERS = 4


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL_PART:
            begin -= 1
        found = DOMAIN.match(text, at + 1) if begin < at else None
        if found:
            done = found.end()
            yield begin, done
        at = text.find("@", max(done, at + 1))


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span of the fixed patterns, in order. Per kind
    the leftmost matches that do not overlap; a match that fails its check is
    dropped and not searched again."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(
        len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return sorted(spans)


def _votes(kind: str, span: str, before: str) -> list[int]:
    """Each labeler's 1 for personal data, 0 against it, or 2 for no opinion."""
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "email":
        form = int("@" in span or WRITTEN_AT.search(span) is not None)
        known = int(re.split(r"[^A-Za-z]+", span.lower())[-1] in DOMAIN_ENDS)
    elif kind == "card":
        form, known = int(_luhn(digits)), int(digits[0] in "345" or digits[:4] == "6011")
    else:
        area, exchange = digits[-10:-7], digits[-7:-4]
        form, known = int(area[0] > "1" and exchange[0] > "1"), int(area != exchange)
    return [form, known, 1 if CUES[kind].search(before) else 2, 0 if OTHER_NUMBERS.search(before) else 2]


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Further spans (start, kind, end, votes in base 3) that overlap no exact one."""
    needs = {"email": "@" in text or WRITTEN_AT.search(text), "card": (number := DIGIT.search(text)), "phone": number}
    for kind, pattern in LOOSE.items():
        if not needs[kind]:
            continue
        for m in pattern.finditer(text):
            if not any(a < m.end() and m.start() < b for a, _, b in spans):
                votes = _votes(kind, m.group(), text[max(0, m.start() - CONTEXT) : m.start()])
                yield m.start(), KINDS.index(kind), m.end(), sum(v * 3**k for k, v in enumerate(votes))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("votes", pa.int32())])
    for batch in batches:
        digests, found = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            exact = exact_spans(text)
            digests.append(hashlib.sha256(_listed(exact).encode()).hexdigest())
            found.append([dict(zip(("start", "kind", "end", "votes"), s))
                          for s in [(*e, -1) for e in exact] + list(_candidates(text, exact))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string()), pa.array(found, pa.list_(span))],
                                         ["doc_id", "base_sha256", "found"])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def vote_probabilities(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability of personal data for each pattern of votes (rows of 1, 0 or 2)
    seen ``counts`` times, by expectation-maximisation over the labelers' rates of
    a vote of 1 for true and for false spans."""
    yes, voted = patterns == 1, patterns != 2
    chance = np.where(yes.sum(axis=1) > (voted & ~yes).sum(axis=1), 0.8, 0.2)
    for _ in range(steps):
        logs = []
        for weight in (counts * chance, counts * (1 - chance)):
            rate = (weight @ yes + 1) / (weight @ voted + 2)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2))
                        + (yes * np.log(rate) + (voted & ~yes) * np.log(1 - rate)).sum(axis=1))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def span_classifier(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Weights (and a last one for the constant) of a logistic classifier on votes
    of +1, -1 or 0, trained on the estimated probabilities."""
    x = np.column_stack([np.select([patterns == 1, patterns == 0], [1.0, -1.0], 0.0), np.ones(len(patterns))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (counts * (chance - p)) - weights
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _accepted(found: DataFrame) -> list[int]:
    """Codes (votes, then kind) of the candidates that the classifier accepts."""
    rows = (found.select(F.explode("found").alias("s")).filter("s.votes >= 0")
            .groupBy("s.kind", "s.votes").count().collect())  # at most 3 ** N_LABELERS for each kind
    accepted = []
    for kind in {r["kind"] for r in rows}:
        own = [r for r in rows if r["kind"] == kind]
        patterns = np.array([[r["votes"] // 3**k % 3 for k in range(N_LABELERS)] for r in own])
        counts = np.array([r["count"] for r in own], float)
        weights = span_classifier(patterns, counts, vote_probabilities(patterns, counts))
        signed = np.select([patterns == 1, patterns == 0], [1.0, -1.0], 0.0)
        accepted += [r["votes"] * len(KINDS) + kind for r, s in zip(own, signed @ weights[:-1] + weights[-1]) if s > 0]
    return accepted


def _searched(documents: DataFrame) -> DataFrame:
    return saved(documents.select("doc_id", "text").mapInArrow(
        _scanned, "doc_id long, base_sha256 string, found array<struct<start: long, kind: int, end: long, votes: int>>"),
        "span-candidates")


def personal_spans(documents: DataFrame) -> DataFrame:
    """Personal data in each row of ``documents`` (doc_id, text; further columns are
    ignored): doc_id, base_sha256 (of the exact patterns' spans as kind:start:end)
    and ``found``, all spans in order as structs of start, kind (a place in
    ``KINDS``), end (exclusive, in code points) and ``votes`` (-1 for an exact one).
    A null or empty text has none; repeated rows are searched alike."""
    found = _searched(documents)
    accepted = F.array(*[F.lit(code) for code in _accepted(found)]).cast("array<int>")
    return found.withColumn("found", F.array_sort(F.filter("found", lambda s: (s["votes"] < 0) | F.array_contains(
        accepted, s["votes"] * len(KINDS) + s["kind"]))))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    found = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    exact = F.transform(F.filter("found", lambda s: s["votes"] < 0), lambda s: s["kind"])
    counts = [(F.size(exact) - F.size(F.array_remove(exact, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, "base_sha256", F.array_join(F.transform("found", lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",").alias("spans"))


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) with each span of
    personal data in ``text`` replaced by its kind, such as ``<email>``, as a
    column ``row`` of the input's columns beside ``masked_text``. Of spans that
    overlap, the first counts. Every input row returns; a null text stays null."""
    accepted = set(_accepted(_searched(documents)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(1):
                text, done, parts = value.as_py(), 0, []
                exact = exact_spans(text or "")
                more = [s[:3] for s in _candidates(text or "", exact) if s[3] * len(KINDS) + s[1] in accepted]
                for start, kind, end in sorted(exact + more):
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind]}>"]
                        done = end
                texts.append("".join([*parts, text[done:]]) if parts else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "masked_text"])

    rows = documents.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, masked_text string")
