"""Token ids against the tokenizer itself, packing by its invariants, and sampled
segmentations against all of them."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stratum.llm import subwords
from stratum.llm.packing import CAPACITY, best_fit, packed, packed_documents, packing_plan
from stratum.llm.subwords import Vocabulary, sampled_encodings
from stratum.llm.tokens import TextIds

ODD = [None, "", " ", "it's Don't I'LL x", "İstanbul ΑΣ ﬁn é ́a", "<|endoftext|> a", "x\x1cy\x85z\r\n\tq", "日本 １２３ ½$$$a--b__c",
       "straße ÿŸ ª", "a" * 300, "so on " * 9000]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(piece_file):
    return Vocabulary(piece_file)


def plain_ids(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_tokenizers(spark, data_root, word_file):
    texts = ODD[1:] + [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    ids = TextIds(word_file)
    assert [np.frombuffer(ids.encode(t), "<u4").tolist() for t in texts] == plain_ids(word_file, texts)


def test_documents_are_packed_whole(spark, word_file):
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, sequence_id int")
    got = packed_documents(documents, word_file).toPandas()
    for i, ids in enumerate(plain_ids(word_file, ODD)):
        own = got[got.doc_id == i].sort_values("piece")
        ids = np.array([*ids, 1], "<u4")
        assert own.length.tolist() == [min(CAPACITY, len(ids) - a) for a in range(0, len(ids), CAPACITY)]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + CAPACITY].tobytes()) for a in range(0, len(ids), CAPACITY)]
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    assert got.groupby("sequence_id").length.sum().max() <= CAPACITY


def test_packing_is_tight_and_keeps_equal_rows(spark):
    draw = random.Random(4)
    lengths = [min(4096, int(draw.lognormvariate(6.3, 1.1)) + 1) for _ in range(4000)] + [1500] * 2000
    got = packed(spark.createDataFrame([(n,) for n in lengths], "length long")).toPandas()
    assert sorted(got.length) == sorted(lengths)
    sums = got.groupby("sequence_id").length.sum()
    assert sums.max() <= CAPACITY and len(sums) <= 1.01 * math.ceil(sum(lengths) / CAPACITY)
    assert packed(spark.createDataFrame([], "length long")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plans_hold_the_histogram(seed):
    counts = np.random.default_rng(seed).integers(0, 50, 65)
    counts[0] = 0
    for plan in (packing_plan(counts, 64), best_fit(counts, 64)):
        held = np.zeros(65, int)
        for pattern, n in plan:
            assert n > 0 and sum(pattern) <= 64
            for size in pattern:
                held[size] += n
        assert (held == counts).all()


def all_segmentations(path, text):
    """Every way to write ``text`` in pieces, with its log-probability."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranks = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): i for i in ranks if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    in_bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ranks if model.is_byte(i)}
    weigh = [1 / (rank + 10) for rank in ranks]
    text = "▁" + text.replace(" ", "▁")
    done, ways = {}, {(): (0, 1.0)}
    while ways:
        longer = {}
        for ids, (at, weight) in ways.items():
            if at == len(text):
                done[ids] = weight
                continue
            for end in range(at + 1, len(text) + 1):
                if (piece := pieces.get(text[at:end])) is not None:
                    longer[(*ids, piece)] = (end, weight * weigh[piece] / sum(weigh))
            if text[at] not in pieces:
                spelled = [in_bytes[b] for b in text[at].encode()]
                longer[(*ids, *spelled)] = (at + 1, weight * (weigh[-1] / sum(weigh)) ** len(spelled))
        ways = longer
    return {ids: math.log(weight / sum(done.values())) for ids, weight in done.items()}


@pytest.mark.parametrize("near", [1, 50])
@pytest.mark.parametrize("text", ["on tea", "a b c 😀!"])
def test_samples_follow_the_lattice(vocabulary, piece_file, monkeypatch, text, near):
    monkeypatch.setattr(subwords, "NEAR", near)  # with 1, all but the first word share one set
    every = all_segmentations(piece_file, text)
    found = subwords.sampled_segmentations(vocabulary, [text] * 6000, list(range(6000)), 4)
    pieces, first = 0.0, Counter()
    for samples in found:
        assert len({tuple(ids) for ids, _, _ in samples}) == min(4, len(every))
        assert all(math.isclose(every[tuple(ids)], weight, abs_tol=1e-9) for ids, weight, _ in samples)
        pieces += sum(math.exp(weight) / score * len(ids) for ids, weight, score in samples) / 6000
        first[tuple(samples[0][0])] += 1
    assert abs(pieces - sum(math.exp(w) * len(ids) for ids, w in every.items())) < 0.03
    assert all(abs(first[ids] / 6000 - math.exp(w)) < 0.03 for ids, w in every.items())


def test_short_texts_give_all_their_segmentations(vocabulary, piece_file):
    for text in ("x", "on it", "é 日"):
        every = all_segmentations(piece_file, text)
        samples = subwords.sampled_segmentations(vocabulary, ["", text], [1, 2], len(every) + 5)[1]
        assert {tuple(ids) for ids, _, _ in samples} == set(every) and {score for _, _, score in samples} == {1.0}


def test_encodings_decode_to_the_text(spark, vocabulary, piece_file):
    texts = ["a  b   c", " lead", "tail ", "日本\n\n語 é😀", "\t x", "", None, "so on " * 500, "z" * 3000]
    rows = spark.createDataFrame([(i % 8, i, t, 2.0) for i, t in enumerate(texts)], "a int, b int, text string, sample double")
    got = sampled_encodings(rows, ["a", "b"], piece_file).collect()
    assert all(vocabulary.decode(r["ids"]) == (texts[r["b"]] or "") for r in got)
    assert len({(r["b"], tuple(r["ids"])) for r in got}) == len(got) and {r["b"] for r in got} == set(range(len(texts)))
    again = sampled_encodings(rows.repartition(5), ["a", "b"], piece_file).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_texts_encoded_together_are_bounded():
    lengths = np.random.default_rng(2).integers(0, 900, 10_000)
    ranges = subwords._slices(lengths)
    assert [a for a, _ in ranges] == [0, *(b for _, b in ranges[:-1])] and ranges[-1][1] == len(lengths)
    assert max(lengths[a:b].sum() for a, b in ranges) < 1_001_000
