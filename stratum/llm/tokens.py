"""Token ids of whole texts from a lower-casing word-level BPE vocabulary."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

HELD = 300_000  # entries of each cache of a Python worker
# Letters with punctuation around them: such a run of text splits into at most three words, and neither Unicode
# normalisation nor a contraction can change it.
PLAIN = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _Words(dict):
    """Ids of single words, as bytes, straight from the BPE model."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__({"": b""})
        self._split, self._model = ByteLevel(add_prefix_space=False, use_regex=False), tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) > HELD:
            self.clear()
            self[""] = b""
        symbols = word if word.isascii() else self._split.pre_tokenize_str(word)[0][0]
        ids = self[word] = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(symbols)])
        return ids


class TextIds(dict):
    """Ids of a text as little-endian 32-bit numbers. White space never joins a
    token, so the runs between spaces are looked up, and each is encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._words = _Words(self._tokenizer)

    def __missing__(self, run: str) -> bytes:
        if plain := PLAIN.fullmatch(run):
            before, word, after = plain.groups()
            ids = self._words[before] + self._words[word.lower()] + self._words[after]
        else:
            ids = np.array(self._tokenizer.encode(run, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > HELD:
            self.clear()
            self[""] = b""
        if len(run) < 100:
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, longest: int) -> DataFrame:
    """The token sequence of each document of ``documents`` (doc_id, text) with
    ``end_id`` at its end, cut into pieces of ``longest`` ids (the last may be
    shorter): doc_id, piece, start, length and ids_crc32. A null text is empty,
    so its one piece is ``end_id``."""
    step, end = 4 * longest, end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TextIds(tokenizer_path)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of.encode(text.as_py() or "") + end
                out += [(doc_id, at // step, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at : at + step]))
                        for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int32()] + 3 * [pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")
