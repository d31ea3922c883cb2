"""SentencePiece tokens of whole texts, each with its span of source bytes.

The library turns text into ids.  To say which bytes a piece came from, the
model's own normalisation is repeated here: at every position the longest key
of its compiled character map that fits is replaced, and each normalised byte
remembers the source byte it stems from.  Piece lengths add up to positions in
the normalised text, and those lead back to the source.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from threadline.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁".encode()
#: Texts of about so many bytes leave a task together.
OUTPUT_BYTES = 4 << 20


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of keys, then the
    replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at ``at``."""
        if not self.units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        found, node = None, offset(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[i]:
                break
            unit = self.units[node]
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start:self.replacements.index(b"\0", start)]


class Normalizer:
    """The text normalisation of a model, with the source of every byte."""

    def __init__(self, model: bytes):
        spec = dict(_fields(next(v for k, v in _fields(model) if k == 3)))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        self.space = SPACE_SYMBOL if spec.get(5, 1) else b" "

    def __call__(self, text: bytes) -> tuple[int, np.ndarray]:
        """Length of the normalised text, and for each of its bytes (and its
        end) the source byte it stems from: the first one of a replaced key,
        or else the byte itself."""
        if not self.map.units and not self.squeeze:
            data = np.frombuffer(text, np.uint8)
            width = np.where(data == 32, len(self.space), 1)
            source = np.repeat(np.arange(len(data), dtype=np.int32), width)
        else:
            source = self._by_character(text)
        if self.prefix and len(source):  # nothing may be left of white space
            source = np.concatenate([np.full(len(self.space), source[0]), source])
        return len(source), np.append(source, len(text)).astype(np.int32)

    def _by_character(self, text: bytes) -> np.ndarray:
        source: list[int] = []
        at, spaced, tail = 0, self.squeeze, 0
        while at < len(text):
            lead = text[at]
            length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            match = self.map.longest(text, at)
            length, new = match or (length, text[at:at + length])
            for i, byte in enumerate(new):
                origin = at if match else at + i
                if byte != 32:
                    source.append(origin)
                    spaced, tail = False, len(source)
                elif not (self.squeeze and spaced):
                    source.extend([origin] * len(self.space))
                    spaced = True
            at += length
        return np.array(source[:tail] if self.squeeze else source, np.int32)


class PieceEncoder:
    """Ids with begin and end marks, and the source span of each piece."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(model)
        n = self.library.get_piece_size()
        marks = lambda i: self.library.is_control(i)
        self.size = np.array([0 if marks(i) else 1 if self.library.is_byte(i)
                              else len(self.library.id_to_piece(i).encode()) for i in range(n)], np.int64)

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
        """Ids as a list and as an array; begin and end of each piece's bytes.

        The begin and end marks have empty spans.
        """
        found = self.library.encode(text, add_bos=True, add_eos=True)
        ids = np.array(found, np.int32)
        size, source = self.normalize(text.encode())
        end = np.cumsum(self.size[ids])
        if end[-1] != size:  # an unknown piece, of any length, in a model without byte pieces
            raise ValueError("the pieces of a text do not add up to its normalised form")
        return found, ids, source[end - self.size[ids]], source[end]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def token_spans(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, ids, starts, ends: the pieces of every text in order.

    A null text counts as empty and has the two marks only.  Repeated rows
    give repeated results, an empty table none.  The model file (by default
    the one in TOKENIZER_DIR) is read once and sent along with the tasks.
    """
    model, docs = _model(model_path), docs.select("doc_id", "text")

    def encode(batches):
        encoder = _encoder(model)
        for batch in batches:
            at = 0
            while at < len(batch):
                rows, size = [], 0
                while at + len(rows) < len(batch) and size < OUTPUT_BYTES:
                    text = batch.column(1)[at + len(rows)].as_py() or ""
                    rows.append(encoder.encode(text)[1:])
                    size += len(text)
                offsets = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(c)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), *lists],
                                                 ["doc_id", "ids", "starts", "ends"])
                at += len(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def token_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens, digests of the ids and of the text decoded from them,
    and the number of source bytes that the pieces' spans reach, without
    moving the tokens themselves out of the tasks."""
    model, docs = _model(model_path), docs.select("doc_id", "text")

    def digest(batches):
        encoder = _encoder(model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found, ids, _, ends = encoder.encode(text.as_py() or "")
                decoded = encoder.library.decode(found).encode()
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest(), int(ends[-1])))
            if rows:
                n, ids, texts, reach = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(ids), pa.array(texts),
                     pa.array(reach, pa.int64())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, "
                                   "decoded_sha256 string, n_bytes long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document of a corpus."""
    return token_digests(read_table(spark, sf_dir, "documents"))
