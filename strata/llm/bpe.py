"""Byte-level BPE through SentencePiece.

A byte-level vocabulary (base64 token and rank per line) is written as a
SentencePiece BPE model: every byte becomes a printable character, tokens become
pieces scored by their negative rank, and normalisation leaves text as it is.
Merging the best-scored pair first is then the same as merging by lowest rank.
Texts are split into pre-tokens, which are encoded on their own, and ids are
decoded by mapping pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How these vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 600_000  # pre-tokens whose ids a task keeps at hand
CHARACTERS = [chr(0x4E00 + b) for b in range(256)]  # stand for the bytes; none is white space or special


def read_ranks(data: bytes) -> list[bytes]:
    """The tokens of a rank file in order of their ranks, which must be 0, 1, 2 and so on."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in data.splitlines() if line.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must be gapless from 0")
    return [token for _, token in pairs]


def _as_characters(token: bytes) -> str:
    return "".join([CHARACTERS[b] for b in token])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol-buffer field: integer, float or length-delimited."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model whose piece ``rank + 1`` is the token of that rank; 0 is the unknown piece."""
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = [_field(1, _field(1, _as_characters(t).encode()) + _field(2, -float(rank))) for rank, t in enumerate(tokens)]
    trainer = _field(3, 2) + _field(40, 0) + _field(41, (1 << 64) - 1) + _field(42, (1 << 64) - 1) + _field(43, (1 << 64) - 1)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return unknown + b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = tokens
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.split = regex.compile(pattern).findall
        # A pre-token that is a token itself needs no merging, even where merges would not lead to it.
        self.whole = {t: struct.pack("<I", rank) for rank, t in enumerate(tokens)}
        self.packed = [b"", *self.whole.values()]  # by piece of the model
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.split(text)
        known = self.known
        new = set(parts).difference(known)
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = set(parts)
            merged, characters = [], []
            for part in new:
                data = part.encode()
                if (ids := self.whole.get(data)) is not None:
                    known[part] = ids
                else:
                    merged.append(part)
                    characters.append(_as_characters(data))
            packed = self.packed
            for part, ids in zip(merged, self.model.encode(characters, num_threads=1) if merged else ()):
                known[part] = b"".join([packed[i] for i in ids])
        return b"".join([known[p] for p in parts])

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in memoryview(ids).cast("I")])


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", doc_id: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded bytes) and, if
    asked for, the ``ids``. A null text is empty and has no tokens. ``ranks`` is
    the content of a rank file; each task makes its own model from it. Control
    strings such as end-of-text marks are ordinary text. Other columns are ignored.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for batch in batches:
            bpe = bpe or ByteBpe(read_ranks(ranks))
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                encoded = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                columns = [
                    part.column(0),
                    pa.array([len(e) // 4 for e in encoded], pa.int64()),
                    pa.array([hashlib.sha256(e).hexdigest() for e in encoded], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(e)).hexdigest() for e in encoded], pa.string()),
                ]
                if with_ids:
                    columns.append(pa.array([memoryview(e).cast("I").tolist() for e in encoded], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, schema)
