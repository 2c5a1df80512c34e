"""Byte-level BPE: texts to token ids with their place in the text, and back.

The vocabulary is a rank file: one line for each token, its bytes in base64 and
its rank. The ``tokenizers`` library works on characters, so every byte gets a
character of its own and the ranks become merges of such characters. Texts go
through the library in Arrow batches. A character of several bytes can be split
between tokens, which is why tokens are placed by bytes as well as by characters
and why decoding goes back to bytes before it goes back to text.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# How these vocabularies split a text before any bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=\w)(?= )")  # a space after a word always starts a new match of the pattern
REMEMBERED = 1 << 17  # pieces of text whose ids a process keeps
AT_ONCE = 1 << 13  # new pieces that the library gets as one text
BATCH_BYTES = 1 << 20
LONG = 1 << 20  # characters of a text whose pieces are not kept, as one of them may be very long


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next free one from 256 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


@dataclass
class ByteCodec:
    """Encodes with the library and decodes by the byte table."""

    tokenizer: Tokenizer
    tokens: list[bytes]  # by id; None for ids that are not in use
    lengths: np.ndarray
    seen: dict[str, bytes] = field(default_factory=dict)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        The text is cut into pieces where no match of the pattern is broken. Most
        pieces come up again and again, so only those not seen yet go through the
        library, many in one go, and what it returns is cut by their lengths.
        """
        pieces = CUT.split(text)
        seen = self.seen
        new = [p for p in dict.fromkeys(pieces) if p not in seen]
        for at in range(0, len(new), AT_ONCE):
            part = new[at : at + AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, dtype=np.int32)
            sizes = np.fromiter([len(p) if p.isascii() else len(p.encode("utf-8")) for p in part], dtype=np.int64)
            cuts = (4 * np.searchsorted(self.byte_ends(ids), np.cumsum(sizes), "right")).tolist()
            raw, start = ids.tobytes(), 0
            for piece, end in zip(part, cuts):
                seen[piece] = raw[start:end]
                start = end
        found = np.frombuffer(b"".join([seen[p] for p in pieces]), dtype=np.int32)
        if len(seen) > REMEMBERED or len(text) > LONG:
            seen.clear()
        return found

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes of the text."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; ids that no token has are an error."""
        try:
            return b"".join([self.tokens[i] for i in ids.tolist()])
        except (IndexError, TypeError):
            raise ValueError("an id is not in the vocabulary") from None

    def decode_parts(self, ids: np.ndarray) -> list[str]:
        """Each token's text. A character split between tokens comes with the token that completes it."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        return [reader.decode(self.decode(ids[i : i + 1]), final=i + 1 == len(ids)) for i in range(len(ids))]


def character_ends(text: bytes, byte_ends: np.ndarray) -> np.ndarray:
    """For each byte position, how many characters have begun before it."""
    begun = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80, dtype=np.int32)
    return begun[byte_ends - 1] if len(byte_ends) else byte_ends


def bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``BATCH_BYTES`` of its second column, so that long texts do not pile up."""
    part = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64) // BATCH_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


@lru_cache(2)
def codec(file: bytes, pattern: str = SPLIT_PATTERN) -> ByteCodec:
    """The tokenizer of a rank file. Each process builds it once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    ranks = read_ranks(file)
    characters = byte_characters()
    written = {token: "".join([characters[b] for b in token]) for token in ranks}
    merges = []
    # Two neighbours merge whenever their bytes together are a token, the lowest rank first.
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(written[a], written[b]) for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
    tokenizer = Tokenizer(models.BPE({written[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    values = {c: b for b, c in enumerate(characters)}
    tokens: list = [None] * (max(ranks.values()) + 1)
    for text, number in tokenizer.get_vocab().items():
        tokens[number] = bytes([values[c] for c in text])
    return ByteCodec(tokenizer, tokens, np.array([len(t or b"") for t in tokens], dtype=np.int64))


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids, byte_ends, char_ends, decoded) for every row of ``docs`` (doc_id, text).

    ``byte_ends`` and ``char_ends`` say where each token ends in the text. A token
    that ends inside a character ends after that character in ``char_ends``.
    ``decoded`` holds the bytes that the ids decode to. A NULL text is an empty
    one and has no tokens. Special tokens written in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value, pattern)
        for batch in batches:
            for part in bounded(batch):
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = [coder.encode(text) for text in texts]
                ends = [coder.byte_ends(i).astype(np.int32) for i in ids]
                places = [character_ends(text.encode("utf-8"), end) for text, end in zip(texts, ends)]
                columns = [
                    part.column(0),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array(places, pa.list_(pa.int32())),
                    pa.array([coder.decode(i) for i in ids], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "byte_ends", "char_ends", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, byte_ends array<int>, char_ends array<int>, decoded binary")


def decode_ids(rows: DataFrame, ranks: bytes) -> DataFrame:
    """``rows`` (doc_id, ids) as (doc_id, text). Bytes that are no whole character read as U+FFFD; NULL ids give NULL."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            texts = [None if ids is None else coder.decode(np.array(ids, dtype=np.int64)).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")
