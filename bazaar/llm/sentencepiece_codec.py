"""SentencePiece encoding that keeps track of the source text, and decoding.

A text is encoded in two steps. First it is normalised as the model's file
says: at each position the longest key of the model's compiled character map
is replaced, white space is trimmed or marked, and every stretch whose length
changes is recorded beside its place in the source. Then the normalised text
is cut into pieces. The recorded stretches project each piece back to the bytes
of the original text that it stands for. Texts of any length are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_file

MARK = "▁"  # stands for a space in pieces
CHARS_AT_ONCE = 4_000_000
ENCODED = "ids array<int>, begins array<int>, ends array<int>, decoded string"


class CharacterMap:
    """The replacements compiled into a model: a double-array trie and the new strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.strings = compiled[4 + size :]
        ascii_chars = [chr(c) for c in range(128)]
        plain = [c for c in ascii_chars if self.longest(c) in (None, (c, 1)) and all(self.longest(c + d) in (None, (c, 1)) for d in ascii_chars)]
        # Plain characters stay as they are unless a character outside ASCII follows.
        self.plain = re.compile("[" + re.escape("".join(plain)) + "]+(?![^\x00-\x7f])")

    def longest(self, text: str, at: int = 0) -> tuple[str, int] | None:
        """The new string for the longest key that ``text`` has at ``at``, and the key's length."""
        units = self.units
        node = self._jump(units[0])
        found = None
        for length, char in enumerate(text[at : at + 64], 1):
            for byte in char.encode("utf-8"):
                node ^= byte
                unit = units[node] if node < len(units) else 0
                if unit & 0x800000FF != byte:
                    return found
                node ^= self._jump(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                found = self.strings[start : self.strings.index(b"\0", start)].decode("utf-8"), length
        return found

    @staticmethod
    def _jump(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def stretches(self, text: str) -> Iterator[tuple[str, str]]:
        """(new, old) for the whole text, in order."""
        at = 0
        while at < len(text):
            if run := self.plain.match(text, at):
                yield run[0], run[0]
                at = run.end()
                continue
            new, length = self.longest(text, at) or (text[at], 1)
            yield new, text[at : at + length]
            at += length


def _bytes(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode("utf-8"))


class Codec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_file.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        kinds = model_file.ModelProto.SentencePiece
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with white space as suffix or user-defined symbols are not supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze, self.marked = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces without normalisation, for text that is already normalised.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = b"", False, False, False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.widths = np.array([1 if p.type == kinds.BYTE else _bytes(p.piece.replace(MARK, " ")) for p in proto.pieces])

    def normalize(self, text: str) -> tuple[str, list[tuple[int, int, int]]]:
        """The normalised text, with spaces unmarked, and its changed stretches.

        A stretch is (place in the new text, new length, old length) in bytes.
        """
        if not self.map and not self.squeeze and MARK not in text:
            return (" " + text, [(0, 1, 0)]) if self.prefix and text else (text, [])
        parts, changes, at = [], [], 0
        before_space = self.squeeze

        def add(new: str, old: str) -> None:
            nonlocal at
            size, was = _bytes(new), _bytes(old)
            if new != old:
                changes.append((at, size, was))
            if new:
                parts.append(new)
            at += size

        if text and self.prefix:
            add(" ", "")
        for new, old in self.map.stretches(text) if self.map else ((text, text),):
            new = new.replace(MARK, " ")
            if new == old and not (self.squeeze and (new[0] == " " and before_space or "  " in new)):
                add(new, old)
            elif len(new) == len(old):  # a run in which some spaces go or marks turn into spaces
                for a, b in zip(new, old):
                    add("" if before_space and a == " " else a, b)
                    before_space = self.squeeze and a == " "
            else:
                add(new.lstrip(" ") if before_space else new, old)
            before_space = self.squeeze and (new[-1:] == " " or not new and before_space)
        out = "".join(parts)
        if self.squeeze:
            out = out.rstrip(" ")
        return out, changes

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, and each piece's first and last (exclusive) source byte."""
        new, changes = self.normalize(text)
        ids = self.pieces.encode_as_numpy(new.replace(" ", MARK) if self.marked else new)
        ends = np.cumsum(self.widths[ids])
        return ids, self._source(ends - self.widths[ids], changes), self._source(ends, changes)

    @staticmethod
    def _source(places: np.ndarray, changes: list[tuple[int, int, int]]) -> np.ndarray:
        """Source bytes at which places of the normalised text lie.

        A place inside a changed stretch belongs to the stretch's start.
        """
        if not changes:
            return places.astype(np.int32)
        if len(changes) == 1:  # the space put before every text
            return np.maximum(places - 1, 0).astype(np.int32) if changes[0] == (0, 1, 0) else Codec._shifted(places, changes)
        return Codec._shifted(places, changes)

    @staticmethod
    def _shifted(places: np.ndarray, changes: list[tuple[int, int, int]]) -> np.ndarray:
        at, new, old = np.array(changes, dtype=np.int64).T
        gained = np.concatenate([[0], np.cumsum(old - new)])
        before = np.searchsorted(at, places, side="right")
        last = np.maximum(before - 1, 0)
        inside = (before > 0) & (places < at[last] + new[last])
        return np.where(inside, at[last] + gained[last], places + gained[before]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, piece ids, source spans and decoded text.

    ``model`` is the content of a SentencePiece model file. A NULL text counts
    as empty and gives no pieces.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(texts):
                start, size, found, decoded = at, 0, [], []
                while at < len(texts) and size < CHARS_AT_ONCE:
                    one = texts[at].as_py() or ""
                    found.append(codec.encode(one))
                    decoded.append(codec.decode(found[-1][0]))
                    size += len(one)
                    at += 1
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([f[i] for f in found]), pa.int32())) for i in range(3)]
                yield pa.RecordBatch.from_arrays([keys.slice(start, at - start), *lists, pa.array(decoded, pa.string())], names=[key, "ids", "begins", "ends", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, {ENCODED}")
