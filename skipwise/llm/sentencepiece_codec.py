"""SentencePiece encoding that keeps each piece's place in the original text.

A model's normaliser may replace, drop or insert characters before the pieces are
cut. Its compiled character map, a double-array trie, is walked here for the
longest match at each place, and every normalised byte remembers the source byte
it came from. Piece boundaries then map back to byte spans of the text as given.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from skipwise.llm.arrow_columns import append_columns

SPACE = "▁"  # stands for a space inside pieces
#: Text encoded at a time: its ids and spans take several times its size.
ENCODED_BYTES = 1 << 20
REPLACEMENT = "�".encode()


class CharacterMap:
    """Longest-prefix replacements from a model's compiled character map."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.strings = compiled[4 + size:]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << (8 if unit & 0x200 else 0)

    def match(self, text: bytes, at: int) -> tuple[bytes, int]:
        """Replacement of the longest mapped prefix of text[at:], or its next character; bytes read."""
        found = None
        if self.units:
            node = self._offset(self.units[0])
            for i in range(at, len(text)):
                node ^= text[i]
                unit = self.units[node]
                if unit & 0x800000FF != text[i]:
                    break
                node ^= self._offset(unit)
                if unit & 0x100:
                    start = self.units[node] & 0x7FFFFFFF
                    found = self.strings[start:self.strings.index(0, start)], i + 1 - at
        if found:
            return found
        lead = text[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[at:at + size], size


def normalise(text: bytes, spec, characters: CharacterMap) -> tuple[bytes, list[int]]:
    """Normalised text and, for each of its bytes and its end, the source byte offset.

    Bytes copied unchanged keep their own offset; those of a replacement all map
    to where the replaced characters start.
    """
    space = SPACE.encode() if spec.escape_whitespaces else b" "
    out, source, at = bytearray(), [], 0
    squeeze = spec.remove_extra_whitespaces
    while squeeze and at < len(text):
        piece, size = characters.match(text, at)
        if piece != b" ":
            break
        at += size
    if at == len(text):
        return b"", [at]
    if spec.add_dummy_prefix:
        out += space
        source += [at] * len(space)
    after_space = squeeze
    while at < len(text):
        piece, size = characters.match(text, at)
        copied = piece == text[at:at + size]
        if after_space:
            piece = piece.lstrip(b" ")
        for i, byte in enumerate(piece):
            made = space if byte == 0x20 else bytes([byte])
            out += made
            source += [at + i if copied else at] * len(made)
        if piece:
            after_space = squeeze and piece.endswith(b" ")
        at += size
    end = at
    while squeeze and out.endswith(space):
        del out[-len(space):]
        end = source[len(out)]
        del source[len(out):]
    return bytes(out), [*source, end]


class PieceCodec:
    """Encodes texts to piece ids with byte spans, and decodes ids."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.characters = CharacterMap(self.spec.precompiled_charsmap)
        #: The normaliser only marks spaces and puts one in front, and no piece stands for unknown text.
        self.copies = (not self.spec.precompiled_charsmap and self.spec.add_dummy_prefix
                       and self.spec.escape_whitespaces and not self.spec.remove_extra_whitespaces
                       and any(p.type == p.BYTE for p in proto.pieces))

    @cached_property
    def source_sizes(self) -> np.ndarray:
        """Source bytes under each piece when nothing but spaces is normalised."""
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        return np.array([1 if self.processor.IsByte(i) else len(p.encode()) - 2 * p.count(SPACE)
                         for i, p in enumerate(pieces)], np.int32)

    def _bounds(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Source byte where each piece starts, and where the last one ends."""
        if self.copies and SPACE not in text:
            bounds = np.zeros(len(ids) + 1, np.int32)
            np.cumsum(self.source_sizes[ids], out=bounds[1:])
            bounds[1:] -= 1 if len(ids) else 0  # the first space was inserted
            return bounds
        pieces = self.processor.encode(text, out_type=str)
        sizes = [1 if self.processor.IsByte(int(i)) else len(p.encode()) for i, p in zip(ids, pieces, strict=True)]
        _, source = normalise(text.encode(), self.spec, self.characters)
        return np.array(source, np.int32)[np.cumsum([0, *sizes])]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, piece ids and byte bounds: piece i covers bounds[i] to bounds[i + 1]."""
        found = map(self.processor.encode_as_numpy, texts)
        return [(ids, self._bounds(text, ids)) for text, ids in zip(texts, found, strict=True)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.processor.decode(own) if len(own) else "" for own in ids]


_codecs: dict[int, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The codec of a model, kept while a Python worker lives."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))


def encode_pieces(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``df`` with ids, begins and ends: each text's piece ids and their byte spans.

    An end id with an empty span closes every text. A null text counts as empty.
    ``model`` is the content of a SentencePiece model file.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> list:
        codec = codec_for(shared.value)
        end = codec.processor.eos_id()
        found = codec.encode([t or "" for t in batch.column(text).to_pylist()])
        return [_lists([np.append(ids, np.int32(end)) for ids, _ in found]),
                _lists([bounds for _, bounds in found]),
                _lists([np.append(bounds[1:], bounds[-1]) for _, bounds in found])]

    return append_columns(df, text, "ids array<int>, begins array<int>, ends array<int>", encode, ENCODED_BYTES)


def decode_pieces(df: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``df`` with decoded, the text that the library gives back for ``ids``; null ids give an empty text.

    Only the ids go through Python, since the other columns may hold long texts and lists.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def decode(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        return pa.array(codec_for(shared.value).decode(np.split(lists.flatten().to_numpy(), ends)[:-1]), pa.string())

    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != "decoded"]
    return df.select(*kept, F.arrow_udf(decode, "string")(F.col(f"`{ids}`")).alias("decoded"))
