"""Byte-level BPE using a SentencePiece model built directly from a rank file.

SentencePiece merges the adjacent pair with the highest-scoring merged piece, leftmost first. With
one character per byte, negated ranks as scores and no normalisation, this is equivalent to merging
bytes by rank. No training is needed, and each piece's token ID is its rank.
"""

import codecs
import struct
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kerbtime.llm.corpus import prepare
from kerbtime.llm.words import (
    to_list_array,
    counts_to_offsets,
    sum_by_group,
    list_lengths,
    map_texts,
)

# Pre-tokenisation pattern used to build the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of letters and digits added after Unicode 16.0. The `regex` module may recognise
# them, but tiktoken treats them as symbols, so we must too in order to produce the same token IDs.
_NEWER_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686
    16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""
_NEWER_LETTER = regex.sub(
    r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), f"[{_NEWER_LETTERS}]"
)

# Map byte b to U+0100 + b to avoid characters that SentencePiece treats specially.
_BYTE_CHAR_OFFSET = 0x100
_BYTE_TO_CHAR = "".join(chr(_BYTE_CHAR_OFFSET + byte) for byte in range(256))

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_UNUSED_PIECE = 5
_BPE_MODEL = 2


class ByteBpe:
    """Byte-level BPE tokeniser for Spark columns. The vocabulary is broadcast once per executor."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        prepare(spark)
        self._codec = spark.sparkContext.broadcast(
            Codec(serialise_model(ranks), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs without special tokens. Null or empty text gives an empty array.

        Each row is encoded independently, regardless of its length or the other rows.
        """
        codec = self._codec
        return map_texts(lambda texts: codec.value.encode(texts), text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. A null array gives empty bytes; an unknown ID gives null."""
        codec = self._codec

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's token `ids` and `decoded` bytes, using one Python worker, not two."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(encode_and_decode, text, "ids array<int>, decoded binary")


class Codec:
    """Executor-side encoder and decoder. The model is shipped serialised and loaded lazily."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = model
        self._split = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Each distinct pre-token is encoded once per batch."""
        rows = zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_LETTER).to_pylist(),
        )
        split_texts = [pa.array(self._pre_tokens(*row), pa.binary()) for row in rows]
        pre_tokens = pa.concat_arrays(split_texts).dictionary_encode()
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        ids = self._merge(list(map(_bytes_to_chars, distinct))).take(pre_tokens.indices)
        offsets = counts_to_offsets(np.fromiter(map(len, split_texts), np.int64))
        return to_list_array(ids.flatten(), sum_by_group(list_lengths(ids), offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._piece_bytes))
        )
        pieces = self._piece_bytes.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(to_list_array(pieces, list_lengths(id_lists)), b"")

    def _pre_tokens(self, text: str, has_newer_letters: bool) -> list[str]:
        if has_newer_letters or self._split.groups:
            matches = self._split.finditer(regex.sub(_NEWER_LETTER, "\ufffd", text))
            return [text[match.start() : match.end()] for match in matches]
        return self._split.findall(text, concurrent=False)

    def _merge(self, pre_tokens: list[str]) -> pa.ListArray:
        merged = self._processor.encode(pre_tokens, num_threads=1)
        # A pre-token in the vocabulary maps directly to its ID, even if merges cannot produce it.
        ids = list(map(self._whole_pieces.get, pre_tokens, merged))
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return to_list_array(flat_ids, np.fromiter(map(len, ids), np.int64))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )

    @cached_property
    def _whole_pieces(self) -> dict[str, tuple[int]]:
        return {piece: (rank,) for rank, piece in enumerate(self._pieces)}

    @cached_property
    def _piece_bytes(self) -> pa.Array:
        return pa.array(map(_chars_to_bytes, self._pieces), pa.binary())


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a vocabulary as a SentencePiece model protobuf. It must cover all 256 bytes."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a piece for every byte")
    piece_by_rank = {rank: piece for piece, rank in ranks.items()}
    unk_id = max(piece_by_rank) + 1

    def encode_piece(rank: int) -> bytes:
        if piece_by_rank.get(rank):
            text = _bytes_to_chars(piece_by_rank[rank])
            piece_type = _NORMAL_PIECE
        else:
            text = f"<{rank}>"
            piece_type = _UNKNOWN_PIECE if rank == unk_id else _UNUSED_PIECE
        return (
            _encode_field(1, text.encode())
            + _encode_field(2, float(-rank))
            + _encode_field(3, piece_type)
        )

    # Set model_type, vocab_size and unk_id; disable bos_id, eos_id and pad_id.
    trainer_spec = {3: _BPE_MODEL, 4: unk_id + 1, 40: unk_id, 41: -1, 42: -1, 43: -1}
    # Set name; disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = {1: b"identity", 3: 0, 4: 0, 5: 0}
    pieces = b"".join(
        _encode_field(1, encode_piece(rank)) for rank in range(unk_id + 1)
    )
    return (
        pieces
        + _encode_field(2, _encode_message(trainer_spec))
        + _encode_field(3, _encode_message(normaliser_spec))
    )


def _bytes_to_chars(raw: bytes) -> str:
    return codecs.charmap_decode(raw, "strict", _BYTE_TO_CHAR)[0]


def _chars_to_bytes(piece: str) -> bytes | None:
    """Invert `_bytes_to_chars`, returning None for a placeholder piece."""
    return (
        None
        if piece.startswith("<")
        else bytes(ord(char) - _BYTE_CHAR_OFFSET for char in piece)
    )


def _encode_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    return b"".join(
        _encode_field(field_number, value) for field_number, value in fields.items()
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value % 2**64)


def _encode_varint(value: int) -> bytes:
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])
