"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each task encodes its own partition, so there is no shuffle. The vocabulary is broadcast, as its
size is fixed by the vocabulary file.
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotledger.llm.batches import list_column, map_batches, map_texts
from slotledger.llm.expressions import doc_id

# Splits text into pieces (pre-tokens). Byte-level tokenizers never merge across their boundaries.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits added after Unicode 16, which the tokenizers library splits off as symbols.
RECENT_UNICODE_RANGES = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479
"""

# Each task caches the token ids of up to this many short pieces, using about 80 MB.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_CHARS = 32

Merges = Mapping[tuple[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model.

    Attributes:
        strings: the bytes of each token, indexed by token id.
        byte_ids: the token id of each single byte.
        merges: maps a pair of token ids to its merge rank and merged token id.
        special_ids: the ids of special tokens, which always encode as a single token.
    """

    strings: list[bytes]
    byte_ids: list[int]
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting any model other than plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [vocab[char] for char in char_to_byte],
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(merge_pairs)
            },
            special_ids,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Duplicate rows and null ids are preserved. Texts are never truncated, and null or empty text
    yields no tokens. No special tokens are added, but any that appear in the text are encoded as
    their ids. Other columns are ignored.

    Args:
        packed: return the ids as one binary value of little-endian unsigned 32-bit integers, the
            format that training jobs read, instead of as an array.
    """
    codec = _Codec(docs.sparkSession, vocabulary)
    return map_texts(
        docs,
        lambda texts: _token_columns(codec.encode(texts), packed),
        _token_schema(packed),
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed or array ``token_ids``, returning ``doc_id`` and ``text``.

    Null and unknown token ids are skipped. Invalid UTF-8 bytes, such as from a sequence truncated
    mid-character, are replaced with U+FFFD.
    """
    codec = _Codec(tokens.sparkSession, vocabulary)
    packed = dict(tokens.dtypes)["token_ids"] == "binary"
    token_ids = col("token_ids").cast("binary" if packed else "array<bigint>")
    return map_batches(
        tokens.select(doc_id(), token_ids),
        lambda doc_ids, ids: [
            doc_ids,
            codec.decode(_unpack_ids(ids.to_pylist()) if packed else ids),
        ],
        "doc_id bigint, text string",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, returning the ``encode`` columns plus ``decoded``."""
    codec = _Codec(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> list:
        packed_ids = codec.encode(texts)
        return [
            *_token_columns(packed_ids, packed),
            codec.decode(_unpack_ids(packed_ids)),
        ]

    return map_texts(
        docs, encode_and_decode, f"{_token_schema(packed)}, decoded string"
    )


def merge_symbols(symbols: Iterable[int], merges: Merges) -> list[int]:
    """Apply BPE merges to one piece, lowest rank first, breaking ties from left to right.

    The symbols form a doubly linked list, and a priority queue holds the mergeable adjacent pairs.
    Entries invalidated by a merge stay in the queue and are skipped when popped (lazy deletion).
    A piece of n bytes therefore takes O(n log n) time.

    A piece can be megabytes long, so links use compact arrays and each queue entry is one integer.
    """
    # None is the sentinel at both ends of the list, and also marks symbols removed by a merge.
    nodes: list[int | None] = [None, *symbols, None]
    size = len(nodes)
    indices = array("i", range(-1, size + 1))
    prev_index, next_index = indices[:-2], indices[2:]
    candidates = map(merges.get, pairwise(nodes))
    queue = [merge[0] * size + left for left, merge in enumerate(candidates) if merge]
    heapify(queue)
    while queue:
        rank, left = divmod(heappop(queue), size)
        right = next_index[left]
        merge = merges.get((nodes[left], nodes[right]))
        if not merge or merge[0] != rank:
            continue
        nodes[left], nodes[right] = merge[1], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for index in (prev_index[left], left):
            if merge := merges.get((nodes[index], nodes[next_index[index]])):
                heappush(queue, merge[0] * size + index)
    return [symbol for symbol in nodes if symbol is not None]


class _PieceCache(dict):
    """A cache of ``compute`` results for short pieces, cleared whenever it is full."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute

    def __missing__(self, piece: str) -> bytes:
        packed_ids = self.compute(piece)
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids


class _Codec:
    """Encodes and decodes the batches of one task."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._merges = spark.sparkContext.broadcast(vocabulary.merges)
        self._strings = spark.sparkContext.broadcast(
            pa.array(vocabulary.strings, pa.binary())
        )
        self._byte_ids = vocabulary.byte_ids
        self._special_ids = vocabulary.special_ids
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        char_ranges = re.sub(
            r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), RECENT_UNICODE_RANGES
        )
        # Check the single enclosing range first, since it quickly rules out most text.
        self._recent = re.compile(
            f"[{char_ranges[0]}-{char_ranges[-1]}](?<=[{char_ranges}])"
        )
        self._ids_of = _PieceCache(self._encode_piece)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self._encode_text(text) for text in texts.to_pylist()]

    def decode(self, ids: pa.ListArray) -> list[str]:
        id_to_bytes = self._strings.value
        is_known = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(id_to_bytes))
        )
        token_bytes = id_to_bytes.take(
            pc.if_else(is_known, ids.values, None)
        ).fill_null(b"")
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes), b"")
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_text(self, text: str) -> bytes:
        parts: list[bytes] = []
        for segment in self._special.split(text):
            if segment in self._special_ids:
                parts.append(_pack_ids([self._special_ids[segment]]))
            else:
                parts.extend(map(self._ids_of.__getitem__, self._pieces(segment)))
        return b"".join(parts)

    def _pieces(self, text: str) -> list[str]:
        masked_text, n_replaced = self._recent.subn("?", text)
        if not n_replaced:
            return self._piece.findall(text)
        return [
            text[slice(*match.span())] for match in self._piece.finditer(masked_text)
        ]

    def _encode_piece(self, piece: str) -> bytes:
        symbols = map(self._byte_ids.__getitem__, piece.encode())
        return _pack_ids(merge_symbols(symbols, self._merges.value))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed_ids: list[bytes | None]) -> pa.ListArray:
    return list_column([np.frombuffer(ids or b"", "<i4") for ids in packed_ids])


def _token_schema(packed: bool) -> str:
    return f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"


def _token_columns(packed_ids: list[bytes], packed: bool) -> list:
    return [
        [len(ids) // 4 for ids in packed_ids],
        packed_ids if packed else _unpack_ids(packed_ids),
    ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
