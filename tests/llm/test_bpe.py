"""Test BPE encoding and decoding against the tokenizers library and a naive merge loop."""

from __future__ import annotations

import hashlib
import os
import struct
import tracemalloc
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from slotledger.llm import bpe
from slotledger.llm.queries import (
    VOCABULARY_FILE,
    read_documents,
    read_vocabulary,
    token_digests,
)
from slotledger.operators.frames import create_local_df
from tests.builders import index_by_key


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def test_merge_symbols_matches_naive_implementation():
    rng = Random(0)
    for _ in range(300):
        merges = {}
        for rank in range(12):
            pair = (rng.randrange(2 + rank // 2), rng.randrange(2 + rank // 2))
            merges.setdefault(pair, (rank, 2 + rank))
        symbols = rng.choices((0, 1), k=rng.randrange(30))
        expected = list(symbols)
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(pairwise(expected))
            if pair in merges
        ]:
            (_, merged), i = min(candidates)
            expected[i : i + 2] = [merged]
        assert bpe.merge_symbols(symbols, merges) == expected


def test_merge_symbols_uses_bounded_memory_per_symbol(vocabulary):
    symbols = [vocabulary.byte_ids[byte] for byte in b"the" * 10_000]
    tracemalloc.start()
    try:
        bpe.merge_symbols(symbols, vocabulary.merges)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 90 * len(symbols)


def test_token_ids_match_reference_tokenizer_and_round_trip(
    corpus, vocabulary, library
):
    rng = Random(0)
    parts = [*" \t\n\r\x0b\x1c\x85\xa0 ᠎​\0'sStd1²½Ⅷ!é字😀́", "'ll", " the", "  "]
    parts += ["<|endoftext|>", "<|endof"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    texts += ["a" * 50_000, " " * 5_000 + "x"]
    tokens = bpe.encode(corpus(texts), vocabulary)
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert index_by_key(tokens, "doc_id", "token_ids") == dict(enumerate(expected))
    assert index_by_key(bpe.decode(tokens, vocabulary), "doc_id", "text") == dict(
        enumerate(texts)
    )


def test_unicode_pretokenization_matches_reference_tokenizer(
    corpus, vocabulary, library
):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A600, 0x33500, 7)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i::64])
        for i in range(64)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    actual = index_by_key(bpe.encode(corpus(texts), vocabulary), "doc_id", "token_ids")
    assert [i for i, ids in enumerate(expected) if actual[i] != ids] == []


def test_token_digests_match_reference_for_all_documents(spark, sample_data, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    source = str(sample_data / "sf0.01")
    texts = index_by_key(read_documents(spark, source), "doc_id", "text")
    actual = token_digests(spark, source)
    assert index_by_key(actual, *actual.columns) == {
        doc_id: compute_digests(text) for doc_id, text in texts.items()
    }


def test_malformed_sequences_decode_like_reference_tokenizer(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a😀", add_special_tokens=False).ids[:-1]
    rows = [(1, truncated_ids), (2, [64, 99_999, -1, None, 65]), (3, None)]
    tokens = create_local_df(spark, rows, "doc_id bigint, token_ids array<int>")
    decoded = index_by_key(bpe.decode(tokens, vocabulary), "doc_id", "text")
    assert decoded == {1: library.decode(truncated_ids), 2: "ab", 3: ""}


def test_round_trip_handles_edge_case_rows(odd, vocabulary):
    expected = Counter((row.doc_id, row.text or "") for row in odd.collect())
    packed = bpe.round_trip(odd, vocabulary, packed=True)
    assert Counter(packed.select("doc_id", "decoded").collect()) == expected
    assert Counter(bpe.decode(packed, vocabulary).collect()) == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
