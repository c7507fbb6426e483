"""Helpers for applying Python functions to documents in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotledger.llm.expressions import doc_id, text_or_empty

# Splitting and hashing a batch of texts takes about 20 times the batch size in memory.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size for long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Apply ``func`` to the columns of each batch. It must return columns matching ``schema``."""
    limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Return ``doc_id`` and the columns that ``func`` computes from each batch of texts.

    Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return map_batches(
        docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text")),
        lambda doc_ids, texts: [doc_ids, *func(texts)],
        f"doc_id bigint, {schema}",
    )


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split each text into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    words_before = np.concatenate(
        [[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))]
    )
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = words_before[tokens.offsets.to_numpy()]
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine pairs of hashes element-wise into order-sensitive 64-bit hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate without ``np.unique``, whose overhead dominates for a single text."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def list_column(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
