"""Vectorized text processing within a Spark task, over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in text order, each with its ``vocabulary`` index and source row."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless the user has already configured it.

    Both the executor and its Python worker hold several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    columns_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` computes from it, treating null text as empty."""
    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL(columns_ddl)])
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            computed = func(batch["text"].fill_null(""))
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *computed], names
            )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(map_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = _SLICE_BYTES,
    texts: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of at most ``slice_bytes`` of ``texts``, plus one row."""
    for batch in filter(len, batches):
        lengths = [
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in texts
        ]
        row_bytes = np.sum(lengths, axis=0, dtype=np.int64)
        end_offsets = np.cumsum(row_bytes + _ROW_OVERHEAD_BYTES)
        slice_ids = (
            (end_offsets - 1) * -(-end_offsets[-1] // slice_bytes) // end_offsets[-1]
        )
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Words:
    """Split texts into their non-empty lines."""
    return _dictionary_encode(pc.split_pattern(texts, "\n"))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def build_hashed_shingle_sets(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle containing all of them.
    """
    hashes = hash_strings(words.vocabulary)[words.ids]
    return _encode_ngrams(
        words, width, hashes, lambda acc, codes: acc * _HASH_MULTIPLIER + codes
    )


def build_exact_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``build_hashed_shingle_sets``, with collision-free ids valid only for these texts.

    Each word is one digit of its shingle's id. Ids are reindexed before they would overflow.
    """
    base = len(words.vocabulary) + 1

    def append_digit(acc: np.ndarray, digits: np.ndarray) -> np.ndarray:
        if (int(acc.max(initial=0)) + 1) * base > 2**64:
            acc = np.unique(acc, return_inverse=True)[1].astype(np.uint64)
        return acc * np.uint64(base) + digits

    return _encode_ngrams(words, width, (words.ids + 1).astype(np.uint64), append_digit)


def distinct_per_row(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each row. ``rows`` must be sorted in ascending order."""
    values = values.copy()
    is_first = mark_run_starts(rows)
    for start, end in pairwise([*np.flatnonzero(is_first), len(rows)]):
        values[start:end].sort()
    is_first |= mark_run_starts(values)
    return values[is_first], rows[is_first]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _encode_ngrams(
    words: Words,
    width: int,
    codes: np.ndarray,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each n-gram's word ``codes`` into one integer, zero-padding short texts."""
    codes = np.append(codes, np.zeros(width, np.uint64))
    rows = np.append(words.rows, np.full(width, -1))
    n_words = len(words.rows)
    ngrams = np.zeros(n_words, np.uint64)
    for shift in range(width):
        in_same_row = rows[shift : shift + n_words] == words.rows
        ngrams = combine(ngrams, codes[shift : shift + n_words] * in_same_row)
    is_valid = in_same_row | mark_run_starts(words.rows)
    return distinct_per_row(ngrams[is_valid], words.rows[is_valid])


def _dictionary_encode(parts: pa.ListArray) -> Words:
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    nonempty = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
    return Words(
        encoded.dictionary,
        ids[nonempty],
        pc.list_parent_indices(parts).to_numpy()[nonempty],
    )
