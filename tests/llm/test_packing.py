"""Tests for the bin-packing local search and for lossless sequence packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from finpanel.llm import queries
from finpanel.llm.bin_search import best_fit_decreasing, improve_packing, pack_bins
from finpanel.llm.packing import tokenize_and_chunk, assemble_sequences, pack_chunks
from finpanel.llm.tokenizing import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, make_edge_case_corpus
from tests.support import run_sql, collect_tuples


def fills(sizes, bins):
    return sorted(int(load) for load in np.bincount(bins, sizes) if load)


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    assert fills(sizes, best_fit_decreasing(sizes, 10)) == [2, 9, 9]
    assert fills(sizes, pack_bins(sizes, 10)) == [10, 10]


@pytest.mark.parametrize(
    ("sizes", "bins", "expected"),
    [
        ([60, 30], [0, 1], [90]),
        ([50, 40, 50, 35, 25], [0, 0, 1, 1, 2], [100, 100]),
        ([52, 20, 20, 48, 39, 21], [0, 0, 0, 1, 1, 2], [100, 100]),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_improve_packing_applies_each_swap_type(sizes, bins, expected):
    sizes = np.array(sizes)
    assert fills(sizes, improve_packing(sizes, np.array(bins), 100)) == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=80))
def test_local_search_never_exceeds_capacity_or_adds_bins(sizes):
    sizes = np.array(sizes)
    before = fills(sizes, best_fit_decreasing(sizes, 50))
    after = fills(sizes, pack_bins(sizes, 50))
    assert max(after) <= 50 and len(after) <= len(before)
    assert np.square(after).sum() >= np.square(before).sum()


def test_local_search_at_least_halves_gap_to_lower_bound():
    sizes = np.random.default_rng(0).integers(800, 1700, 1500)
    lower_bound = math.ceil(sizes.sum() / 4096)
    gap = len(fills(sizes, best_fit_decreasing(sizes, 4096))) - lower_bound
    assert len(fills(sizes, pack_bins(sizes, 4096))) - lower_bound <= gap / 2


def sequence_lengths(chunks):
    """Assert that each sequence is contiguous from offset 0 and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    return list(end_offsets.values())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def test_packing_round_trips_edge_case_rows(spark):
    chunks_df = tokenize_and_chunk(
        make_edge_case_corpus(spark), tokenizer_path(queries.PACKING_TOKENIZER), 300, 1
    )
    packed_df = pack_chunks(chunks_df, 300, shard_pieces=100)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    packed_rows = packed_df.collect()
    assert max(sequence_lengths(packed_rows)) <= 300
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_rows
    ]
    assert Counter(unpacked) == Counter(expected_pieces(EDGE_CASE_ROWS, 300))


def test_identical_chunks_are_sharded_and_partial_sequences_are_merged(spark):
    chunks_df = spark.range(2000).selectExpr(
        "1L AS length", "'old' AS offset", "0 AS shard"
    )
    lengths = sequence_lengths(pack_chunks(chunks_df, 20, shard_pieces=150).collect())
    assert lengths == [20] * 100


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(PythonException, match="length from 1 to 8"):
        pack_chunks(spark.range(9, 10).toDF("length"), 8)


def test_empty_input_returns_no_rows(spark):
    assert queries.sequence_layout(corpus(spark, [])).isEmpty()


def test_query_packs_all_tokens_with_at_most_one_extra_sequence(spark, sample_dir):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    rows = collect_tuples(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
