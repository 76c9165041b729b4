"""Pack tokenized documents into as few fixed-capacity training sequences as possible.

``tokenize_and_chunk`` splits documents into token chunks, ``pack_chunks`` assigns each chunk to a
sequence, and ``assemble_sequences`` concatenates the token IDs. Chunks are hash-partitioned into
shards of bounded size, which are packed independently. Underfilled sequences from all shards are
then pooled and repacked, so sharding wastes very little capacity.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from finpanel.llm.bin_search import pack_bins
from finpanel.llm.texts import (
    configure_arrow_batch_size,
    slice_batches,
    mark_run_starts,
)
from finpanel.llm.tokenizing import SLICE_BYTES, Vocabulary
from finpanel.operators.skew import get_shuffle_partitions
from finpanel.session import pin_as_table, materialize_with_aggregate, scratch_tables

_TOKEN_ID_DTYPE = np.dtype("<u4")
_UNDERFILL_THRESHOLD = 0.97


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize full texts, append ``eos_token_id``, and split only those longer than ``capacity``.

    Return ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian 32-bit token IDs). A null or empty text produces only the EOS token. Each row is
    treated as a separate document, even if its ID is null or duplicated.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            ids, offsets = vocabulary.encoder().encode(batch["text"].fill_null(""))
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], eos_token_id).astype(_TOKEN_ID_DTYPE),
                np.diff(offsets) + 1,
            )
            chunk_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[row_indices]
            )
            chunk_lengths = np.minimum(
                doc_lengths[row_indices] - chunk_indices * capacity, capacity
            )
            chunk_bytes = [
                chunk.tobytes()
                for chunk in np.split(ids, np.cumsum(chunk_lengths)[:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": chunk_lengths,
                    "ids": pa.array(chunk_bytes, pa.binary()),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 8192
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and contiguous ``offset``, overwriting any that exist.

    ``length`` must be between 1 and ``capacity``. All other columns are carried through the
    shuffle, so drop unneeded ones first. Duplicate rows are packed individually. Empty input
    returns an empty DataFrame.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = chunks.select(
        monotonically_increasing_id().alias("number"), struct("*").alias("row")
    )
    with scratch_tables(chunks.sparkSession) as store:
        (pending, num_pending), results = (
            materialize_with_aggregate(indexed_chunks, store=store),
            [],
        )
        while True:
            num_shards = max(1, math.ceil(num_pending / shard_pieces))
            packed, num_to_repack = materialize_with_aggregate(
                _pack_shards(pending, num_shards, capacity),
                "count_if(loose)",
                pin_as_table,
            )
            if num_shards == 1 or not 0 < 2 * num_to_repack <= num_pending:
                results.append(packed)
                return reduce(DataFrame.union, results).select(
                    "row.*", "sequence_id", "offset"
                )
            results.append(packed.where("NOT loose"))
            pending, num_pending = (
                packed.where("loose").select("number", "row"),
                num_to_repack,
            )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and chunk ``offsets``."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`) AS ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _pack_shards(chunks: DataFrame, num_shards: int, capacity: int) -> DataFrame:
    """Bin-pack each shard, using the ``number`` of a sequence's first chunk as its ID."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by("number")
        lengths = shard["row"].combine_chunks().field("length").fill_null(0).to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = pack_bins(lengths.astype(np.int64), capacity)
        order = np.argsort(bins, kind="stable")
        shard = shard.take(order)
        bins = bins[order]
        lengths = lengths[order]
        bin_starts = np.maximum.accumulate(mark_run_starts(bins) * np.arange(len(bins)))
        shard_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        is_underfilled = (
            np.bincount(bins, lengths)[bins] < _UNDERFILL_THRESHOLD * capacity
        )
        return (
            shard.append_column("sequence_id", shard["number"].take(bin_starts))
            .append_column(
                "offset", pa.array(shard_offsets - shard_offsets[bin_starts])
            )
            .append_column("loose", pa.array(is_underfilled))
        )

    added_fields = StructType.fromDDL("sequence_id long, offset long, loose boolean")
    return (
        chunks.withColumn("shard", pmod(xxhash64("number"), num_shards))
        # An explicit partition count stops AQE from coalescing these small, CPU-heavy partitions.
        .repartition(
            min(4 * num_shards, get_shuffle_partitions(chunks.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, StructType([*chunks.schema, *added_fields]))
    )
