"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, using inverse transform sampling on a hash of
the document. Sampling needs no coordination and is deterministic across runs and retries.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pandas_udf,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from finpanel.operators.joins import BROADCAST_ROWS, lookup_join
from finpanel.operators.skew import get_shuffle_partitions
from finpanel.session import pin_as_table, materialize_with_aggregate, scratch_tables

_COPIES_PER_CHUNK = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and sampling ``rate``.

    Size is measured in characters, plus one end marker per document, so a null or empty text has
    size 1. The mixture is ``epochs`` times the corpus size. ``weights`` are normalized over the
    sources present, and unlisted sources get zero weight. By default, a source's weight is its size
    raised to ``exponent``. A null source is treated like any other.
    """
    if epochs < 0 or any(not weight >= 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs cannot be negative")
    sizes = docs.groupBy("source").agg(
        expr("sum(coalesce(length(text), 0) + 1L) AS size")
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    with scratch_tables(docs.sparkSession) as store:
        sources, (total_size, total_weight) = materialize_with_aggregate(
            sizes.withColumn("weight", weight), "struct(sum(size), sum(weight))", store
        )
        if total_weight == 0:
            raise ValueError("no source of the corpus has a weight")
        share = col("weight") / lit(total_weight).cast("double")
        rate = share * float(epochs * (total_size or 0)) / col("size")
        return pin_as_table(
            sources.withColumns({"share": share, "rate": rate}).drop("weight")
        )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source`` and return them in random order.

    Add a zero-based ``copy`` index and the ``shuffle_key`` that the result is sorted by,
    overwriting these columns if they exist. Rows with the same ID and text (including nulls) get
    the same copy count and are each replicated. Sources missing from ``rates`` are dropped. Empty
    input returns an empty DataFrame.
    """
    docs = docs.drop("copy", "shuffle_key")
    rates = rates.select("source", "rate")
    num_sources, max_rate = rates.selectExpr(
        "count(*)", "coalesce(max(rate), 0)"
    ).first()
    hashed_docs = docs.select(
        struct("*").alias("row"),
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    docs_with_rates = lookup_join(
        hashed_docs,
        broadcast(rates) if num_sources <= BROADCAST_ROWS else rates,
        ["source"],
    )
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    num_copies = pandas_udf(poisson_quantiles, "long")(uniform, "rate")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = expr(
        f"int(shiftright(shiftright(shuffle_key, 32) * {num_partitions}, 31))"
    )
    return (
        _replicate(docs_with_rates, num_copies, max_rate)
        .withColumn("shuffle_key", shiftrightunsigned(xxhash64("draw", "copy"), 1))
        .select("row", "copy", "shuffle_key")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("shuffle_key")
        .select("row.*", "copy", "shuffle_key")
    )


def poisson_quantiles(chances: pd.Series, means: pd.Series) -> pd.Series:
    """Return the smallest count whose Poisson CDF reaches each probability in ``chances``."""
    counts = np.zeros(len(means), np.int64)
    for mean, row_indices in means.groupby(means).indices.items():
        if mean > 0:
            # The probability mass outside this range is negligible at double precision.
            margin = 10 * math.sqrt(mean) + 25
            support = np.arange(max(0, int(mean - margin)), int(mean + margin))
            log_weights = np.cumsum(np.log(mean / support.clip(1)))
            cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
            counts[row_indices] = support[
                np.searchsorted(
                    cum_weights / cum_weights[-1], chances.to_numpy()[row_indices]
                )
            ]
    return pd.Series(counts)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(source_weights)), lit(list(source_weights.values()))
    )
    mapped_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source")
    )
    null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
    return coalesce(mapped_weight, null_source_weight, lit(0.0))


def _replicate(
    docs_with_rates: DataFrame, num_copies: Column, max_rate: float
) -> DataFrame:
    """Explode each row into its copies, repartitioning high-rate rows in chunks to avoid skew."""

    def explode_chunks(df: DataFrame) -> DataFrame:
        chunk_starts = expr(
            f"IF(copies > 0, sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L), NULL)"
        )
        return df.withColumn("copies", num_copies).withColumn(
            "first", explode(chunk_starts)
        )

    chunks = explode_chunks(docs_with_rates.where(f"rate <= {_COPIES_PER_CHUNK}"))
    if max_rate > _COPIES_PER_CHUNK:
        high_rate_chunks = explode_chunks(
            docs_with_rates.where(f"rate > {_COPIES_PER_CHUNK}")
        )
        num_partitions = get_shuffle_partitions(docs_with_rates.sparkSession)
        chunks = chunks.union(
            high_rate_chunks.repartition(num_partitions, "draw", "first")
        )
    chunk_end = f"least(first + {_COPIES_PER_CHUNK}, copies) - 1"
    return chunks.withColumn("copy", expr(f"explode(sequence(first, {chunk_end}))"))
