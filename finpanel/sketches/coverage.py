"""Approximate distinct company counts and frequent symbols in the statement feed."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from finpanel.sources.releases import Release, publish

SKETCHES_DATASET = "monthly_sketches"

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def save_monthly_sketches(cells: DataFrame, location: str) -> Release:
    """Publish each metric's monthly row count and a HyperLogLog sketch of its symbols."""
    # Symbols are hashed first because the sketch would skip an empty string.
    sketches = cells.groupBy(
        "metric", trunc("fetched_at", "month").alias("fetch_month")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol"), _REGISTER_BITS).alias("symbols"),
    )
    with publish(cells.sparkSession, location) as release:
        release.write(SKETCHES_DATASET, sketches)
    return release


def estimate_company_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies per metric, by month and overall (null ``fetch_month``)."""
    group_cols = ["metric", "fetch_month"]
    return sketches.groupingSets([group_cols, ["metric"]], *group_cols).agg(
        *_sketch_merge_aggregates()
    )


def estimate_company_counts_between(
    sketches: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Estimate distinct companies per metric over a month range, without rereading the feed."""
    in_range_df = sketches.where(col("fetch_month").between(start_month, end_month))
    return in_range_df.groupBy("metric").agg(*_sketch_merge_aggregates())


def _sketch_merge_aggregates() -> list[Column]:
    estimate = hll_sketch_estimate(hll_union_agg("symbols"))
    return [F.sum("row_count").alias("row_count"), estimate.alias("company_count")]


def find_frequent_symbols(
    cells: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find every symbol with at least ``min_share`` of the rows, in one pass and bounded memory.

    The count error is at most ``error`` times the total row count, so the result may include
    symbols slightly below ``min_share``.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be positive and smaller than share")
    threshold = min_share - error
    # A frequent-items sketch with m counters has an error below 3.5 / m of the row count.
    num_counters = math.ceil(4 / error)
    top_k = math.ceil(2 / threshold)
    top_k_sql = f"approx_top_k(symbol, {top_k}, {max(num_counters, top_k)})"
    return (
        cells.selectExpr(f"{top_k_sql} AS top", "count(*) AS total_rows")
        .selectExpr("inline(top) AS (symbol, estimated_rows)", "total_rows")
        .where(col("estimated_rows") >= col("total_rows") * threshold)
    )
