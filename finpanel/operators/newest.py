"""Deduplicate a feed to the latest record per key, keeping task size bounded as the feed grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from finpanel.operators.joins import lookup_join, split_by_hot_keys
from finpanel.operators.reshape import last_row_per_key, union_by_name
from finpanel.operators.skew import estimate_key_bytes, get_shuffle_partitions
from finpanel.session import materialize_with_aggregate

TASK_BYTES_SETTING = "spark.finpanel.sortBytesPerTask"
_DEFAULT_TASK_BYTES = 192 * 2**20


def get_latest_records(
    feed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    *,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the latest record per key, for rows that are far larger in memory than on disk.

    ``last_row_per_key`` sorts each task's entire input, so a feed too large for one task is first
    repartitioned by key, with a partition count based on its size. Keys too large for one task skip
    the repartition and are deduplicated map-side. Sizes are estimated from an eagerly evaluated
    sample, which affects the choice of plan but not the result.

    ``order`` holds column names. ``together`` optionally names a subset of the keys whose rows are
    co-located in one partition if they fit. This keeps adjacent input rows adjacent, which improves
    shuffle compression.
    """
    spark = feed.sparkSession
    task_bytes = max(
        1, int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    )
    df = feed.select(*dict.fromkeys([*keys, *order, *columns]))
    key_sizes, (total_bytes, max_key_bytes) = materialize_with_aggregate(
        estimate_key_bytes(df, keys), "array(sum(size), max(size))"
    )
    if total_bytes is None or total_bytes <= task_bytes:
        return last_row_per_key(df, keys, order, columns)
    result_dfs = []
    if max_key_bytes > task_bytes:
        df, hot_df = split_by_hot_keys(
            df, _filter_oversized_keys(key_sizes, task_bytes), keys
        )
        result_dfs.append(last_row_per_key(hot_df.distinct(), keys, order, columns))
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / task_bytes)
    )
    if together:
        group_sizes = key_sizes.groupBy(*together).agg(F.sum("size").alias("size"))
        oversized_groups = _filter_oversized_keys(
            group_sizes, total_bytes / num_partitions
        ).withColumnRenamed("size", "_size")
        partition_key = f"IF(_size IS NULL, xxhash64({', '.join(together)}), xxhash64({', '.join(keys)}))"
        keyed_df = lookup_join(df, oversized_groups, together, "left").withColumn(
            "_lane", expr(partition_key)
        )
        latest_df = last_row_per_key(
            keyed_df.repartition(num_partitions, "_lane"),
            ["_lane", *keys],
            order,
            columns,
        )
        result_dfs.append(latest_df.drop("_lane"))
    else:
        result_dfs.append(
            last_row_per_key(
                df.repartition(num_partitions, *keys), keys, order, columns
            )
        )
    return union_by_name(result_dfs)


def _filter_oversized_keys(key_sizes: DataFrame, task_bytes: float) -> DataFrame:
    """Return keys larger than ``task_bytes``; safe to broadcast, as they cannot outnumber tasks."""
    return broadcast(key_sizes.where(col("size") > task_bytes))
