"""Skew-resistant joins that distribute hot keys across many tasks."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from finpanel.operators.copies import COPY_COUNT_COLUMN, count_copies, replicate_rows
from finpanel.operators.reshape import union_by_name
from finpanel.operators.skew import find_hot_keys
from finpanel.session import Store, map_concurrently, pin, materialize_with_aggregate

BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup_df``, which has one row per key, using null-safe equality.

    The null-safe condition forces a separate shuffle on each side, even if it was just aggregated
    by the same keys. Adaptive query execution (AQE) needs that to split a hot key, and it still
    switches to a broadcast join when ``lookup_df`` is small at runtime. If ``keys`` is empty,
    ``lookup_df`` must be a single row.
    """
    if not keys:
        scalar_row = lookup_df.select(struct("*")).scalar()
        return df.withColumn("_lookup", scalar_row).select(*df.columns, "_lookup.*")
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregate(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregate: Column,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add each group's aggregate to its rows, avoiding the skew of a window function.

    With ``few_groups``, the groups are counted and broadcast if small, to avoid shuffling ``df``.
    """
    aggregated = df.groupBy(*group_keys).agg(aggregate)
    return lookup_join(
        df, broadcast_if_small(aggregated) if few_groups else aggregated, group_keys
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, store: Store = pin
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows``."""
    df, row_count = materialize_with_aggregate(df, store=store)
    return broadcast(df) if row_count <= max_rows else df


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into non-skewed and hot-key rows, so only the latter incur skew-handling overhead."""
    key_values = hot_keys.select(*keys)
    return lookup_join(df, key_values, keys, "left_anti"), lookup_join(
        df, key_values, keys, "left_semi"
    )


def compute_join_sizes(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's row ``counts`` per DataFrame and the ``size`` of their outer join."""
    counts = [f"count_if(_frame = {index})" for index in range(len(dfs))]
    product = " * ".join(f"double(greatest({count}, 1))" for count in counts)
    tagged = (
        df.selectExpr(*keys, f"{index} AS _frame") for index, df in enumerate(dfs)
    )
    return (
        union_by_name(tagged)
        .groupBy(*keys)
        .agg(expr(f"array({', '.join(counts)}) AS counts"), expr(f"{product} AS size"))
    )


def join_all(dfs: Sequence[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Join DataFrames from left to right, without skew handling."""
    return reduce(lambda left, right: left.join(right, list(keys), how), dfs)


def skew_safe_outer_join(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str
) -> DataFrame:
    """Outer-join DataFrames (``left`` or ``full``), any of which may be skewed on a non-null key.

    AQE cannot split the nullable side of an outer join. For hot keys, duplicate rows are instead
    collapsed into counts before the join, and the distinct rows are salted.
    """
    hot_keys = find_hot_keys(compute_join_sizes(dfs, keys))
    if hot_keys is None:
        return join_all(dfs, keys, how)
    non_skewed_dfs, skewed_dfs = zip(
        *(split_by_hot_keys(df, hot_keys, keys) for df in dfs), strict=True
    )
    with_counts = join_with_copy_counts(
        skewed_dfs, lambda *distinct_dfs: salted_join(distinct_dfs, keys, how)
    )
    return join_all(non_skewed_dfs, keys, how).unionByName(
        replicate_rows(with_counts, "_copy").drop("_copy")
    )


def join_with_copy_counts(
    dfs: Sequence[DataFrame], join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``join_fn`` to the deduplicated inputs and add ``COPY_COUNT_COLUMN`` to the result."""
    count_columns = [f"{COPY_COUNT_COLUMN}_{index}" for index in range(len(dfs))]
    distinct_dfs = map_concurrently(
        dfs[0].sparkSession, pin, map(count_copies, dfs, count_columns)
    )
    copy_count = expr(" * ".join(f"coalesce({column}, 1)" for column in count_columns))
    return (
        join_fn(*distinct_dfs)
        .withColumn(COPY_COUNT_COLUMN, copy_count)
        .drop(*count_columns)
    )


def salted_join(dfs: Sequence[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Join deduplicated DataFrames, distributing each hot key across several salt buckets.

    The input with the most rows for a key is hashed into buckets; the rest are replicated to each.
    """
    hot_keys = find_hot_keys(compute_join_sizes(dfs, keys))
    if hot_keys is None:
        return join_all(dfs, keys, how)
    salt_plan = hot_keys.selectExpr(
        *keys,
        "array_position(counts, array_max(counts)) - 1 AS _dealt",
        "pieces AS _salts",
    )
    salted_dfs = [_salt(df, index, salt_plan, keys) for index, df in enumerate(dfs)]
    original_flags = [f"_original_{index}" for index in range(len(dfs))]
    # A bucket that received no hashed rows holds only replicas, which must not appear as unmatched rows.
    joined = join_all(salted_dfs, [*keys, "_salt"], how).where(
        " OR ".join(original_flags)
    )
    return joined.drop("_salt", *original_flags)


def _salt(
    df: DataFrame, index: int, salt_plan: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Salt rows by content hash, so the assignment is deterministic across task retries."""
    hash_salt = f"pmod(xxhash64({', '.join(df.columns)}), _salts)"
    salts = f"""CASE WHEN _dealt IS NULL THEN array(0L)
                     WHEN _dealt = {index} THEN array({hash_salt})
                     ELSE sequence(0L, _salts - 1) END"""
    return lookup_join(df, salt_plan, keys, "left").selectExpr(
        *df.columns,
        f"explode({salts}) AS _salt",
        f"coalesce(_dealt = {index}, true) AS _original_{index}",
    )
