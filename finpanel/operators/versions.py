"""Build SCD Type 2 version history from observations, and upsert new rows into stored ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from finpanel.operators.joins import split_by_hot_keys
from finpanel.operators.ordered import (
    OrderedGroups,
    group_total,
    next_value,
    previous_value,
    row_position,
)
from finpanel.operators.reshape import union_by_name
from finpanel.session import pin


def build_version_history(
    observations: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    order: tuple[str, str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Start a version at each key's first observation and whenever any of ``tracked_cols`` changes.

    ``order`` names a timestamp and an id column; duplicates of an id count once. ``hot_keys`` is
    the result of ``find_hot_keys`` for some or all of the key columns. Returns the keys,
    ``version``, the tracked columns, ``valid_from``, ``valid_to`` and ``observation_count``.
    """
    timestamp_col, id_col = order
    df = observations.select(*keys, *order, *tracked_cols)
    parts = []
    if hot_keys is not None:
        df, hot_df = split_by_hot_keys(
            df, hot_keys, [k for k in keys if k in hot_keys.columns]
        )
        parts.append(OrderedGroups.split(pin(hot_df.distinct()), keys, order))
    # Duplicates are adjacent once sorted, so deduplication reuses the windows' shuffle and sort.
    unsliced_groups = OrderedGroups(df, keys, order).scan(
        _last_id=previous_value(id_col)
    )
    parts.append(unsliced_groups.where(f"NOT _last_id <=> {id_col}"))
    return union_by_name(
        _build_versions(groups, tracked_cols, timestamp_col) for groups in parts
    )


def _build_versions(
    groups: OrderedGroups, tracked_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    state = f"struct({', '.join(tracked_cols)})"
    version_starts = (
        groups.scan(
            _before=previous_value(state), _place=row_position(), _size=group_total("1")
        )
        .where(f"NOT _before <=> {state}")
        .scan(
            version=row_position(), _next=next_value(f"struct({timestamp_col}, _place)")
        )
    )
    return version_starts.rows.selectExpr(
        *groups.by,
        "version",
        *tracked_cols,
        f"{timestamp_col} AS valid_from",
        f"_next.{timestamp_col} AS valid_to",
        "coalesce(_next._place, _size + 1) - _place AS observation_count",
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the non-null values of ``source_df`` into ``target_df``; keys must be unique in both.

    Adds ``action``: ``inserted`` for a new key, ``updated`` if a value changed, else ``kept``.
    """
    columns = [column for column in target_df.columns if column not in keys]
    values = f"struct({', '.join(columns)})"
    merged = {column: f"coalesce(_new.{column}, _old.{column})" for column in columns}
    unchanged = " AND ".join(
        f"{value} <=> _old.{column}" for column, value in merged.items()
    )
    return (
        target_df.selectExpr(*keys, f"{values} AS _old")
        .join(source_df.selectExpr(*keys, f"{values} AS _new"), list(keys), "full")
        .selectExpr(
            *keys,
            *(f"{value} AS {column}" for column, value in merged.items()),
            f"""CASE WHEN _old IS NULL THEN 'inserted'
                     WHEN {unchanged} THEN 'kept' ELSE 'updated' END AS action""",
        )
    )
