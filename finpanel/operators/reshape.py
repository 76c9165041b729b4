"""Union, pivot and deduplicate DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finpanel.errors import MissingColumnsError
from finpanel.functions.ordering import sort_key_sql


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` with each one's mapping key."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Spark inlines a projected expression into every filter on it, but does not inline a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values)))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any of these columns is missing (case-sensitive)."""
    if missing := [name for name in names if name not in rows.columns]:
        raise MissingColumnsError(f"the input has no column {' or '.join(missing)}")


def select_exact(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename columns by exact name.

    Other columns may have names that are duplicated, contain dots or differ only by case.
    """
    require_columns(rows, renames)
    names = rows.columns
    indexed_df = rows.toDF(*(f"_{position}" for position in range(len(names))))
    return indexed_df.selectExpr(
        *(f"_{names.index(old)} AS {new}" for old, new in renames.items())
    )


def pivot_wider(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot from long to wide format, using ``pivot_values`` as the exact output column names.

    Duplicates for a key and name resolve to the maximum value. Values are collected and expanded in
    a single pass, so the cost is linear in input plus output size for any number of columns.
    """
    positions = create_literal_df(
        rows.sparkSession, enumerate(pivot_values), f"_position int, {name} string"
    )
    entries_sql = f"sort_array(collect_list(struct(_position, {value})) FILTER (WHERE _position >= 0))"
    gap_sql = "entry._position - coalesce(get(_entries, i - 1)._position, -1) - 1"
    cell_sql = f"IF(get(_entries, i + 1)._position = entry._position, array(), array(entry.{value}))"
    cells_sql = f"transform(_entries, (entry, i) -> array_repeat(NULL, {gap_sql}) || {cell_sql})"
    sparse_df = (
        rows.join(broadcast(positions), name, "left")
        .groupBy(*keys)
        .agg(expr(f"{entries_sql} AS _entries"))
    )
    dense_df = with_columns_evaluated_once(
        sparse_df, _cells=expr(f"flatten({cells_sql})")
    )
    columns = (f"get(_cells, {i}) AS _{i}" for i in range(len(pivot_values)))
    return dense_df.selectExpr(*keys, *columns).toDF(*keys, *pivot_values)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each key's last row by ``order``, using map-side aggregation."""
    return _select_row_per_key("max_by", rows, keys, order, columns)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each key's first row by ``order``, using map-side aggregation."""
    return _select_row_per_key("min_by", rows, keys, order, columns)


def _select_row_per_key(
    agg_fn: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    agg_sql = f"{agg_fn}(struct({', '.join(columns)}), {sort_key_sql(order)}) AS _row"
    return rows.groupBy(*keys).agg(expr(agg_sql)).select(*keys, "_row.*")
