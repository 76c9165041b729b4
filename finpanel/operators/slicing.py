"""Assign rows to contiguous sort-key ranges (slices) of roughly equal size, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from finpanel.functions.ordering import sort_key_sql
from finpanel.operators.reshape import with_columns_evaluated_once
from finpanel.operators.skew import MAX_SPLITS, get_rows_per_split

SLICE_COLUMN = "_slice"

# JSON serialization would otherwise reduce timestamp boundaries to millisecond precision.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def assign_range_slices(
    df: DataFrame, order: Sequence[str], row_count: float | None = None
) -> tuple[DataFrame, Column]:
    """Add a ``SLICE_COLUMN`` that is non-decreasing in ``order``; also return the boundary array.

    The boundaries are a size-limited sample of the sort keys. They are embedded in the plan as
    literals, so slicing is deterministic across passes and task retries. The sample affects load
    balance but not results.
    """
    rows_per_slice = get_rows_per_split(
        df.sparkSession, df.count() if row_count is None else row_count
    )
    keyed_df = df.selectExpr(
        "*", f"{sort_key_sql(order)} AS _key", f"0 AS {SLICE_COLUMN}"
    )
    sample = (
        keyed_df.sample(1 / rows_per_slice, seed=0).select("_key").limit(2 * MAX_SPLITS)
    )
    sorted_keys = sort_array(collect_list("_key"))
    (boundaries,) = sample.select(
        transform(sorted_keys, lambda key: to_json(key, _LOSSLESS_TIMESTAMP_OPTIONS))
    ).first()
    key_array_type = ArrayType(sample.schema["_key"].dataType)

    def to_array_literal(json_keys: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(json_keys)}]"), key_array_type, _LOSSLESS_TIMESTAMP_OPTIONS
        )

    # Unroll the binary search so that it stays in generated code. Each step appends one bit to
    # the slice number and embeds only the boundaries it may compare against.
    for bit in reversed(range(max(len(boundaries).bit_length(), 1))):
        midpoints = to_array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        in_upper_half = when(
            get(midpoints, col(SLICE_COLUMN)) <= col("_key"), 1
        ).otherwise(0)
        keyed_df = keyed_df.withColumn(
            SLICE_COLUMN, expr(f"2 * {SLICE_COLUMN}") + in_upper_half
        )
    # Prevent inlining into a later filter or join key, where each step would double the expression.
    return with_columns_evaluated_once(
        keyed_df.drop("_key"), **{SLICE_COLUMN: col(SLICE_COLUMN)}
    ), to_array_literal(boundaries)
