"""Collapse duplicate rows into one row with a count, and expand them again afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from finpanel.operators.skew import get_shuffle_partitions

COPY_COUNT_COLUMN = "_copies"

_MAX_LOCAL_COPIES = 100


def count_copies(rows: DataFrame, name: str = COPY_COUNT_COLUMN) -> DataFrame:
    """Return the distinct rows, each with its number of copies."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(name))


def replicate_rows(rows: DataFrame, index_column: str) -> DataFrame:
    """Repeat each row ``COPY_COUNT_COLUMN`` times, numbering the copies from 0 in ``index_column``.

    Large counts are split into blocks that are repartitioned before being exploded. A block size
    of sqrt(count) keeps both arrays short, and an explicit partition count stops Spark from
    coalescing the partitions.
    """
    columns = [column for column in rows.columns if column != COPY_COUNT_COLUMN]
    has_few_copies = col(COPY_COUNT_COLUMN) <= _MAX_LOCAL_COPIES
    local_blocks = rows.where(has_few_copies).selectExpr(
        *columns, "0L AS _first", f"{COPY_COUNT_COLUMN} AS _end"
    )
    block_size = f"ceil(sqrt({COPY_COUNT_COLUMN}))"
    shuffled_blocks = (
        rows.where(~has_few_copies)
        .selectExpr(
            "*",
            f"explode(sequence(0L, {COPY_COUNT_COLUMN} - 1, {block_size})) AS _first",
        )
        .selectExpr(
            *columns,
            "_first",
            f"least(_first + {block_size}, {COPY_COUNT_COLUMN}) AS _end",
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), *columns, "_first")
    )
    return local_blocks.union(shuffled_blocks).selectExpr(
        *columns, f"explode(sequence(_first, _end - 1)) AS {index_column}"
    )
