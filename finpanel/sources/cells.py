"""Parse the long-format statement feed, where every poll sends each figure as a string cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from finpanel.functions.parsing import to_number, to_period_end
from finpanel.operators.newest import get_latest_records
from finpanel.operators.reshape import with_columns_evaluated_once

FIGURE_KEYS = ("symbol", "kind", "metric", "fiscal_year")
CELL_ORDER = ("fetched_at", "cell_id")


def dated_cells(cells: DataFrame) -> DataFrame:
    """Parse ``fiscal_year`` as a date and drop the cells where parsing fails."""
    parsed_df = with_columns_evaluated_once(
        cells, fiscal_year=to_period_end("fiscal_year")
    )
    return parsed_df.where("fiscal_year IS NOT NULL")


def filter_undated_cells(cells: DataFrame) -> DataFrame:
    """Return the raw cells that ``dated_cells`` drops."""
    return cells.where(to_period_end("fiscal_year").isNull())


def filter_numeric_cells(cells: DataFrame) -> DataFrame:
    """Parse ``fiscal_year`` as a date and ``amount`` as a double; drop cells where either fails."""
    parsed_cols = {
        "fiscal_year": to_period_end("fiscal_year"),
        "amount": to_number("amount"),
    }
    return with_columns_evaluated_once(cells, **parsed_cols).dropna(
        subset=list(parsed_cols)
    )


def get_latest_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the amount, fetch time and ID of the latest cell per key.

    ``keys`` must include ``symbol``.
    """
    return get_latest_records(
        cells, keys, CELL_ORDER, ["amount", *CELL_ORDER], together=["symbol"]
    )
