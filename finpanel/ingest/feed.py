"""Build the current statements from the long-format cell feed."""

from pyspark.sql import DataFrame

from finpanel.functions.parsing import to_number
from finpanel.ingest.collection import measure_name
from finpanel.operators.reshape import pivot_wider
from finpanel.schemas import KEYS, MEASURES
from finpanel.sources.cells import dated_cells, get_latest_cells


def transpose_statements(cells: DataFrame) -> DataFrame:
    """Pivot the latest cell of each mapped measure into one wide row per company and period.

    If the latest amount is invalid, the result is null; there is no fallback to an older cell.
    """
    mapped = dated_cells(
        cells.withColumn("measure", measure_name()).where("measure IS NOT NULL")
    )
    latest_cells = get_latest_cells(mapped, [*KEYS, "measure"])
    amounts = latest_cells.withColumn("amount", to_number("amount"))
    return pivot_wider(amounts, KEYS, "measure", "amount", MEASURES)
