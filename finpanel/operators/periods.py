"""Filter and deduplicate company reporting periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, rank, year

from finpanel.operators.joins import lookup_join
from finpanel.operators.reshape import last_row_per_key

PERIOD_ORDER = ("fiscal_year", "id")

# Window for ``deduplicate_by_year`` output, where one row per year keeps the partitions small.
SYMBOL_YEAR_WINDOW = "PARTITION BY symbol ORDER BY year"


def filter_valid_periods(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and period end, and add the calendar ``year``."""
    valid_df = history.where("symbol IS NOT NULL AND fiscal_year IS NOT NULL")
    return valid_df.withColumn("year", year("fiscal_year"))


def deduplicate_by_date(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of the most recently loaded row per symbol and period end."""
    return last_row_per_key(
        filter_valid_periods(history), ["symbol", "fiscal_year"], ["id"], columns
    )


def deduplicate_by_year(periods: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of the latest period per symbol and year, breaking ties by highest id."""
    return last_row_per_key(periods, ["symbol", "year"], PERIOD_ORDER, columns)


def get_latest_period(periods: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of the latest period per symbol, breaking ties by highest id."""
    return last_row_per_key(periods, ["symbol"], PERIOD_ORDER, columns)


def get_latest_years(periods: DataFrame) -> DataFrame:
    """Return each symbol's latest ``year``."""
    return periods.groupBy("symbol").agg(expr("max(year) AS year"))


def filter_latest_year(periods: DataFrame, *, even: bool = False) -> DataFrame:
    """Keep all rows from each symbol's latest ``year``.

    Set ``even`` to use a single window when symbols are known not to be skewed. Otherwise the
    latest years are aggregated and joined back, which lets Spark split a hot symbol.
    """
    if even:
        year_rank = rank().over(Window.partitionBy("symbol").orderBy(desc("year")))
        return (
            periods.withColumn("_recency", year_rank)
            .where("_recency = 1")
            .drop("_recency")
        )
    return lookup_join(
        periods, get_latest_years(periods), ["symbol", "year"], "left_semi"
    )


def previous_year_sql(value: str) -> str:
    """Return SQL for ``value`` in the previous calendar year, or null if that year is missing.

    Expects the output of ``deduplicate_by_year``.
    """
    return f"IF(lag(year) OVER ({SYMBOL_YEAR_WINDOW}) = year - 1, lag({value}) OVER ({SYMBOL_YEAR_WINDOW}), NULL)"


def next_year_sql(value: str) -> str:
    """Return SQL for ``value`` in the next calendar year, or null if that year is missing.

    Expects the output of ``deduplicate_by_year``.
    """
    return f"IF(lead(year) OVER ({SYMBOL_YEAR_WINDOW}) = year + 1, lead({value}) OVER ({SYMBOL_YEAR_WINDOW}), NULL)"
