"""Restatement queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finpanel.restatements import changes, point_in_time
from finpanel.schemas import HEADERS
from finpanel.sources.tables import read_table, read_tables

DEFAULT_AS_OF_DATES = tuple(
    point_in_time.quarter_ends(date(2023, 3, 31), date(2026, 3, 31))
)


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that differ between the raw statements and the stored history."""
    history = read_table(spark, data_dir, "financial_history")
    return changes.restatement_diff(history, read_tables(spark, data_dir, HEADERS))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every polled value."""
    return changes.restatement_history(read_table(spark, data_dir, "statement_cells"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned company dimension from all profile payloads."""
    return changes.profile_history(read_table(spark, data_dir, "payloads"))


def point_in_time_margins(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = DEFAULT_AS_OF_DATES,
) -> DataFrame:
    """Return each company's latest known revenue and net margin as of each date.

    The dates default to quarter ends.
    """
    cells = read_table(spark, data_dir, "statement_cells")
    return point_in_time.point_in_time_margins(cells, as_of_dates)
