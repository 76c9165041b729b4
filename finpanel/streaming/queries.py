"""Streaming queries: each processes the available input in a directory and returns the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finpanel.session import new_scratch_location
from finpanel.sources.releases import Release, require_latest_release
from finpanel.sources.tables import read_table, stream_table
from finpanel.streaming import figures, payloads


def stream_collect_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric rows of all statement payloads, processing each payload exactly once."""
    payload_stream = stream_table(spark, data_dir, "payloads")
    return _run_stream_to_completion(
        payloads.start_collect_statements, payload_stream
    ).read(payloads.STATEMENT_ROWS_DATASET)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed and late fetches per day and kind."""
    payload_stream = stream_table(spark, data_dir, "payloads")
    return _run_stream_to_completion(payloads.start_fetch_health, payload_stream).read(
        payloads.FETCH_HEALTH_DATASET
    )


def stream_statement_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies and days for which all three statements have been ingested."""
    payload_stream = stream_table(spark, data_dir, "payloads")
    return payloads.STATEMENT_SETS.read(
        _run_stream_to_completion(payloads.start_statement_sets, payload_stream)
    )


def stream_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every figure in the statement cell stream."""
    cell_stream = stream_table(spark, data_dir, "statement_cells")
    return figures.LATEST_FIGURES.read(
        _run_stream_to_completion(figures.start_latest_figures, cell_stream)
    )


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored figures that differ from their first reported amount by more than 1%."""
    cell_stream = stream_table(spark, data_dir, "statement_cells")
    return figures.OPEN_ALERTS.read(
        _run_stream_to_completion(figures.start_restatement_alerts, cell_stream)
    )


def stream_sector_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current revenue per sector and year."""
    cell_stream = stream_table(spark, data_dir, "statement_cells")
    companies = read_table(spark, data_dir, "company_master")
    return _run_stream_to_completion(
        figures.start_sector_revenue, cell_stream, companies
    ).read(figures.SECTOR_REVENUE_DATASET)


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery], *inputs: DataFrame
) -> Release:
    spark = inputs[0].sparkSession
    location = new_scratch_location(spark, "stream")
    start_query(*inputs, location).awaitTermination()
    return require_latest_release(spark, location)
