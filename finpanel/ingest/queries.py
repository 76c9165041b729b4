"""Ingestion queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.ingest import collection, feed, files
from finpanel.sources.deliveries import Deliveries
from finpanel.sources.tables import read_table


def collect_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated metric rows from each universe company's latest statement of each kind."""
    latest_payloads = collection.get_universe_payloads(
        read_table(spark, data_dir, "universe"), read_table(spark, data_dir, "payloads")
    )
    metric_rows, _ = collection.ingest_statements(latest_payloads)
    return metric_rows


def collect_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per company in the universe, with defaults for missing fields."""
    universe = read_table(spark, data_dir, "universe")
    latest_payloads = collection.get_latest_payloads(
        read_table(spark, data_dir, "payloads")
    )
    return collection.ingest_profiles(universe, latest_payloads)


def collect_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that need a retry, with the failure reason."""
    return collection.find_fetch_failures(
        read_table(spark, data_dir, "universe"), read_table(spark, data_dir, "payloads")
    )


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every provider metric with its coverage and mapping."""
    return collection.metric_catalog(read_table(spark, data_dir, "payloads"))


def transpose_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the cell feed into one wide row of current measures per company and period."""
    return feed.transpose_statements(read_table(spark, data_dir, "statement_cells"))


def read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered statement files into one typed table."""
    return files.read_statement_files(_read_deliveries(spark, data_dir))


def read_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered profile files into one typed table."""
    return files.read_profile_files(_read_deliveries(spark, data_dir))


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, with their source file and rejection reason."""
    return files.rejected_lines(_read_deliveries(spark, data_dir))


def absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped metrics missing from each delivered statement file."""
    return files.absent_columns(_read_deliveries(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.from_table(read_table(spark, data_dir, "csv_files"))
