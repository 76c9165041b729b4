"""Data-quality queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.reshape import union_with_label
from finpanel.quality import accounting, raw_data, validation
from finpanel.schemas import HEADERS, PROFILE_DATASET, RAW_DATASETS
from finpanel.sources.tables import read_table, read_tables


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the numeric, missing and unparseable values in each raw metric column."""
    return raw_data.coercion_report(read_tables(spark, data_dir, HEADERS))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate keys in the raw datasets and the stored history."""
    tables = read_tables(spark, data_dir, [*RAW_DATASETS, "financial_history"])
    return raw_data.key_violations(tables)


def statement_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements for the same period whose end dates differ by up to a week."""
    return raw_data.statement_date_mismatches(read_tables(spark, data_dir, HEADERS))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years within each company's stored history."""
    return raw_data.reporting_gaps(read_table(spark, data_dir, "financial_history"))


def accounting_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored periods that violate accounting consistency rules."""
    return accounting.accounting_violations(
        read_table(spark, data_dir, "financial_history")
    )
