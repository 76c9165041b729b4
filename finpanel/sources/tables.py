"""Read input tables stored in one directory as ``<name>.parquet`` files or subdirectories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import map_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if its columns are not fixed."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files concurrently."""
    names = list(names)
    tables = map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )
    return dict(zip(names, tables, strict=True))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # A file stream requires a directory or a glob. The braces form a glob that also matches a file.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
