"""Read delivered CSV files whose headers differ from file to file.

Spark's CSV source applies one header to all files by position. This module instead attaches each
file's header to its data lines, so that columns can be selected by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    xxhash64,
)

from finpanel.operators.joins import lookup_join
from finpanel.operators.reshape import (
    with_columns_evaluated_once,
    first_row_per_key,
    create_literal_df,
)
from finpanel.operators.skew import get_shuffle_partitions
from finpanel.schemas import RAW_DATASETS
from finpanel.session import pin
from finpanel.sources.headed_csv import split_fields

FILE_COLUMNS = ("file_id", "dataset", "file_name")

LARGE_FILE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Deliveries:
    """``files`` has one row per file with its ``header``; ``lines`` has one per data ``line``."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_table(
        cls, csv_files: DataFrame, large_bytes: int = LARGE_FILE_BYTES
    ) -> Deliveries:
        """Read a table that stores each file's full contents in ``csv_text``.

        Only the lines of large files are repartitioned, to parallelize their parsing.
        """

        def split_lines(files: DataFrame) -> DataFrame:
            lines_sql = r"array_remove(split(csv_text, r'\r?\n'), '') AS lines"
            return files.selectExpr(*FILE_COLUMNS, lines_sql).withColumn(
                "header", split_fields("get(lines, 0)")
            )

        def explode_data_lines(files: DataFrame) -> DataFrame:
            exploded_df = split_lines(files).selectExpr(
                *FILE_COLUMNS, "header", "posexplode_outer(lines) AS (place, line)"
            )
            return exploded_df.where("place > 0").drop("place")

        is_large = octet_length("csv_text") > large_bytes
        num_partitions = get_shuffle_partitions(csv_files.sparkSession)
        large_file_lines = explode_data_lines(csv_files.where(is_large)).repartition(
            num_partitions
        )
        lines = explode_data_lines(csv_files.where(~is_large)).unionByName(
            large_file_lines
        )
        return cls(split_lines(csv_files).drop("lines"), lines)

    @classmethod
    def from_folder(cls, spark: SparkSession, input_dir: str) -> Deliveries:
        """Recursively read a directory's ``*.csv`` files, splitting large files across tasks.

        A file's ``dataset`` is the last dataset name in its path, as in ``may/cash_flows.csv``, or
        null if there is none. Its ``file_id`` is a hash of that path.
        """
        raw_df = spark.read.text(
            input_dir, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        text_df = raw_df.selectExpr(
            "replace(_metadata.file_path, ':///', ':/') AS file_name",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            r"regexp_replace(value, r'\r\z', '') AS line",
        ).where("line != ''")
        # Empty files produce no rows, so they appear only in the file listing.
        file_paths = [(path.replace(":///", ":/"),) for path in raw_df.inputFiles()]
        headers = pin(first_row_per_key(text_df, ["file_name"], ["place"], ["line"]))
        dataset = regexp_extract("file_name", f".*({'|'.join(RAW_DATASETS)})", 1)
        files = (
            create_literal_df(spark, file_paths, "file_name string")
            .join(headers, "file_name", "full")
            .select(
                xxhash64("file_name").alias("file_id"),
                nullif(dataset, lit("")).alias("dataset"),
                "file_name",
                split_fields("line").alias("header"),
                col("line").alias("header_line"),
            )
        )
        columns = [*FILE_COLUMNS, "header", "line"]
        lines = lookup_join(text_df.drop("place"), files, ["file_name"])
        # Drop only the first occurrence of the header line; any repeats count as data.
        repeated_headers = lines.where("line = header_line").groupBy(*columns).count()
        repeated_headers = repeated_headers.selectExpr(
            *columns, "explode(array_repeat(0, int(count) - 1))"
        )
        data_lines = (
            lines.where("line != header_line")
            .select(*columns)
            .union(repeated_headers.select(*columns))
        )
        return cls(files.drop("header_line"), data_lines)

    def records(self, datasets: list[str] | None = None) -> DataFrame:
        """Return the data lines with their parsed ``fields``, optionally filtered by dataset."""
        lines = (
            self.lines.where(col("dataset").isin(datasets)) if datasets else self.lines
        )
        return with_columns_evaluated_once(lines, fields=split_fields("line"))


def get_field_by_name(name: str) -> Column:
    """Look up a record's field by header name, returning null if it is empty or missing."""
    position = array_position("header", name).cast("int")
    return nullif(get("fields", position - 1), lit(""))
