"""Read and write CSV datasets with headers.

Quotes, leading and trailing whitespace, line breaks and the ticker ``NA`` are preserved.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, expr, inline, size, struct
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
_MAX_EXTRA_COLUMNS = 20_000
_CORRUPT_RECORD_COLUMN = "_uneven_line"

# Multiline CSV files cannot be split across tasks, so limit their size.
_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header line."""
    df.write.options(header=True, maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        path
    )


def read_written_csv(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_csv`` as string columns, given its header."""
    return _build_reader(spark, header, multi_line=True).csv(path).toDF(*header)


def read_csv(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file, or a directory of files with the same header, as named string columns.

    Return the parsed rows and a separate DataFrame of each ``line`` with more fields than the
    header. Large files are split across tasks unless ``multi_line`` is set to allow quoted line
    breaks. A header mismatch fails the read to avoid misaligned columns; use ``deliveries`` for
    files with differing headers.
    """
    header = _read_header(spark, path, multi_line)
    parsed_df = _build_reader(spark, header, multi_line, _CORRUPT_RECORD_COLUMN).csv(
        path
    )
    # Spark detects extra fields only if it reads every column; the generator blocks column pruning.
    unpruned_df = parsed_df.select(inline(array(struct("*"))))
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    has_extra_fields = corrupt_record.isNotNull() & (
        size(split_fields(_CORRUPT_RECORD_COLUMN)) > len(header)
    )
    valid_df = (
        unpruned_df.where(~has_extra_fields).drop(_CORRUPT_RECORD_COLUMN).toDF(*header)
    )
    return valid_df, unpruned_df.where(has_extra_fields).select(
        corrupt_record.alias("line")
    )


def split_fields(line_sql: str) -> Column:
    """Split a line on commas outside double quotes, and unquote the fields."""
    return expr(
        f"""transform(
            regexp_extract_all(concat({line_sql}, ','), r'{_CSV_FIELD_PATTERN}'),
            f -> IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f))"""
    )


def cast_text_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given string columns; missing columns and failed casts become null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({column if column in existing_cols else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        )
    )


def _read_header(spark: SparkSession, path: str, multi_line: bool) -> list[str]:
    (first_line,) = spark.read.text(path).where("value != ''").first() or [""]
    max_columns = first_line.count(",") + _MAX_EXTRA_COLUMNS
    reader = spark.read.options(
        multiLine=multi_line, maxColumns=max_columns, **_CSV_OPTIONS
    )
    return [name or "" for name in reader.csv(path).first() or ()]


def _build_reader(
    spark: SparkSession, header: Sequence[str], multi_line: bool, *extra_cols: str
) -> DataFrameReader:
    # Spark can validate headers only if the names are non-empty and unique, ignoring case.
    can_validate_header = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    names = (
        header
        if can_validate_header
        else [f"_{position}" for position in range(len(header))]
    )
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, *extra_cols)]
    )
    return spark.read.schema(schema).options(
        header=True,
        enforceSchema=not can_validate_header,
        multiLine=multi_line,
        maxColumns=len(header) + _MAX_EXTRA_COLUMNS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **_CSV_OPTIONS,
    )
