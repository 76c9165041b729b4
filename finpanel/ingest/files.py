"""Union delivered statement and profile files into typed tables, matching columns by header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from finpanel.functions.parsing import to_number, to_period_end, to_long
from finpanel.operators.reshape import create_literal_df
from finpanel.schemas import (
    ATTRIBUTES,
    HEADERS,
    KEYS,
    MEASURES,
    PROFILE_DATASET,
    RAW_DATASETS,
)
from finpanel.sources.deliveries import FILE_COLUMNS, Deliveries, get_field_by_name

# Tokens treated as null in profile files. Never applied to symbols, because NA is a valid ticker.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def read_statement_files(deliveries: Deliveries) -> DataFrame:
    """Return valid statement records with mapped measures; other datasets' measures are null."""
    fields = {
        measure: when(expr(f"dataset = '{dataset}'"), get_field_by_name(header))
        for dataset, headers in HEADERS.items()
        for header, measure in headers.items()
    }
    return (
        _validate_records(deliveries, list(HEADERS))
        .where("reason IS NULL")
        .withColumns(fields)
        .withColumns({measure: to_number(measure) for measure in MEASURES})
        .select("file_id", "dataset", *KEYS, *MEASURES)
    )


def read_profile_files(deliveries: Deliveries) -> DataFrame:
    """Return valid company profile records with typed columns."""
    records = _validate_records(deliveries, [PROFILE_DATASET]).where("reason IS NULL")
    raw_profiles = records.select(
        "file_id", "symbol", *(get_field_by_name(n).alias(n) for n in ATTRIBUTES)
    )
    return nullify_missing_tokens(raw_profiles).withColumn(
        "market_cap", to_long("market_cap")
    )


def nullify_missing_tokens(profiles: DataFrame) -> DataFrame:
    """Replace ``MISSING_TOKENS`` with null in the attribute columns present in ``profiles``."""
    present_columns = (name for name in ATTRIBUTES if name in profiles.columns)
    return profiles.withColumns(
        {
            name: expr(f"IF({name} IN {MISSING_TOKENS}, NULL, {name})")
            for name in present_columns
        }
    )


def union_raw_datasets(deliveries: Deliveries) -> dict[str, DataFrame]:
    """Return each dataset's valid records as strings, with the known columns found in its files.

    Columns missing from every file are omitted, because an all-null column would count against
    every row when the clean job checks for sparse periods.
    """
    known_headers = {**HEADERS, PROFILE_DATASET: ATTRIBUTES}
    headers = deliveries.files.selectExpr("dataset", "explode(header) AS name")
    is_known = col("name").isin(
        [name for names in known_headers.values() for name in names]
    )
    present_headers = set(map(tuple, headers.where(is_known).distinct().collect()))
    raw_datasets = {
        dataset: _validate_records(deliveries, [dataset])
        .where("reason IS NULL")
        .select(
            *(["symbol"] if dataset == PROFILE_DATASET else KEYS),
            *(
                get_field_by_name(name).alias(name)
                for name in names
                if (dataset, name) in present_headers
            ),
        )
        for dataset, names in known_headers.items()
    }
    return raw_datasets | {
        PROFILE_DATASET: nullify_missing_tokens(raw_datasets[PROFILE_DATASET])
    }


def rejected_lines(deliveries: Deliveries) -> DataFrame:
    """Return the lines that fail validation, with their source file and rejection reason."""
    records = _validate_records(deliveries)
    return records.where("reason IS NOT NULL").select(*FILE_COLUMNS, "line", "reason")


def absent_columns(deliveries: Deliveries) -> DataFrame:
    """Return the mapped headers missing from each statement file (all of them if it is empty)."""
    header_mapping = create_literal_df(
        deliveries.files.sparkSession,
        [
            (dataset, *pair)
            for dataset, headers in HEADERS.items()
            for pair in headers.items()
        ],
        "dataset string, mapped_header string, measure string",
    )
    return (
        deliveries.files.join(broadcast(header_mapping), "dataset")
        .where("header IS NULL OR NOT array_contains(header, mapped_header)")
        .selectExpr(*FILE_COLUMNS, "mapped_header AS header", "measure")
    )


def _validate_records(
    deliveries: Deliveries, datasets: list[str] | None = None
) -> DataFrame:
    reason = f"""CASE WHEN dataset IS NULL OR dataset NOT IN {RAW_DATASETS} THEN 'unknown_dataset'
                      WHEN size(fields) > size(header) THEN 'too_many_fields'
                      WHEN symbol IS NULL THEN 'no_symbol'
                      WHEN fiscal_year IS NULL AND dataset != '{PROFILE_DATASET}'
                      THEN 'unreadable_date' END"""
    return (
        deliveries.records(datasets)
        .withColumns({key: get_field_by_name(key) for key in KEYS})
        .withColumn("fiscal_year", to_period_end("fiscal_year"))
        .withColumn("reason", expr(reason))
    )
