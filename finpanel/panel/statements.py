"""Select, parse and merge the three raw financial statements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from finpanel.functions.parsing import to_number, to_period_end
from finpanel.operators.joins import skew_safe_outer_join
from finpanel.operators.reshape import select_exact, union_by_name, union_with_label
from finpanel.schemas import HEADERS, KEYS, MEASURES

RawDatasets = Mapping[str, DataFrame]
HeaderMapping = Mapping[str, Mapping[str, str]]


def resolve_column_mapping(
    statement: DataFrame, headers: Mapping[str, str]
) -> dict[str, str]:
    """Map the statement's columns to measure names.

    A dataset uses either the provider's headers (``Total Revenue``) or their snake_case
    equivalents (``total_revenue``), as is common in tables.
    """
    columns = set(statement.columns)
    if not columns & headers.keys():
        headers = {
            header.lower().replace(" ", "_"): name for header, name in headers.items()
        }
    return {header: measure for header, measure in headers.items() if header in columns}


def find_missing_headers(
    raw: RawDatasets, headers: HeaderMapping = HEADERS
) -> list[tuple[str, str]]:
    """List ``(dataset, header)`` for each mapped column missing from the raw statements."""
    return [
        (dataset, header)
        for dataset, mapping in headers.items()
        for header, measure in mapping.items()
        if measure not in resolve_column_mapping(raw[dataset], mapping).values()
    ]


def select_metrics(statement: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the keys and mapped columns, renamed to their measure names but still as strings."""
    return select_exact(
        statement,
        {key: key for key in KEYS} | resolve_column_mapping(statement, headers),
    )


def parse_statements(
    raw: RawDatasets, headers: HeaderMapping = HEADERS
) -> list[DataFrame]:
    """Parse each statement's dates and numbers, and drop rows with an invalid key."""
    parsed_dfs = []
    for dataset, mapping in headers.items():
        selected_df = select_metrics(raw[dataset], mapping)
        numeric_exprs = {
            column: to_number(column)
            for column in selected_df.columns
            if column not in KEYS
        }
        parsed_df = selected_df.withColumns(
            {"fiscal_year": to_period_end("fiscal_year"), **numeric_exprs}
        )
        parsed_dfs.append(parsed_df.where("symbol != '' AND fiscal_year IS NOT NULL"))
    return parsed_dfs


def get_rejected_rows(raw: RawDatasets, headers: HeaderMapping = HEADERS) -> DataFrame:
    """Return the rows that ``parse_statements`` drops, with their dataset and rejection reason."""
    selected_dfs = {
        name: select_metrics(raw[name], mapping) for name, mapping in headers.items()
    }
    reason = when(expr("coalesce(symbol, '') = ''"), "no_symbol").when(
        to_period_end("fiscal_year").isNull(), "unreadable_date"
    )
    unioned_df = union_with_label(selected_dfs, "dataset")
    return unioned_df.withColumn("reason", reason).where("reason IS NOT NULL")


def merge_statements(
    raw: RawDatasets, headers: HeaderMapping = HEADERS
) -> tuple[DataFrame, DataFrame]:
    """Join the statements on symbol and exact date; return the merged and rejected rows.

    The full outer join keeps keys from any statement. Duplicate keys yield one row per combination.
    """
    merged_df = skew_safe_outer_join(parse_statements(raw, headers), KEYS, "full")
    return _with_all_measures(merged_df, headers), get_rejected_rows(raw, headers)


def union_statements(raw: RawDatasets) -> DataFrame:
    """Union the parsed rows of all three statements, including every measure column."""
    return _with_all_measures(union_by_name(parse_statements(raw)), HEADERS)


def aggregate_max_per_period(unioned_df: DataFrame) -> DataFrame:
    """Aggregate unioned statements to the maximum of each measure per symbol and date.

    Equivalent to aggregating the merged statements, but avoids join fan-out on duplicate keys.
    """
    return unioned_df.groupBy(*KEYS).agg(
        *(expr(f"max({name}) AS {name}") for name in MEASURES)
    )


def _with_all_measures(df: DataFrame, headers: HeaderMapping) -> DataFrame:
    """Select the keys and every mapped measure, filling missing measure columns with null."""
    measures = (measure for mapping in headers.values() for measure in mapping.values())
    columns = (
        name if name in df.columns else f"double(NULL) AS {name}" for name in measures
    )
    return df.selectExpr(*KEYS, *columns)
