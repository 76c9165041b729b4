"""Quality checks for raw data that cleaning would silently drop, duplicate or split."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from finpanel.functions.parsing import blank_to_null, to_number, to_period_end
from finpanel.operators.periods import SYMBOL_YEAR_WINDOW, filter_valid_periods
from finpanel.operators.reshape import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from finpanel.panel.statements import RawDatasets, parse_statements
from finpanel.quality.constraints import check_primary_key
from finpanel.schemas import HEADERS, KEYS


def coercion_report(statements: RawDatasets) -> DataFrame:
    """Count the numeric, missing and unparseable values in each metric column.

    ``top_junk`` holds the column's most frequent unparseable value.
    """
    spark = next(iter(statements.values())).sparkSession
    columns_df = create_literal_df(
        spark,
        [
            (dataset, position, column)
            for dataset, statement in statements.items()
            for position, column in enumerate(_metric_columns(statement).values())
        ],
        "dataset string, position int, column_name string",
    )
    values = union_with_label(
        {name: _unpivot_metrics(df) for name, df in statements.items()}, "dataset"
    )
    counts = (
        values.withColumn("is_number", to_number("text").isNotNull())
        .withColumn("junk", blank_to_null("IF(is_number, NULL, text)"))
        .groupBy("dataset", "position", "is_number", "junk")
        .agg(count("*").alias("n"))
    )
    # Union the column list with the counts so that empty tables still appear in the report.
    return (
        union_by_name([counts, columns_df])
        .groupBy("dataset", "position")
        .agg(
            expr("max(column_name) AS column_name"),
            expr("sum(IF(is_number, n, 0)) AS number_count"),
            expr("sum(IF(NOT is_number AND junk IS NULL, n, 0)) AS missing_count"),
            expr("sum(IF(junk IS NOT NULL, n, 0)) AS junk_count"),
            expr(
                "min_by(junk, struct(-n, junk)) FILTER (WHERE junk IS NOT NULL) AS top_junk"
            ),
        )
        .drop("position")
    )


def _metric_columns(statement: DataFrame) -> dict[int, str]:
    return {
        index: name for index, name in enumerate(statement.columns) if name not in KEYS
    }


def _unpivot_metrics(statement: DataFrame) -> DataFrame:
    """Unpivot metric columns by position, since provider headers are not safe column names."""
    positional_df = statement.toDF(
        *(f"_{index}" for index in range(len(statement.columns)))
    )
    casts_sql = ", ".join(f"string(_{index})" for index in _metric_columns(statement))
    return positional_df.selectExpr(
        f"posexplode(array({casts_sql})) AS (position, text)"
    )


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null and duplicate primary keys.

    The key is the symbol and period end, or just the symbol for tables without ``fiscal_year``.
    """

    def check_table(df: DataFrame) -> DataFrame:
        keys = {"symbol": blank_to_null("symbol")}
        if "fiscal_year" in df.columns:
            is_text = dict(df.dtypes)["fiscal_year"] != "date"
            keys["fiscal_year"] = (
                to_period_end("fiscal_year") if is_text else col("fiscal_year")
            )
        return check_primary_key(df.withColumns(keys), list(keys))

    violations = union_with_label(
        {name: check_table(df) for name, df in tables.items()}, "dataset"
    )
    return violations.select("dataset", *KEYS, "problem", "row_count")


def statement_date_mismatches(statements: RawDatasets, max_days: int = 7) -> DataFrame:
    """Find income periods whose end date differs from another statement's by up to ``max_days``.

    The merge splits such periods into separate rows. The nearest date is reported, with ties going
    to the earlier one. The window runs over a symbol's distinct dates, so partition size is bounded
    by the date range.
    """
    income_dataset, *other_datasets = HEADERS
    dates = (
        union_with_label(
            dict(zip(HEADERS, parse_statements(statements), strict=True)), "dataset"
        )
        .groupBy(*KEYS)
        .agg(
            *(
                expr(f"max(IF(dataset = '{d}', fiscal_year, NULL)) AS {d}")
                for d in HEADERS
            )
        )
    )

    def build_offset_sql(dataset: str) -> str:
        window = "IGNORE NULLS OVER (PARTITION BY symbol ORDER BY fiscal_year)"
        lag_days = f"datediff(lag({dataset}) {window}, fiscal_year)"
        lead_days = f"datediff(lead({dataset}) {window}, fiscal_year)"
        offset = f"IF({lag_days} IS NULL OR {lead_days} < -{lag_days}, {lead_days}, {lag_days})"
        return f"IF({dataset} IS NULL, {offset}, NULL) AS {dataset}"

    return (
        dates.selectExpr(*KEYS, income_dataset, *map(build_offset_sql, other_datasets))
        .where(f"{income_dataset} IS NOT NULL")
        .unpivot(list(KEYS), other_datasets, "dataset", "days_apart")
        .where(F.abs("days_apart") <= max_days)
        .selectExpr(
            *KEYS,
            "dataset",
            "date_add(fiscal_year, days_apart) AS other_date",
            "days_apart",
        )
    )


def reporting_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of missing years per company. Growth rates silently span these gaps."""
    years = filter_valid_periods(history).select("symbol", "year").distinct()
    return (
        years.selectExpr(
            "symbol", "year", f"lag(year) OVER ({SYMBOL_YEAR_WINDOW}) AS last_report"
        )
        .where("year - last_report > 1")
        .selectExpr(
            "symbol",
            "last_report + 1 AS first_missing_year",
            "year - 1 AS last_missing_year",
            "year - last_report - 1 AS missing_years",
        )
    )
