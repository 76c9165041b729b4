"""Validation report for the cleaned panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    sort_array,
    year,
)

from finpanel.functions.parsing import blank_to_null, to_period_end
from finpanel.functions.stored_types import misfits
from finpanel.operators.reshape import create_literal_df
from finpanel.schemas import KEYS, KPIS, MEASURES, to_ddl
from finpanel.session import Store, materialize_with_aggregate

NULL_RATE_THRESHOLD = 0.1

_NUMERIC_COLUMNS = (*MEASURES, "market_cap", *KPIS)

# Division by zero yields a null KPI, so the OR clauses catch ratios that would have been infinite.
_SANITY_RULES = {
    "negative_revenue": "revenue < 0",
    "negative_current_ratio": "current_ratio < 0 OR current_liabilities = 0 AND current_assets < 0",
    "extreme_net_margin": "abs(net_margin) > 5 OR revenue = 0 AND net_income != 0",
}


def dataset_summary(df: DataFrame) -> DataFrame:
    """Return one row with a dataset's row, column and company counts and the years it covers."""
    period_end = to_period_end("fiscal_year" if "fiscal_year" in df.columns else "NULL")
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count_distinct(blank_to_null("symbol")).alias("company_count"),
        sort_array(collect_set(year(period_end))).alias("years"),
    )


def panel_statistics(panel: DataFrame) -> DataFrame:
    """Compute one row of counts for ``null_profile`` and ``sanity_checks`` in a single pass."""
    return panel.selectExpr(*_build_count_exprs("true"))


def store_with_statistics(
    df: DataFrame, predicate: str, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and compute its ``panel_statistics`` in the same pass.

    The statistics only cover rows matching ``predicate``.
    """
    table, counts = materialize_with_aggregate(
        df, f"struct({', '.join(_build_count_exprs(predicate))})", store
    )
    schema = to_ddl(dict.fromkeys(counts.asDict(), "bigint"))
    return table, create_literal_df(df.sparkSession, [counts], schema)


def _build_count_exprs(predicate: str) -> list[str]:
    null_checks = {column: f"{column} IS NULL" for column in _NUMERIC_COLUMNS}
    checks = {"row_count": "true", **null_checks, **_SANITY_RULES}
    return [
        f"count_if(({check}) AND {predicate}) AS {name}"
        for name, check in checks.items()
    ]


def null_profile(
    statistics: DataFrame, threshold: float = NULL_RATE_THRESHOLD
) -> DataFrame:
    """List the numeric columns whose null rate exceeds ``threshold``, highest first."""
    return (
        statistics.unpivot(
            "row_count", list(_NUMERIC_COLUMNS), "column_name", "null_count"
        )
        .selectExpr(
            "column_name",
            "null_count",
            "try_divide(null_count, row_count) AS null_share",
        )
        .where(col("null_share") > threshold)
        .orderBy(desc("null_share"), "column_name")
    )


def sanity_checks(statistics: DataFrame) -> DataFrame:
    """Count rows with negative revenue, a negative current ratio or a net margin beyond 500%."""
    counts = statistics.unpivot([], list(_SANITY_RULES), "check_name", "offenders")
    return counts.selectExpr(
        "check_name", "offenders AS row_count", "offenders = 0 AS passed"
    )


def type_violations(panel: DataFrame) -> DataFrame:
    """Count values that do not fit the warehouse column types, per period and column."""
    violations = panel.select(*KEYS, inline(misfits()))
    return violations.groupBy(*KEYS, "column_name", "problem").agg(
        count("*").alias("row_count")
    )
