"""Revenue and margin trends over one row per company and calendar year.

The history is deduplicated by aggregation first, so the windows here contain at most one row per
year regardless of how many duplicates a period has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by

from finpanel.functions.rounding import safe_ratio, widen_to_decimal_sql
from finpanel.operators.periods import (
    SYMBOL_YEAR_WINDOW,
    filter_valid_periods,
    deduplicate_by_year,
    previous_year_sql,
)
from finpanel.schemas import GROWTH_RATES


def year_over_year_growth(history: DataFrame) -> DataFrame:
    """Compute growth over the previous calendar year; gaps and missing values yield null."""
    growth_columns = (
        (safe_ratio(measure, previous_year_sql(measure)) - 1).alias(name)
        for name, measure in GROWTH_RATES.items()
    )
    return deduplicate_by_year(
        filter_valid_periods(history), [*GROWTH_RATES.values()]
    ).select("symbol", "year", *growth_columns)


def revenue_cagr(history: DataFrame, years: int = 4) -> DataFrame:
    """Compute CAGR between the first and last positive revenue in each company's last ``years``."""
    growth_factor_sql = "power(double(last_revenue) / double(first_revenue), 1 / (last_year - first_year))"
    return (
        deduplicate_by_year(filter_valid_periods(history), ["revenue"])
        .withColumn("age", expr("max(year) OVER (PARTITION BY symbol) - year"))
        .where(f"age < {years} AND revenue > 0")
        .groupBy("symbol")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("revenue", "year").alias("first_revenue"),
            max_by("revenue", "year").alias("last_revenue"),
        )
        .where("first_year < last_year")
        .withColumn("cagr", expr(f"{growth_factor_sql} - 1"))
    )


def growth_streaks(history: DataFrame) -> DataFrame:
    """Return each company's longest and current streak of consecutive yearly revenue increases."""
    last_reset_year_sql = f"max(IF(rise, NULL, year)) OVER ({SYMBOL_YEAR_WINDOW})"
    longest_streak_end_sql = (
        "max_by(year, struct(streak, year)) FILTER (WHERE streak > 0)"
    )
    return (
        deduplicate_by_year(filter_valid_periods(history), ["revenue"])
        .withColumn("rise", expr(f"revenue > {previous_year_sql('revenue')}"))
        .withColumn("streak", expr(f"year - {last_reset_year_sql}"))
        .groupBy("symbol")
        .agg(
            F.max("streak").alias("longest_streak"),
            expr(longest_streak_end_sql).alias("streak_end_year"),
            max_by("streak", "year").alias("current_streak"),
        )
    )


def rolling_margins(history: DataFrame, years: int = 3) -> DataFrame:
    """Divide total net income by total revenue over the trailing calendar ``years``.

    Years missing either value are excluded from both totals.
    """
    is_complete_sql = "revenue IS NOT NULL AND net_income IS NOT NULL"
    window_sql = f"OVER ({SYMBOL_YEAR_WINDOW} RANGE BETWEEN {years - 1} PRECEDING AND CURRENT ROW)"

    def rolling_sum_sql(measure: str) -> str:
        return f"sum(IF({is_complete_sql}, {widen_to_decimal_sql(measure)}, NULL)) {window_sql}"

    return deduplicate_by_year(
        filter_valid_periods(history), ["revenue", "net_income"]
    ).select(
        "symbol",
        "year",
        expr(f"int(count_if({is_complete_sql}) {window_sql})").alias("year_count"),
        safe_ratio(rolling_sum_sql("net_income"), rolling_sum_sql("revenue")).alias(
            "rolling_net_margin"
        ),
    )


def revenue_forecast(history: DataFrame, min_years: int = 3) -> DataFrame:
    """Forecast each company's revenue one year ahead using log-linear regression."""
    regression_df = (
        deduplicate_by_year(filter_valid_periods(history), ["revenue"])
        .where("revenue > 0")
        .groupBy("symbol")
        .agg(
            expr("int(count(*)) AS year_count"),
            expr("max(year) + 1 AS forecast_year"),
            expr("regr_slope(ln(revenue), year) AS slope"),
            expr("avg(year) AS mean_year"),
            expr("avg(ln(revenue)) AS mean_log"),
        )
    )
    return regression_df.where(col("year_count") >= min_years).selectExpr(
        "symbol",
        "year_count",
        "exp(slope) AS growth_factor",
        "forecast_year",
        "exp(mean_log + slope * (forecast_year - mean_year)) AS forecast_revenue",
    )
