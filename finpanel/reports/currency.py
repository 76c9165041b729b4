"""Convert revenue to USD so it can be aggregated across reporting currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    try_divide,
    unix_date,
    when,
)

from finpanel.functions.rounding import widen_to_decimal_sql
from finpanel.operators.joins import lookup_join
from finpanel.operators.periods import filter_valid_periods
from finpanel.operators.reshape import last_row_per_key, union_by_name
from finpanel.session import pin

_DAYS_BEFORE_PERIOD_END = 364


def converted_revenue(
    history: DataFrame, companies: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Sum revenue in USD per year and sector, converting each period at its mean exchange rate.

    Revenue is summed exactly per currency and period end before conversion. Revenue without
    a rate is excluded from the total and counted in ``unconverted_count``.
    """
    totals = pin(
        lookup_join(
            filter_valid_periods(history),
            companies.select("symbol", "sector", "currency"),
            ["symbol"],
        )
        .groupBy("year", "sector", "currency", "fiscal_year")
        .agg(
            expr(f"sum({widen_to_decimal_sql('revenue')}) AS revenue"),
            expr("count(revenue) AS reported"),
        )
    )
    return (
        lookup_join(
            totals, compute_mean_fx_rates(totals, quotes), ["currency", "fiscal_year"]
        )
        .groupBy("year", "sector")
        .agg(
            expr("sum(double(revenue) * rate) AS revenue_usd"),
            expr("sum(IF(rate IS NULL, 0, reported)) AS converted_count"),
            expr("sum(IF(rate IS NULL, reported, 0)) AS unconverted_count"),
        )
        .orderBy("year", asc_nulls_last("sector"))
    )


def compute_mean_fx_rates(periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the trailing-year mean daily ``rate`` for each ``currency`` and ``fiscal_year``.

    Each day uses its last loaded valid quote. Days without one are skipped, and USD is always 1.
    Period ends are unioned with the daily rates, so a single window is enough and its partition
    size is bounded by the date range.
    """
    valid_quotes = (
        quotes.dropna().where("usd_per_unit > 0").withColumnRenamed("rate_date", "day")
    )
    daily_rates = last_row_per_key(
        valid_quotes, ["currency", "day"], ["rate_id"], ["usd_per_unit"]
    )
    period_ends = periods.selectExpr(
        "currency", "fiscal_year", "fiscal_year AS day"
    ).distinct()
    currency_window = Window.partitionBy("currency").orderBy(unix_date("day"))
    window = currency_window.rangeBetween(-_DAYS_BEFORE_PERIOD_END, 0)
    rate_sum = F.sum("usd_per_unit").over(window)
    day_count = count("usd_per_unit").over(window)
    mean_rate = try_divide(rate_sum.cast("double"), day_count)
    rate = when(col("currency") == "USD", 1.0).otherwise(mean_rate)
    rates = union_by_name([daily_rates, period_ends]).select(
        "currency", "fiscal_year", rate.alias("rate")
    )
    return rates.where("fiscal_year IS NOT NULL")
