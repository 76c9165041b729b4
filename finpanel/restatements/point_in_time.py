"""Point-in-time financials for backtesting without look-ahead bias."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, to_date

from finpanel.functions.rounding import safe_ratio
from finpanel.operators.reshape import last_row_per_key
from finpanel.sources.cells import filter_numeric_cells

_METRICS = {"revenue": "Total Revenue", "net_income": "Net Income"}


def quarter_ends(start_date: date, end_date: date) -> list[date]:
    """List the calendar quarter ends from ``start_date`` to ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 2)
    ends = (
        date(year, month, 1) - timedelta(days=1)
        for year in years
        for month in (1, 4, 7, 10)
    )
    return [day for day in ends if start_date <= day <= end_date]


def point_in_time_margins(cells: DataFrame, as_of_dates: Iterable[date]) -> DataFrame:
    """Return each company's latest period with known revenue and net income as of each date.

    Before the explode, cells are deduplicated to the latest per period and earliest applicable
    as-of date. This bounds the remaining work per company regardless of polling frequency.
    """
    dates = lit(sorted(set(as_of_dates))).cast("array<date>")
    income_df = cells.where(
        (col("kind") == "income") & col("metric").isin(*_METRICS.values())
    )
    cell_struct = "struct(fetched_at, cell_id, amount)"
    updates = (
        filter_numeric_cells(income_df)
        .withColumn(
            "known_at", get(F.filter(dates, lambda d: d >= to_date("fetched_at")), 0)
        )
        .groupBy("symbol", "fiscal_year", "known_at")
        .agg(
            *(
                expr(
                    f"max({cell_struct}) FILTER (WHERE metric = '{metric}') AS {measure}"
                )
                for measure, metric in _METRICS.items()
            )
        )
    )
    snapshots = (
        updates.repartition("symbol")
        .withColumn("as_of", explode(F.filter(dates, lambda d: d >= col("known_at"))))
        .groupBy("symbol", "as_of", "fiscal_year")
        .agg(*(expr(f"max({measure}).amount AS {measure}") for measure in _METRICS))
        .dropna(subset=list(_METRICS))
    )
    latest = last_row_per_key(
        snapshots, ["symbol", "as_of"], ["fiscal_year"], ["fiscal_year", *_METRICS]
    )
    return latest.withColumn("net_margin", safe_ratio("net_income", "revenue"))
