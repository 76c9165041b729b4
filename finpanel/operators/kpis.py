"""Derive the twelve ratios and three growth rates from statement measures."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from finpanel.functions.rounding import stored_kpi
from finpanel.operators.copies import COPY_COUNT_COLUMN, replicate_rows
from finpanel.operators.ordered import OrderedGroups, previous_value
from finpanel.operators.periods import PERIOD_ORDER, filter_valid_periods
from finpanel.schemas import GROWTH_RATES, RATIOS

Rounding = Callable[[str], Column]


def add_ratios(
    df: DataFrame, names: Iterable[str] = tuple(RATIOS), rounding: Rounding = stored_kpi
) -> DataFrame:
    """Add ratio KPIs in one projection. A null operand or a zero denominator yields null."""
    ratio_template = "try_divide(double({}), double({}))"
    return df.withColumns(
        {name: rounding(ratio_template.format(*RATIOS[name])) for name in names}
    )


def add_growth(
    periods: OrderedGroups,
    rounding: Rounding = stored_kpi,
    *,
    fill_forward: bool = True,
) -> DataFrame:
    """Add revenue, net income and EPS growth relative to each company's previous row.

    With ``fill_forward``, nulls are forward-filled: 100, null, 150 gives growth rates of null, 0
    and 0.5. Without it, growth is null if the current or previous value is null. Rows with a
    ``COPY_COUNT_COLUMN`` are expanded back into duplicates.
    """
    scans, rates = {}, {}
    for name, measure in GROWTH_RATES.items():
        lag_column = f"_earlier_{measure}"
        if fill_forward:
            scans[lag_column] = previous_value(measure)
            current = f"coalesce({measure}, {lag_column})"
            previous = lag_column
        else:
            scans[lag_column] = previous_value(f"struct({measure})")
            current = measure
            previous = f"{lag_column}.{measure}"
        rates[name] = rounding(f"try_divide(double({current}), double({previous})) - 1")
    df = periods.scan(**scans).rows
    if COPY_COUNT_COLUMN in df.columns:
        # For every copy after the first, the previous row is its own duplicate.
        duplicate_lags = {
            lag_column: expr(
                f"IF(_copy = 0, {lag_column}, coalesce({scan.value}, {lag_column}))"
            )
            for lag_column, scan in scans.items()
        }
        df = replicate_rows(df, "_copy").withColumns(duplicate_lags).drop("_copy")
    return df.withColumns(rates).drop(*scans)


def company_periods(history: DataFrame) -> OrderedGroups:
    """Group the stored history's dated rows by symbol, ordered by period end, then load order."""
    return OrderedGroups.of(filter_valid_periods(history), ["symbol"], PERIOD_ORDER)


def with_kpis(history: DataFrame) -> DataFrame:
    """Return the dated rows of the stored history with their ``year`` and all fifteen KPIs."""
    return add_ratios(add_growth(company_periods(history)))
