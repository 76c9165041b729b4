"""Build and standardize the four-ratio financial profile that the models share."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from finpanel.functions.rounding import clip_to_range
from finpanel.operators.kpis import add_ratios
from finpanel.operators.periods import (
    filter_valid_periods,
    get_latest_period,
    deduplicate_by_year,
)
from finpanel.schemas import RATIOS
from finpanel.session import pin

PROFILE_KPIS = ("net_margin", "roa", "fcf_margin", "debt_to_assets")

# Each KPI's mean and population standard deviation; the latter is zero for a constant KPI.
Scaling = dict[str, tuple[float, float]]

_OPERANDS = sorted({measure for kpi in PROFILE_KPIS for measure in RATIOS[kpi]})


def build_yearly_profiles(history: DataFrame) -> DataFrame:
    """Return each company's KPIs per calendar year, clipped to [-1, 1], with their measures."""
    return _add_profile_kpis(
        deduplicate_by_year(filter_valid_periods(history), _OPERANDS)
    )


def build_company_profiles(history: DataFrame) -> DataFrame:
    """Compute the clipped KPIs of each company's latest period, dropping rows with a null KPI."""
    profiles = _add_profile_kpis(
        get_latest_period(filter_valid_periods(history), _OPERANDS)
    )
    return pin(profiles.select("symbol", *PROFILE_KPIS).dropna())


def fit_scaling(profiles: DataFrame) -> Scaling:
    """Compute the mean and population standard deviation of each KPI."""
    moments = (
        f"""struct(coalesce(avg({kpi}), 0), IF(min({kpi}) < max({kpi}), stddev_pop({kpi}), 0))"""
        for kpi in PROFILE_KPIS
    )
    return dict(
        zip(
            PROFILE_KPIS, map(tuple, profiles.selectExpr(*moments).first()), strict=True
        )
    )


def standardize(profiles: DataFrame, scaling: Scaling) -> DataFrame:
    """Scale each KPI to zero mean and unit variance; a constant KPI becomes 0."""
    scaled = {
        kpi: (col(kpi) - mean) / stddev if stddev else lit(0.0)
        for kpi, (mean, stddev) in scaling.items()
    }
    return profiles.withColumns(scaled)


def _add_profile_kpis(periods: DataFrame) -> DataFrame:
    return add_ratios(periods, PROFILE_KPIS).withColumns(
        {k: clip_to_range(k) for k in PROFILE_KPIS}
    )
