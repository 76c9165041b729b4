"""Decompose KPIs. Spark aggregates the periods into a small matrix that is solved on the driver."""

from itertools import product

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from finpanel.functions.rounding import clip_to_range
from finpanel.operators.kpis import add_ratios, with_kpis
from finpanel.operators.periods import filter_valid_periods
from finpanel.operators.reshape import create_literal_df
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.session import pin

_EFFECTS_SCHEMA = "factor string, member string, row_count bigint, effect double"
_LOADINGS_SCHEMA = "component int, kpi string, loading double, variance_share double"


def health_factors(history: DataFrame) -> DataFrame:
    """Run PCA on the five health-score KPIs, as a check on their manually chosen weights.

    KPIs are clipped first, the current ratio to [0, 5] and the others to [-1, 1]. Each component is
    signed so that its largest loading is positive. The result is empty if any KPI is constant.
    """
    kpis = list(HEALTH_WEIGHTS)
    clipped = {
        kpi: clip_to_range(kpi, 0, 5) if kpi == "current_ratio" else clip_to_range(kpi)
        for kpi in kpis
    }
    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a, b in product(kpis, kpis)
    )
    all_vary = " AND ".join(f"min({kpi}) < max({kpi})" for kpi in kpis)
    periods = with_kpis(history).select(kpis).dropna().withColumns(clipped)
    entries, is_solvable = periods.selectExpr(f"array({covariances})", all_vary).first()
    loadings = []
    if is_solvable:
        covariance = np.reshape(entries, (len(kpis), len(kpis)))
        stddevs = np.sqrt(covariance.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        for component, index in enumerate(np.argsort(-eigenvalues), 1):
            vector = eigenvectors[:, index]
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            variance_share = eigenvalues[index] / len(kpis)
            loadings += [
                (component, *pair, variance_share)
                for pair in zip(kpis, vector, strict=True)
            ]
    return create_literal_df(history.sparkSession, loadings, _LOADINGS_SCHEMA)


def company_year_effects(history: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Decompose net margins (clipped to [-1, 1]) into company and year fixed effects.

    This is ridge regression on both sets of indicators, solved exactly. Given the year effects,
    each company effect has a closed form. Substituting it leaves one equation per calendar year.
    """
    spark = history.sparkSession
    margins = add_ratios(filter_valid_periods(history), ["net_margin"]).where(
        "net_margin IS NOT NULL"
    )
    company_stats = pin(
        margins.groupBy("symbol", "year")
        .agg(count("*").alias("n"), F.sum(clip_to_range("net_margin")).alias("total"))
        .groupBy("symbol")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(total) AS margin_sum"),
            expr(
                "map_from_entries(collect_list(struct(year, struct(n, total)))) AS by_year"
            ),
        )
    )
    year_stats = sorted(
        company_stats.selectExpr("explode(by_year) AS (year, cell)")
        .groupBy("year")
        .agg(F.sum("cell.n"), F.sum("cell.total"))
        .collect()
    )
    if not year_stats:
        return create_literal_df(spark, [], _EFFECTS_SCHEMA)
    years, counts, totals = map(np.array, zip(*year_stats, strict=True))
    mean = float(totals.sum() / counts.sum())

    year_counts_sql = f"transform({_array_literal_sql(years)}, year -> double(coalesce(by_year[year].n, 0)))"
    company_stats = company_stats.selectExpr(
        "*",
        f"margin_sum - row_count * {mean!r}D AS excess",
        f"1 / (row_count + {penalty!r}D) AS shrinkage",
        f"{year_counts_sql} AS presence",
    )
    absorbed = _company_fixed_effect_terms(company_stats)
    year_effects = np.linalg.solve(
        np.diag(counts + penalty) - absorbed[:, :-1],
        totals - counts * mean - absorbed[:, -1],
    )

    year_terms_sql = f"zip_with(presence, {_array_literal_sql(year_effects, 'D')}, (n, effect) -> n * effect)"
    company_rows = company_stats.selectExpr(
        "'company' AS factor",
        "symbol AS member",
        "row_count",
        f"(excess - aggregate({year_terms_sql}, 0D, (a, b) -> a + b)) * shrinkage AS effect",
    )
    year_rows = [
        ("year", str(y), n, e)
        for y, n, e in zip(years, counts, year_effects, strict=True)
    ]
    return company_rows.union(create_literal_df(spark, year_rows, _EFFECTS_SCHEMA))


def _company_fixed_effect_terms(company_stats: DataFrame) -> np.ndarray:
    """Return each year's equation terms (coefficients, constant) absorbed by company effects."""
    sums = (
        company_stats.selectExpr("*", "explode(by_year) AS (year, cell)")
        .groupBy("year")
        .agg(
            Summarizer.sum(
                array_to_vector(expr("array_append(presence, excess)")),
                expr("cell.n * shrinkage"),
            )
        )
        .collect()
    )
    return np.array(
        [vector.toArray() for _, vector in sorted(sums, key=lambda row: row.year)]
    )


def _array_literal_sql(values: np.ndarray, suffix: str = "") -> str:
    return f"array({', '.join(f'{value!r}{suffix}' for value in values.tolist())})"
