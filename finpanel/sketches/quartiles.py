"""KPI quartiles and health scores from quantile sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct

from finpanel.functions.scoring import weighted_score
from finpanel.operators.joins import lookup_join
from finpanel.operators.kpis import with_kpis
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEALTH_WEIGHTS, KPIS
from finpanel.session import pin

RANK_ERROR = 0.001

_BUCKET_NAMES = {
    "net_margin": "q_margin",
    "current_ratio": "q_liquidity",
    "revenue_growth": "q_growth",
    "roe": "q_roe",
    "fcf_margin": "q_fcf",
}


def approx_kpi_quartiles(
    history: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate the yearly quartiles of all KPIs.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    summary_cols = (
        struct(
            count(kpi).alias("value_count"),
            expr(_approx_quartiles_sql(kpi, rank_error)).alias("cut"),
        ).alias(kpi)
        for kpi in KPIS
    )
    return (
        with_kpis(history)
        .groupBy("year")
        .agg(*summary_cols)
        .unpivot("year", list(KPIS), "kpi", "summary")
        .select("year", "kpi", "summary.*")
        .where("value_count > 0")
        .selectExpr(
            "year",
            "kpi",
            "value_count",
            "cut[0] AS p25",
            "cut[1] AS median",
            "cut[2] AS p75",
        )
    )


def approx_health_score(
    warehouse: Warehouse,
    weights: Mapping[str, float] = HEALTH_WEIGHTS,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute health scores for the latest records using approximate quartiles.

    One pass estimates the quartiles and a second assigns the buckets. Ties share a bucket, and
    null KPIs are treated as positive infinity.
    """
    id_cols = ["id", "symbol", "year"]
    kpi_exprs = (
        f"coalesce(double({kpi}), double('inf')) AS {kpi}" for kpi in _BUCKET_NAMES
    )
    latest_df = pin(warehouse.latest.selectExpr(*id_cols, *kpi_exprs))
    quartiles_df = latest_df.selectExpr(
        *(f"{_approx_quartiles_sql(k, rank_error)} AS {k}_cuts" for k in _BUCKET_NAMES)
    )
    bucket_cols = {
        f"{kpi}_bucket": expr(f"1 + size(filter({kpi}_cuts, cut -> cut < {kpi}))")
        for kpi in _BUCKET_NAMES
    }
    return (
        lookup_join(latest_df, quartiles_df, [])
        .withColumns(bucket_cols)
        .select(
            *id_cols,
            *(col(f"{kpi}_bucket").alias(name) for kpi, name in _BUCKET_NAMES.items()),
            weighted_score(weights).cast("double").alias("health_score"),
        )
    )


def _approx_quartiles_sql(column: str, rank_error: float) -> str:
    return f"percentile_approx(double({column}), array(0.25, 0.5, 0.75), {round(1 / rank_error)})"
