"""Compute means with iterative outlier removal (sigma clipping), in exact integer arithmetic.

Rows are aggregated once into a count per distinct value, and all iterations use those counts.
"""

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf, struct

from finpanel.operators.joins import lookup_join
from finpanel.session import pin

# Pickle the helpers by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIXED_POINT_SCALE = 10_000


def compute_sigma_clipped_means(
    df: DataFrame, group_keys: Sequence[str], kpi: str, sigmas: int = 3
) -> DataFrame:
    """Drop each group's values beyond ``sigmas`` sample standard deviations until convergence.

    Returns ``value_count``, ``kept_count``, ``rounds`` (iterations that dropped values) and
    ``clipped_mean`` for a KPI with four decimal places. Every iteration is an aggregation, so
    groups can be any size.
    """
    value_counts = pin(
        df.where(f"{kpi} IS NOT NULL")
        .groupBy(*group_keys, expr(f"bigint({kpi} * {_FIXED_POINT_SCALE}) AS units"))
        .agg(F.count("*").alias("ties"))
    )
    return _sigma_clip(value_counts, list(group_keys), sigmas)


def _clipping_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the min and max integers within ``sigmas`` standard deviations of the mean."""
    scaled_variance = sigmas**2 * count * (count * sum_squares - total**2)
    scaled_radius = math.isqrt(scaled_variance // max(count - 1, 1))
    return -((scaled_radius - total) // count), (total + scaled_radius) // count


def _sigma_clip(
    value_counts: DataFrame, group_keys: list[str], sigmas: int
) -> DataFrame:
    @pandas_udf("low long, high long")
    def compute_bounds(stats: pd.DataFrame) -> pd.DataFrame:
        bounds = [
            _clipping_bounds(*map(int, group), sigmas)
            for group in stats.itertuples(index=False)
        ]
        return pd.DataFrame(bounds, columns=["low", "high"])

    def compute_group_stats(
        remaining: DataFrame, value_count_sql: str, rounds_sql: str
    ) -> DataFrame:
        stats = remaining.groupBy(*group_keys).agg(
            expr(f"{value_count_sql} AS value_count"),
            expr("sum(ties) AS kept_count"),
            expr(f"{rounds_sql} AS rounds"),
            expr("sum(CAST(ties AS DECIMAL(18, 0)) * units) AS total"),
            expr("sum(CAST(ties AS DECIMAL(18, 0)) * (units * units)) AS squares"),
            expr("min(units) AS least"),
            expr("max(units) AS greatest"),
        )
        with_bounds = stats.withColumn(
            "kept", compute_bounds(struct("kept_count", "total", "squares"))
        )
        return pin(
            with_bounds.withColumn(
                "drops", expr("least < kept.low OR greatest > kept.high")
            )
        )

    state = compute_group_stats(value_counts, "sum(ties)", "0")
    while not state.where("drops").isEmpty():
        remaining = lookup_join(value_counts, state, group_keys).where(
            "units BETWEEN least AND greatest AND units BETWEEN kept.low AND kept.high"
        )
        state = compute_group_stats(
            remaining, "max(value_count)", "max(rounds + int(drops))"
        )
    mean = f"double(total) / kept_count / {_FIXED_POINT_SCALE} AS clipped_mean"
    return state.selectExpr(*group_keys, "value_count", "kept_count", "rounds", mean)
