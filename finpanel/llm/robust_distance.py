"""Mahalanobis distances from minimum-covariance-determinant estimates per group, in Spark SQL.

The estimate is initialized at the medians and refined by concentration steps (Rousseeuw and Van
Driessen, 1999): select the rows nearest to the current fit, then refit their mean and covariance.
Each step aggregates all rows into narrow distance bins, so no group is ever sorted or collected. A
variance floor keeps the covariance invertible when a feature is constant across most rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from finpanel.llm.distributions import chi_squared_cdf, chi_squared_quantile
from finpanel.session import (
    Store,
    pin_as_table,
    materialize_with_aggregate,
    scratch_tables,
)

_BINS_PER_LOG_UNIT = 20
_LOG_DETERMINANT_TOLERANCE = 0.02
_REWEIGHTED_COVERAGE = 0.975
_MAX_BROADCAST_FITS = 100_000


def add_robust_distance(
    df: DataFrame,
    group_by: Sequence[str],
    std_floors: Mapping[str, float],
    fit_filter: str = "true",
    support_fraction: float = 0.75,
    min_rows: int = 50,
) -> DataFrame:
    """Add each row's ``squared_distance`` from the robust fit of its group.

    ``df`` should be materialized, as every iteration reads it. ``std_floors`` maps the feature
    columns, which must be non-null, to their minimum standard deviation. Fits use the most central
    ``support_fraction`` of the rows matching ``fit_filter``. Null keys in ``group_by`` form their
    own groups. A group with fewer than ``min_rows`` matching rows falls back to the pooled fit of
    all groups. If that also has too few rows, the distance is null.
    """
    linalg = _LinearAlgebraSql(std_floors)
    group_key, pooled_key = (
        _cohort_key_sql(group_by, pooled) for pooled in (False, True)
    )
    points = df.where(fit_filter).selectExpr(
        f"explode(array({group_key}, {pooled_key})) AS cohort", *std_floors
    )
    with scratch_tables(df.sparkSession) as store:
        fits, improvement = _store_fits(
            linalg.median_fits(points).where(f"members >= {min_rows}"), store
        )
        while improvement > _LOG_DETERMINANT_TOLERANCE:
            fits, improvement = _store_fits(
                linalg.concentrate(points, fits, support_fraction), store
            )
        fits, _ = _store_fits(linalg.reweight(points, fits), pin_as_table)
    pooled_fit = fits.where("cohort.pooled").select("fit").scalar()
    with_fits = df.join(
        fits.select("cohort", "fit"), expr(f"cohort = {group_key}"), "left"
    )
    distances = linalg.measure(with_fits.withColumn("fit", coalesce("fit", pooled_fit)))
    return distances.select(*df.columns, "squared_distance")


def _cohort_key_sql(group_by: Sequence[str], pooled: bool) -> str:
    keys = ", ".join(f"IF({pooled}, NULL, {key}) AS {key}" for key in group_by)
    return f"struct({pooled} AS pooled, {keys})"


def _store_fits(fits: DataFrame, store: Store) -> tuple[DataFrame, float]:
    """Return the materialized fits, broadcast if small, and the largest log-determinant decrease."""
    fits, (count, improvement) = materialize_with_aggregate(
        fits, "struct(count(*), coalesce(max(gain), 0D))", store
    )
    return broadcast(fits) if count <= _MAX_BROADCAST_FITS else fits, improvement


class _LinearAlgebraSql:
    """Generates SQL for linear algebra over a small number of feature columns.

    A ``fit`` holds the means ``mean_i``, the Cholesky factor ``factor_i_j`` of the covariance, and
    the minimum ``log_determinant`` reached so far.
    """

    def __init__(self, std_floors: Mapping[str, float]):
        self._names = list(std_floors)
        self._floors = list(std_floors.values())
        self._indexes = range(len(std_floors))
        self._cells = [(i, j) for i in self._indexes for j in range(i + 1)]
        self._moments = {
            "members": "1D",
            **{f"sum_{i}": name for i, name in enumerate(self._names)},
            **{
                f"sum_{i}_{j}": f"{self._names[i]} * {self._names[j]}"
                for i, j in self._cells
            },
        }

    def median_fits(self, points: DataFrame) -> DataFrame:
        """Initialize each cohort's fit from histogram medians and the standard deviation floors."""
        rounded = ", ".join(f"rint({name} * 100) / 100" for name in self._names)
        upper_half_bins = (
            points.selectExpr(
                "cohort", f"posexplode(array({rounded})) AS (axis, value)"
            )
            .groupBy("cohort", "axis", "value")
            .count()
            .selectExpr(
                "*",
                "sum(count) OVER (PARTITION BY cohort, axis ORDER BY value) AS reached",
                "sum(count) OVER (PARTITION BY cohort, axis) AS members",
            )
            .where("2 * reached >= members")
        )
        fields = [
            *(f"min(IF(axis = {i}, value, NULL)) AS mean_{i}" for i in self._indexes),
            *(
                f"{self._floors[i] * (i == j)}D AS factor_{i}_{j}"
                for i, j in self._cells
            ),
            "double('inf') AS log_determinant",
        ]
        fit = expr(f"struct({', '.join(fields)}) AS fit")
        fits = upper_half_bins.groupBy("cohort", "members").agg(fit)
        return fits.withColumn("gain", col("fit.log_determinant"))

    def measure(self, with_fits: DataFrame) -> DataFrame:
        """Add the ``squared_distance`` of each row from its ``fit``, by forward substitution."""
        whitened = []
        for i, name in enumerate(self._names):
            cross_terms = "".join(
                f" - fit.factor_{i}_{j} * white_{j}" for j in range(i)
            )
            whitened.append(
                f"({name} - fit.mean_{i}{cross_terms}) / fit.factor_{i}_{i} AS white_{i}"
            )
        squared_norm = " + ".join(f"white_{i} * white_{i}" for i in self._indexes)
        return with_fits.selectExpr(
            "*", *whitened, f"{squared_norm} AS squared_distance"
        )

    def concentrate(
        self, points: DataFrame, fits: DataFrame, support_fraction: float
    ) -> DataFrame:
        """Refit on each cohort's nearest rows. The boundary distance bin gets a fractional weight."""
        distance_bin = expr(
            f"floor(log1p(squared_distance) * {_BINS_PER_LOG_UNIT}) AS shell"
        )
        bin_moments = self._sum(self.measure(points.join(fits, "cohort")), distance_bin)
        support_size = f"{support_fraction}D * sum(members) OVER (PARTITION BY cohort)"
        preceding_count = (
            "sum(members) OVER (PARTITION BY cohort ORDER BY shell) - members"
        )
        weight = expr(
            f"least(1D, greatest(0D, ({support_size} - ({preceding_count})) / members))"
        )
        sums = (expr(f"sum(weight * {name}) AS {name}") for name in self._moments)
        support_moments = (
            bin_moments.withColumn("weight", weight)
            .groupBy("cohort", "before")
            .agg(*sums)
        )
        return self._fit(support_moments, support_fraction)

    def reweight(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Refit on all rows that are inliers under the concentrated fit."""
        threshold = chi_squared_quantile(_REWEIGHTED_COVERAGE, len(self._names))
        inliers = self.measure(points.join(fits, "cohort")).where(
            f"squared_distance <= {threshold}D"
        )
        return self._fit(self._sum(inliers), _REWEIGHTED_COVERAGE)

    def _sum(self, distances: DataFrame, *keys) -> DataFrame:
        sums = (expr(f"sum({term}) AS {name}") for name, term in self._moments.items())
        return distances.groupBy(
            "cohort", expr("fit.log_determinant AS before"), *keys
        ).agg(*sums)

    def _fit(self, moments: DataFrame, coverage: float) -> DataFrame:
        """Compute fits from moment sums, correcting for truncation of normal data to ``coverage``."""
        n_features = len(self._names)
        consistency_factor = coverage / chi_squared_cdf(
            chi_squared_quantile(coverage, n_features), n_features + 2
        )
        fields = {f"mean_{i}": f"sum_{i} / members" for i in self._indexes}
        for i, j in self._cells:
            cross_terms = "".join(
                f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
            )
            residual = f"{consistency_factor}D * (sum_{i}_{j} / members - mean_{i} * mean_{j}){cross_terms}"
            diagonal = f"sqrt({residual} + {self._floors[i] ** 2}D)"
            fields[f"factor_{i}_{j}"] = (
                diagonal if i == j else f"({residual}) / factor_{j}_{j}"
            )
        fields["reached"] = " + ".join(f"2 * ln(factor_{i}_{i})" for i in self._indexes)
        factorized = moments.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in fields.items())
        )
        fit = f"struct({', '.join(fields)}, least(before, reached) AS log_determinant) AS fit"
        return factorized.selectExpr("cohort", fit, "before - reached AS gain")
