"""Normal and chi-squared distribution helpers. Chi-squared uses the Wilson-Hilferty transform."""

import math
from statistics import NormalDist


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the approximate chi-squared quantile (inverse CDF) for ``dof`` degrees of freedom."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Return the approximate chi-squared CDF at ``value`` for ``dof`` degrees of freedom."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


def normal_tail_sql(z: str) -> str:
    """Return SQL for the standard normal upper-tail probability at ``z``.

    Uses the Börjesson and Sundberg (1979) approximation, which is within 0.3% for all ``z``.
    """
    tail_probability = (
        f"exp(-pow({z}, 2) / 2) / sqrt(2 * pi())"
        f" / (0.661D * abs({z}) + 0.339D * sqrt(pow({z}, 2) + 5.51D))"
    )
    return f"abs(int({z} < 0) - {tail_probability})"


def chi_squared_z_sql(value: str, dof: str) -> str:
    """Return SQL that converts a chi-squared ``value`` to the equivalent z-score."""
    variance = f"(2D / (9 * ({dof})))"
    return f"(cbrt(({value}) / ({dof})) - 1 + {variance}) / sqrt({variance})"
