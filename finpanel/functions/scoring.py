"""Compute health scores and debt-risk tiers using exact decimal arithmetic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

HIGH_RISK = "High Risk"
ELEVATED = "Elevated"
NORMAL = "Normal"


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Compute a weighted score from the ``<kpi>_bucket`` quartiles, rounded to one decimal place.

    Weights that sum to 1 give scores from 25 to 100.
    """
    weighted_sum = " + ".join(
        f"{kpi}_bucket * {weight}BD" for kpi, weight in weights.items()
    )
    return expr(f"round(25 * ({weighted_sum}), 1)")


def risk_tier(
    leverage: str,
    peer_sum: str,
    peer_count: str,
    high: float = 2,
    elevated: float = 1.25,
) -> Column:
    """Assign a risk tier by comparing leverage with multiples of the peer mean.

    Null leverage maps to ``NORMAL``. Cross-multiplying keeps the comparison exact, even when
    negative equity makes the mean negative.
    """
    scaled_leverage = f"{leverage} * {peer_count}"
    return expr(
        f"""CASE WHEN {scaled_leverage} > {high}BD * {peer_sum} THEN '{HIGH_RISK}'
                 WHEN {scaled_leverage} > {elevated}BD * {peer_sum} THEN '{ELEVATED}'
                 ELSE '{NORMAL}' END"""
    )
