"""SetSketch, from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element generates exponentially spaced points, each assigned to one register. A register stores
the truncated negative logarithm of its minimum point. Sketches merge by element-wise maximum, and
the probability that two sets have an equal register is at least their Jaccard similarity.
"""

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20.0
_SEARCH_STEPS = 30
_REGISTER_BITS = 24

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def sketch(
    elements: np.ndarray, row_ids: np.ndarray, n_sets: int, n_registers: int
) -> np.ndarray:
    """Build ``n_sets`` sketches at once from 64-bit ``elements`` and their row indices.

    An element is dropped once its points are too large to lower any register minimum of its set.
    """
    min_points = np.full((n_sets, n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        counters = np.arange(
            n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64
        ) + np.uint64(1)
        bits = _splitmix64(elements + (counters * _GAMMA)[:, None])
        uniform = ((bits >> _REGISTER_BITS) + 0.5) / 2.0 ** (64 - _REGISTER_BITS)
        spacings = -np.log(uniform) / (_RATE * n_registers)
        spacings[0] += last_points
        points = np.cumsum(spacings, axis=0)
        register_ids = (bits & (2**_REGISTER_BITS - 1)).astype(
            np.int64
        ) * n_registers >> _REGISTER_BITS
        np.minimum.at(
            min_points.reshape(-1),
            (row_ids * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = points[-1] < min_points.max(axis=1)[row_ids]
        elements = elements[active]
        row_ids = row_ids[active]
        last_points = points[-1, active]
        n_drawn += len(counters)
    values = np.floor(1 - np.log(min_points) / np.log(_BASE))
    return values.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketches of the unions."""
    return np.maximum(left, right)


class JointLikelihood:
    """The likelihood of pairs of sketches as a function of their sets' Jaccard similarity."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._greatest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed counts of greater, smaller and equal registers."""
        left_fraction = self._left_share
        right_fraction = 1 - self._left_share
        p_above = _greater_register_probability(
            left_fraction - right_fraction * similarity
        )
        p_below = _greater_register_probability(
            right_fraction - left_fraction * similarity
        )
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(probability.clip(1e-300)) for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, by ternary search of the concave log-likelihood."""
        low = np.zeros(len(self._greatest))
        high = self._greatest
        for _ in range(_SEARCH_STEPS):
            mid_low = low + (high - low) / 3
            mid_high = high - (high - low) / 3
            increasing = self.log_at(mid_low) < self.log_at(mid_high)
            low = np.where(increasing, mid_low, low)
            high = np.where(increasing, high, mid_high)
        return (low + high) / 2

    def may_reach(self, threshold: float, alpha: float) -> np.ndarray:
        """Flag the pairs that may reach ``threshold``, with a false-negative rate below ``alpha``."""
        mle = self.estimate()
        plausible = self.log_at(threshold) - self.log_at(mle) >= np.log(alpha)
        return (mle >= threshold) | plausible


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater than the other set's.

    ``exclusive_fraction`` is the fraction of the union that belongs only to this set.
    """
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)


def _splitmix64(states: np.ndarray) -> np.ndarray:
    states = (states ^ states >> 30) * _MIX_1
    states = (states ^ states >> 27) * _MIX_2
    return states ^ states >> 31
