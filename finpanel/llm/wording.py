"""Find approximate matches of a word sequence by edit distance, and list the differences."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Alignment(NamedTuple):
    """A matched word span ``[start, end)`` and the (expected, actual) pairs that differ in it.

    For a deletion the actual word is ``None``; for an insertion the expected word is ``None``.
    """

    start: int
    end: int
    differences: list[tuple[str | None, str | None]]


def find_alignments(
    pattern: Sequence[str], words: Sequence[str], max_edits: int
) -> list[Alignment]:
    """Return the non-overlapping spans of ``words`` within ``max_edits`` of ``pattern``."""
    costs = _edit_distance_matrix(pattern, np.array(words, object))
    alignments = []
    is_matched = np.zeros(len(words) + 1, bool)
    ends = np.flatnonzero(costs[-1] <= max_edits)[::-1]
    for end in ends[np.argsort(costs[-1, ends], kind="stable")].tolist():
        if not is_matched[end - 1]:
            alignment = _trace_back(costs, pattern, words, end)
            if not is_matched[alignment.start : end].any():
                is_matched[alignment.start : end] = True
                alignments.append(alignment)
    return alignments


def _edit_distance_matrix(pattern: Sequence[str], words: np.ndarray) -> np.ndarray:
    """Return, at (i, j), the minimum edit distance from ``pattern[:i]`` to a span ending at j."""
    positions = np.arange(len(words) + 1)
    costs = np.zeros((len(pattern) + 1, len(positions)), np.int32)
    for i, expected in enumerate(pattern, 1):
        prev_row = costs[i - 1]
        row = np.append(
            i, np.minimum(prev_row[:-1] + (words != expected), prev_row[1:] + 1)
        )
        costs[i] = np.minimum.accumulate(row - positions) + positions
    return costs


def _trace_back(
    costs: np.ndarray, pattern: Sequence[str], words: Sequence[str], end: int
) -> Alignment:
    i, j, differences = len(pattern), end, []
    while i:
        if j and costs[i, j] == costs[i - 1, j - 1] + (pattern[i - 1] != words[j - 1]):
            i, j, pair = i - 1, j - 1, (pattern[i - 1], words[j - 1])
        elif costs[i, j] == costs[i - 1, j] + 1:
            i, pair = i - 1, (pattern[i - 1], None)
        else:
            j, pair = j - 1, (None, words[j - 1])
        if pair[0] != pair[1]:
            differences.append(pair)
    return Alignment(j, end, differences[::-1])
