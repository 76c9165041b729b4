"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's ``strength`` is a weighted sum of its text features. The probability that one document
is preferred to another is the sigmoid of their difference in strength, so the weights are fitted by
logistic loss on the feature differences of preference pairs::

    features = extract_features(docs)
    ranker = fit_ranker(features, pairs)
    scored = score_quality(features, ranker, reject_share=0.2)
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, exp, expr, xxhash64

from finpanel.llm.logistic import fit_log_odds, fit_logistic, sigmoid
from finpanel.llm.text_features import FEATURE_COUNT, extract_text_features
from finpanel.llm.texts import map_texts
from finpanel.operators.reshape import create_literal_df
from finpanel.session import pin_as_table

_FEATURE_COLUMNS = [f"feature_{index}" for index in range(FEATURE_COUNT)]
_PENALTY_PER_PAIR = 1e-5
_STRENGTH_DIGITS = 3
_MAX_STRENGTH = 100.0


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per text feature."""

    weights: Sequence[float]

    def strength(self) -> Column:
        """Return the strength, clipped and rounded so that its histogram is small and exact."""
        terms = zip(_FEATURE_COLUMNS, self.weights, strict=True)
        weighted_sum = " + ".join(
            f"{name} * {float(weight)!r}D" for name, weight in terms
        )
        clipped = (
            f"least(greatest({weighted_sum}, -{_MAX_STRENGTH}D), {_MAX_STRENGTH}D)"
        )
        return expr(f"round({clipped}, {_STRENGTH_DIGITS}) AS strength")


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and the features of each full text. Null text is treated as empty."""
    schema = ", ".join(f"{name} float" for name in _FEATURE_COLUMNS)
    features = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: extract_text_features(texts).T.astype("f4"),
        schema,
    )
    return pin_as_table(features)


def build_preference_pairs(
    labels: DataFrame, max_rows: int = 20_000, rivals: int = 3
) -> DataFrame:
    """Pair documents with ``label`` 1 (``better_id``) against those with 0 (``worse_id``).

    At most ``max_rows`` per class are sampled by id hash. Each document in the larger class is
    paired with ``rivals`` documents from the other. Null ids and other labels are ignored.
    """
    positives, negatives = (
        _sample_by_hash(labels.where(f"label = {label}").select("doc_id"), max_rows)[
            :, 0
        ]
        for label in (1, 0)
    )
    indices = range(
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    pairs = (
        (positives[i % len(positives)], negatives[(i + offset) % len(negatives)])
        for offset in range(rivals)
        for i in indices
    )
    return create_literal_df(
        labels.sparkSession, pairs, "better_id long, worse_id long"
    )


def fit_ranker(
    features: DataFrame, pairs: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit on at most ``max_pairs`` pairs of ``better_id`` and ``worse_id``, sampled by hash.

    Features are averaged over rows with the same id. Pairs with an unknown id are ignored. If no
    pairs remain, all documents get the same strength.
    """
    sampled_pairs = _sample_by_hash(pairs.select("better_id", "worse_id"), max_pairs)
    sampled_ids = create_literal_df(
        features.sparkSession, np.unique(sampled_pairs)[:, None], "doc_id long"
    )
    means = (avg(name).alias(name) for name in _FEATURE_COLUMNS)
    features_by_id = (
        features.join(broadcast(sampled_ids), "doc_id").groupBy("doc_id").agg(*means)
    )
    features_by_id = features_by_id.toArrow().to_pandas().set_index("doc_id")
    better, worse = (
        features_by_id.reindex(ids).to_numpy(float) for ids in sampled_pairs.T
    )
    differences = (better - worse)[~np.isnan(better - worse).any(axis=1)]
    wins = np.ones(len(differences))
    penalty = _PENALTY_PER_PAIR * max(len(differences), 1)
    return Ranker(fit_logistic(differences, wins, 0 * wins, penalty).tolist())


def estimate_reject_rate(
    features: DataFrame, ranker: Ranker, labels: DataFrame
) -> float:
    """Estimate the fraction of documents that would get ``label`` 0, or 0 if no label is 0.

    Strength is calibrated to a probability using all labels, and the result is the fraction of
    the corpus below 0.5. It reflects the corpus even if the labelled sample is unrepresentative.
    """
    labelled = features.select("doc_id", ranker.strength()).join(
        labels.select("doc_id", "label"), "doc_id"
    )
    strengths, positives, negatives = _histogram(
        labelled, "count_if(label = 1)", "count_if(label = 0)"
    )
    slope, intercept = fit_log_odds(strengths, positives, negatives)
    strengths, counts = _histogram(features.select(ranker.strength()), "count(*)")
    return float(
        counts[sigmoid(slope * strengths + intercept) < 0.5].sum()
        / max(counts.sum(), 1)
    )


def score_quality(
    features: DataFrame, ranker: Ranker, reject_share: float, pass_mark: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1 and ``kept`` for every row.

    The bottom ``reject_share`` of rows by strength is rejected, except that ties spanning the
    cutoff are all kept. The score is the probability of being preferred to a baseline, chosen so
    that a document at the cutoff scores ``pass_mark``. Rows scoring at least that are kept.
    """
    ranked = features.select("doc_id", ranker.strength())
    baseline = _quantile_threshold(
        *_histogram(ranked, "count(*)"), reject_share
    ) - _logit(pass_mark)
    scored = ranked.withColumn("score", 1 / (1 + exp(baseline - col("strength"))))
    return scored.withColumn("kept", col("score") >= pass_mark)


def _sample_by_hash(ids: DataFrame, sample_size: int) -> np.ndarray:
    """Collect the ``sample_size`` rows with the smallest hashes, ignoring rows with nulls."""
    hashed = ids.dropna().withColumn("chance", xxhash64(*ids.columns) / 2.0**64 + 0.5)
    # Pre-filter within each task so that the input to the sort does not grow with the table.
    candidates = hashed.where(col("chance") * hashed.count() <= 2 * sample_size + 100)
    sample = (
        candidates.orderBy("chance", *ids.columns).limit(sample_size).drop("chance")
    )
    return sample.toArrow().to_pandas().to_numpy(np.int64)


def _histogram(ranked: DataFrame, *count_exprs: str) -> np.ndarray:
    """Return a row of sorted distinct strengths, followed by one row per count expression."""
    bins = (
        ranked.groupBy("strength")
        .agg(*map(expr, count_exprs))
        .toArrow()
        .sort_by("strength")
    )
    return np.array([column.to_numpy() for column in bins.columns], float)


def _quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the exact quantile as the midpoint of the two adjacent strengths."""
    if not len(strengths):
        return 0.0
    cutoff_index = np.searchsorted(
        np.cumsum(counts), round(quantile * counts.sum()), "right"
    )
    padded = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
    return float(padded[cutoff_index : cutoff_index + 2].mean())


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
