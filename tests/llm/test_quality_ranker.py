"""Tests for the Bradley-Terry ranker using known preferences and held-out labels."""

import random

import numpy as np
import pytest

from finpanel.llm import queries
from finpanel.llm.logistic import fit_logistic, sigmoid
from finpanel.llm.quality_ranker import (
    extract_features,
    estimate_reject_rate,
    fit_ranker,
    score_quality,
    build_preference_pairs,
)
from finpanel.operators.reshape import create_literal_df
from finpanel.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, words
from tests.support import collect_tuples

PAIR_SCHEMA = "better_id long, worse_id long"
LABEL_SCHEMA = "doc_id long, label int"


def test_logistic_fit_on_feature_differences_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    wins = (rng.random(20_000) < sigmoid(differences @ true_weights)).astype(float)
    assert fit_logistic(differences, wins, 1 - wins, 0.01) == pytest.approx(
        true_weights, abs=0.08
    )


@pytest.fixture(scope="module")
def ranked(spark):
    """Return features and a fitted ranker for texts whose symbol noise increases with doc_id."""
    texts = [
        " ".join(word + "##" * (i < 2 * n) for i, word in enumerate(words(200, n)))
        for n in range(100)
    ]
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(600)] + [
        (None, 1),
        (1, 777),
    ]
    features_df = extract_features(corpus(spark, texts))
    return features_df, fit_ranker(
        features_df, create_literal_df(spark, pairs, PAIR_SCHEMA)
    )


def test_ranker_recovers_order_from_pairwise_preferences(ranked):
    scored_pdf = score_quality(*ranked, reject_share=0).toArrow().to_pandas()
    assert np.corrcoef(scored_pdf.doc_id, scored_pdf.strength.rank())[0, 1] < -0.98


@pytest.mark.parametrize("share", [0, 0.25, 1])
def test_cutoff_matches_exact_quantile_and_score_threshold(ranked, share):
    scored_rows = (
        score_quality(*ranked, share, pass_mark=0.7).orderBy("strength").collect()
    )
    assert [row.kept for row in scored_rows] == [
        rank >= 100 * share for rank in range(100)
    ]
    assert all(
        row.kept == (row.score >= 0.7) and 0 <= row.score <= 1 for row in scored_rows
    )


def test_keeps_rows_tied_at_cutoff(spark, ranked):
    tied_df = extract_features(corpus(spark, ["the same"] * 10))
    assert all(
        row.kept
        for row in score_quality(tied_df, ranked[1], reject_share=0.5).collect()
    )


def test_preference_pairs_use_bounded_sample_of_both_classes(spark):
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "int(id >= 10) AS label")
    better_ids, worse_ids = zip(
        *collect_tuples(build_preference_pairs(labels_df, max_rows=50, rivals=2)),
        strict=True,
    )
    assert len(set(zip(better_ids, worse_ids, strict=True))) == len(better_ids) == 100
    assert (
        len(set(better_ids)) == 50
        and min(better_ids) >= 10
        and set(worse_ids) == set(range(10))
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(1, 0), (4, 1), (4, 1), (5, 1), (None, 0), (2, None)]]
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    features_df = extract_features(make_edge_case_corpus(spark))
    labels = create_literal_df(spark, labels, LABEL_SCHEMA)
    ranker = fit_ranker(features_df, build_preference_pairs(labels))
    scored_rows = score_quality(
        features_df, ranker, estimate_reject_rate(features_df, ranker, labels)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2)}) == 1
    assert all(row.kept for row in scored_rows if row.doc_id == 4)


def test_empty_input_returns_no_rows(spark, ranked):
    assert score_quality(extract_features(corpus(spark, [])), ranked[1], 0.5).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    predictions = collect_tuples(
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .select("quality", "predicted")
    )
    assert np.mean([label == predicted for label, predicted in predictions]) >= 0.97

    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(
        collect_tuples(queries.quality_scores(spark, str(tmp_path)))
    ) == sorted(collect_tuples(scores_df))
