"""Tests for text statistics and robust distances against Python and NumPy references."""

import random
from collections import Counter

import numpy as np
import pytest

from finpanel.llm import definitions, queries
from finpanel.llm.distributions import chi_squared_cdf, chi_squared_quantile
from finpanel.llm.quality_rules import apply_quality_rules, compute_text_statistics
from finpanel.llm.robust_distance import add_robust_distance
from finpanel.operators.reshape import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql, collect_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "ab", "#", "\U0001f3ed", " ", " ", " ", "\n", "\r\n", "\v"]
    fragments += ["\N{NO-BREAK SPACE}", "\N{LINE SEPARATOR}"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    texts += ["a a a", "a a a a", "ab c d a bc d", "x y z x y z"]
    stats_df = compute_text_statistics(corpus(spark, texts).repartition(2))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert sorted(collect_tuples(stats_df.select("doc_id", *COUNT_COLUMNS))) == expected
    assert not any(
        keyword in get_physical_plan(stats_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_chi_squared_approximations_match_tabulated_values():
    assert chi_squared_quantile(0.975, 5) == pytest.approx(12.833, rel=0.01)
    assert chi_squared_cdf(14.067, 7) == pytest.approx(0.95, abs=0.002)


def reference_distances(points):
    """Compute squared Mahalanobis distances using MCD concentration steps and reweighting."""

    def refit_distances(subset, coverage):
        consistency_factor = coverage / chi_squared_cdf(
            chi_squared_quantile(coverage, 2), 4
        )
        centered = points - subset.mean(axis=0)
        return (
            centered
            @ np.linalg.inv(consistency_factor * np.cov(subset.T, bias=True))
            * centered
        ).sum(1)

    distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    for _ in range(50):
        distances = refit_distances(
            points[np.argsort(distances)[: len(points) * 3 // 4]], 0.75
        )
    return refit_distances(points[distances <= chi_squared_quantile(0.975, 2)], 0.975)


def test_distances_match_numpy_and_detect_clustered_outliers(spark):
    rng, groups = np.random.default_rng(1), {}
    for name, correlation in (("up", 0.9), (None, -0.9)):
        inliers = rng.multivariate_normal(
            [0, 0], [[1, correlation], [correlation, 1]], 800
        )
        groups[name] = np.vstack(
            [inliers, rng.normal([2, -2 * correlation], 0.05, (150, 2))]
        )
    rows = [
        (name, i, *point)
        for name in groups
        for i, point in enumerate(groups[name].tolist())
    ]
    rows.append(("tiny", 0, 30, 0))
    points_df = create_literal_df(spark, rows, "kind string, i int, x double, y double")
    result_rows = (
        add_robust_distance(points_df, ["kind"], {"x": 0.001, "y": 0.001})
        .orderBy("i")
        .collect()
    )
    for name, points in groups.items():
        distances = np.array(
            [row.squared_distance for row in result_rows if row.kind == name]
        )
        np.testing.assert_allclose(
            distances, reference_distances(points), rtol=0.05, atol=0.05
        )
        assert distances[800:].min() > 30
    assert [
        row.squared_distance > 100 for row in result_rows if row.kind == "tiny"
    ] == [True]


def test_detects_outliers_per_source(spark):
    def generate_tabular_text(seed):
        return generate_text(120, seed).replace(" ", " | ")

    rows = [
        *((n, generate_text(120, n), "en", "news") for n in range(80)),
        *((n, generate_tabular_text(n), "en", "tables") for n in range(80, 160)),
        (160, generate_tabular_text(160), "en", "news"),
        (161, generate_text(120, 161), "en", "tables"),
        (162, generate_text(49, 162), "en", "news"),
        (163, generate_text(50, 163), "en", "news"),
        (164, generate_text(120, 164).upper(), "en", "news"),
    ]
    rejected_df = apply_quality_rules(corpus(spark, rows)).where("NOT kept")
    expected = [(160, False), (161, False), (162, True), (164, False)]
    assert (
        sorted(collect_tuples(rejected_df.select("doc_id", "base_failed"))) == expected
    )


def test_applies_only_base_rules_when_corpus_is_too_small_to_fit(spark):
    result_df = apply_quality_rules(make_edge_case_corpus(spark)).select(
        "doc_id", *COUNT_COLUMNS, "kept"
    )
    counts = [(doc_id, *reference_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert Counter(collect_tuples(result_df)) == Counter(
        (*row, row[1] >= 50) for row in counts
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_quality_labels(spark, sample_dir):
    actual = queries.quality_verdicts(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, definitions.BASE_TEXT_STATISTICS)
    assert_same_rows(
        collect_tuples(actual.select(expected.column_names)), collect_tuples(expected)
    )
    labelled = actual.join(
        run_sql(sample_dir, "FROM labels"), "doc_id", join_type="inner"
    )
    base_passed_pdf = labelled.to_pandas().query("not base_failed")
    assert (base_passed_pdf.kept == base_passed_pdf.quality).mean() >= 0.98
