"""Tests that source mixing follows the Poisson distribution and matches the target weights."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from finpanel.llm import queries
from finpanel.llm.mixing import mix_sources, poisson_quantiles, compute_sampling_rates
from finpanel.operators.reshape import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_extra_columns,
    make_edge_case_corpus,
)
from tests.support import assert_same_rows, settings, collect_tuples


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 7.5, 2000.0])
def test_quantiles_invert_poisson_cdf(mean):
    def compute_reference_quantile(probability):
        count, cdf = 0, math.exp(-mean)
        while cdf < probability:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    probabilities = pd.Series(np.linspace(1e-6, 1 - 1e-6, 60))
    assert poisson_quantiles(probabilities, probabilities * 0 + mean).tolist() == list(
        map(compute_reference_quantile, probabilities)
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    source_sql = "CASE WHEN id < 200 THEN NULL WHEN id < 2000 THEN 'books' ELSE 'web' END AS source"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'nine char' AS text", source_sql
    )


def test_source_shares_match_weights_throughout_shuffled_output(lopsided):
    rates = compute_sampling_rates(
        lopsided, {"web": 5, "books": 3, None: 2, "absent": 9}, epochs=2
    )
    expected = [("web", 0.5, 10 / 9), ("books", 0.3, 20 / 3), (None, 0.2, 40.0)]
    assert_same_rows(collect_tuples(rates.drop("size")), expected)
    mixed_pdf = (
        mix_sources(lopsided, rates).toArrow().to_pandas().fillna({"source": "none"})
    )
    assert len(mixed_pdf) == pytest.approx(40_000, rel=0.02)
    assert mixed_pdf.shuffle_key.is_monotonic_increasing
    for subset in (mixed_pdf, mixed_pdf[:4000], mixed_pdf[-4000:]):
        shares = subset.source.value_counts(normalize=True).to_dict()
        assert shares == pytest.approx(
            {"web": 0.5, "books": 0.3, "none": 0.2}, abs=0.03
        )
    copies = mixed_pdf[mixed_pdf.source == "books"].groupby("doc_id")["copy"]
    assert (copies.max() + 1 == copies.nunique()).all()
    assert copies.size().var() == pytest.approx(20 / 3, rel=0.15)


def test_mixture_depends_on_seed_but_not_partitioning(spark, lopsided):
    rates = compute_sampling_rates(lopsided, exponent=1)
    baseline = collect_tuples(mix_sources(lopsided, rates))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_tuples(mix_sources(lopsided.repartition(7), rates)) == baseline
    assert collect_tuples(mix_sources(lopsided, rates, seed=1)) != baseline


def test_supports_heavy_upsampling_and_drops_sources_without_rate(spark):
    docs = corpus(spark, [(1, "rare", "en", "tiny"), (2, "common", "en", "web")])
    rates = create_literal_df(spark, [("tiny", 5000.0)], "source string, rate double")
    copies = sorted(collect_tuples(mix_sources(docs, rates).select("doc_id", "copy")))
    assert copies == [(1, copy_index) for copy_index in range(len(copies))]
    assert len(copies) == pytest.approx(5000, rel=0.05)


def test_samples_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_corpus(spark)
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, exponent=1, epochs=15))
    sample_counts = Counter(row[:4] for row in collect_tuples(mixed_df))
    assert (
        set(sample_counts) == set(EDGE_CASE_ROWS)
        and sample_counts[EDGE_CASE_ROWS[3]] % 2 == 0
    )
    assert preserves_extra_columns(mixed_df, but=["copy"])


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    empty_df = corpus(spark, [])
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()
    for weights in ({"web": -1}, {"absent": 1}, {}):
        with pytest.raises(ValueError, match="weight"):
            compute_sampling_rates(corpus(spark, ["text"]), weights)


def test_query_samples_approximately_one_epoch(spark, sample_dir):
    assert queries.source_mixture(spark, sample_dir).count() == pytest.approx(
        1000, rel=0.1
    )
