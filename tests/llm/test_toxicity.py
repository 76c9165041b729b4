"""Tests for toxicity scoring against a Python reference implementation and held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from finpanel.llm import queries
from finpanel.llm.kneser_ney import DISCOUNT, TOKEN_BITS, ClassModels, extract_bigrams
from finpanel.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from finpanel.operators.reshape import create_literal_df
from finpanel.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    preserves_extra_columns,
    make_edge_case_corpus,
    generate_text,
    words,
)
from tests.support import settings, collect_tuples

# Synthetic placeholder for a toxic word.
TOXIC_WORD = "zorx"


def generate_toxic_text(word_count, seed):
    return " ".join(
        TOXIC_WORD if i % 15 == 7 else word
        for i, word in enumerate(words(word_count, seed))
    )


def make_labels_df(spark, labels):
    return create_literal_df(spark, list(labels), "doc_id long, label int")


TEXTS = [
    generate_toxic_text(60, n) + " you zorx" if n % 5 == 0 else generate_text(60, n)
    for n in range(300)
]
LABELS = [int(n % 5 == 0) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(corpus(spark, TEXTS), make_labels_df(spark, enumerate(LABELS)))


def token_pairs(text):
    return [
        divmod(bigram, 1 << TOKEN_BITS)
        for bigram in extract_bigrams(pa.array([text]))[0].tolist()
    ]


def build_reference_models(class_specific_bigrams, class_specific_tokens):
    """Return the vocabulary and a pure-Python ``probability(label, v, w)`` for P(w | v, label)."""
    bigram_counts = [Counter(), Counter()]
    for text, label in zip(TEXTS, LABELS, strict=True):
        bigram_counts[label].update(set(token_pairs(text)))
    continuation_counts = [Counter(w for _, w in bigrams) for bigrams in bigram_counts]
    discounted_counts = [
        {w: max(counts[w] - DISCOUNT, 0) for w in class_specific_tokens}
        for counts in continuation_counts
    ]
    shared_counts = continuation_counts[0] + continuation_counts[1]
    for class_counts in discounted_counts:
        shared_counts.subtract(class_counts)
    totals = [counts.total() for counts in continuation_counts]
    shared_total = shared_counts.total()
    context_counts = [Counter(), Counter()]
    for label, bigrams in enumerate(bigram_counts):
        for (v, _), count in bigrams.items():
            context_counts[label][v] += count

    def probability(label, v, w):
        backoff_weight = 1 - sum(discounted_counts[label].values()) / totals[label]
        unigram_prob = (
            discounted_counts[label].get(w, 0) / totals[label]
            + backoff_weight * shared_counts[w] / shared_total
        )
        bigram_probs = {
            second: max(bigram_counts[label][v, second] - DISCOUNT, 0)
            / max(context_counts[label][v], 1)
            for first, second in class_specific_bigrams
            if first == v
        }
        return bigram_probs.get(w, 0) + (1 - sum(bigram_probs.values())) * unigram_prob

    return list(shared_counts), probability


def test_scores_are_log_ratios_of_normalized_distributions(spark, model):
    class_specific_bigrams = [
        divmod(bigram, 1 << TOKEN_BITS) for bigram in model.classes.of_bigram.index
    ]
    vocabulary, probability = build_reference_models(
        class_specific_bigrams, list(model.classes.of_token.index)
    )
    context_token, toxic_token = token_pairs("you zorx")[1]
    assert (context_token, toxic_token) in class_specific_bigrams
    for label in (0, 1):
        for context in (context_token, toxic_token):
            assert sum(
                probability(label, context, w) for w in vocabulary
            ) == pytest.approx(1)
    expected = [
        np.mean(
            [
                math.log(probability(1, *bigram) / probability(0, *bigram))
                for bigram in token_pairs(text)
            ]
        )
        for text in TEXTS[:10]
    ]
    scored_df = score_toxicity(corpus(spark, TEXTS[:10]), model).orderBy("doc_id")
    assert [row.log_ratio for row in scored_df.collect()] == pytest.approx(expected)


def test_labels_above_broadcast_limit_produce_same_model(spark, model, monkeypatch):
    monkeypatch.setattr("finpanel.llm.toxicity.BROADCAST_ROWS", 10)
    refitted_model = fit_toxicity(
        corpus(spark, TEXTS), make_labels_df(spark, enumerate(LABELS))
    )
    assert (
        refitted_model.classes.of_token.equals(model.classes.of_token)
        and refitted_model.slope == model.slope
    )


def test_rare_discriminative_token_increases_log_ratio(spark):
    # Numbers act as filler words. The toxic word ends only 3 of 4 million toxic-class bigrams.
    numbers = [str(n) for n in range(100_000)]
    texts = [" ".join(numbers), *(f"{n} {TOXIC_WORD}" for n in range(3))]
    duplicates_df = spark.range(4000).selectExpr(
        "4L AS doc_id", f"'{' '.join(numbers[:1000])}' AS text"
    )
    docs_df = corpus(spark, texts).select("doc_id", "text").union(duplicates_df)
    fitted_model = fit_toxicity(
        docs_df, make_labels_df(spark, enumerate([0, 1, 1, 1, 1]))
    )
    toxic_row, neutral_row = (
        score_toxicity(corpus(spark, [TOXIC_WORD, "7"]), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert toxic_row.log_ratio > neutral_row.log_ratio + 1


def test_model_above_broadcast_limit_produces_same_results(spark, model, monkeypatch):
    monkeypatch.setattr("finpanel.llm.kneser_ney.BROADCAST_ROWS", 1)
    sample_df = corpus(spark, [*TEXTS[:11], (None, TEXTS[0], "en", "web")])
    docs_df = make_edge_case_corpus(spark).unionByName(
        sample_df, allowMissingColumns=True
    )

    def collect_scores(fitted_model):
        scored_df = score_toxicity(docs_df, fitted_model).orderBy("doc_id", "score")
        return [value for row in scored_df.collect() for value in row]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        distributed_model = fit_toxicity(
            corpus(spark, TEXTS), make_labels_df(spark, enumerate(LABELS))
        )
        assert not isinstance(distributed_model.classes, ClassModels)
        assert collect_scores(distributed_model) == pytest.approx(collect_scores(model))
        non_toxic_df = drop_toxic(docs_df, distributed_model)
        assert non_toxic_df.columns == docs_df.columns
        assert Counter(collect_tuples(non_toxic_df)) == Counter(
            collect_tuples(drop_toxic(docs_df, model))
        )
        assert (
            score_toxicity(corpus(spark, ["", None]), distributed_model)
            .where("score < 0.3")
            .count()
            == 2
        )
        assert score_toxicity(corpus(spark, []), distributed_model).isEmpty()


def test_scoring_covers_full_text_and_ignores_case(spark, model):
    texts = [
        generate_text(3000, "clean"),
        generate_text(3000, "clean") + " " + generate_toxic_text(3000, "rude").upper(),
    ]
    scores = dict(
        collect_tuples(
            score_toxicity(corpus(spark, texts), model).select("doc_id", "score")
        )
    )
    assert scores[0] < 0.1 and scores[1] > 0.3


def test_duplicate_toxic_texts_do_not_bias_neutral_words(spark):
    duplicated_text = generate_toxic_text(60, "copied")
    texts = [*TEXTS, *[duplicated_text] * 200]
    labels = [*LABELS, *[1] * 200]
    fitted_model = fit_toxicity(
        corpus(spark, texts), make_labels_df(spark, enumerate(labels))
    )
    assert (
        score_toxicity(
            corpus(spark, [duplicated_text.replace(TOXIC_WORD, "")]), fitted_model
        )
        .first()
        .score
        < 0.1
    )


def test_edge_case_rows_are_scored_and_pass_through_unchanged(spark, model):
    scores = [
        row.score
        for row in score_toxicity(make_edge_case_corpus(spark), model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for score in scores
    )
    non_toxic_df = drop_toxic(make_edge_case_corpus(spark), model)
    assert Counter(row[:4] for row in collect_tuples(non_toxic_df)) == Counter(
        EDGE_CASE_ROWS
    )
    assert preserves_extra_columns(non_toxic_df)
    assert score_toxicity(corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 0), (4, 0), (4, 0), (5, None), (None, 1), (5, 7)], 0, 0.1)],
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(
    spark, labels, low, high
):
    fitted_model = fit_toxicity(
        make_edge_case_corpus(spark), make_labels_df(spark, labels)
    )
    (score,) = {
        row.score
        for row in score_toxicity(make_edge_case_corpus(spark), fitted_model).collect()
    }
    assert low <= score <= high


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    predictions_df = (
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    confusion_matrix = Counter(collect_tuples(predictions_df))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]

    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(
        collect_tuples(queries.toxicity_scores(spark, str(tmp_path)))
    ) == sorted(collect_tuples(scores_df))
