"""Tests for SetSketch properties and near-duplicate grouping against an all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from finpanel.llm import definitions, queries
from finpanel.llm.crowds import link_hot_bucket_nodes
from finpanel.llm.near_dedup import mark_near_duplicates
from finpanel.llm.set_sketch import JointLikelihood, merge, sketch
from finpanel.llm.similarity import Similarity
from finpanel.operators.reshape import create_literal_df
from finpanel.session import pin
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    make_edge_case_corpus,
    words,
)
from tests.support import assert_same_rows, run_sql, collect_tuples

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def build_sketches(*hash_sets, registers=128):
    row_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    return sketch(np.concatenate(hash_sets), row_indices, len(hash_sets), registers)


def random_hashes(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_sketches_are_mergeable_and_batch_independent():
    hashes = random_hashes(3000)
    small, large, union, empty = build_sketches(
        hashes[:2], hashes[1:], hashes, hashes[:0]
    )
    assert (merge(small, large) == union).all() and (merge(small, empty) == small).all()
    assert (build_sketches(hashes[:2])[0] == small).all()


@pytest.mark.parametrize(
    ("left", "right", "common"), [(500, 500, 450), (40, 400, 30), (9, 9, 0)]
)
def test_joint_estimate_approximates_jaccard_similarity(left, right, common):
    hashes = random_hashes(left + right - common)
    sketches = build_sketches(hashes[:left], hashes[-right:], registers=4096)
    likelihood = JointLikelihood(
        sketches[:1], sketches[1:], np.array([left]), np.array([right])
    )
    assert likelihood.estimate()[0] == pytest.approx(common / len(hashes), abs=0.02)
    assert likelihood.may_reach(0.8, 1e-6)[0] == (common / len(hashes) >= 0.8)


def test_pairs_at_threshold_share_lsh_band_and_pass_likelihood_filter():
    hash_sets = random_hashes(100 * 2000).reshape(-1, 100)
    similarity = Similarity()
    left = build_sketches(*hash_sets[:, :90])
    right = build_sketches(*hash_sets[:, 10:])
    register_matches = (left == right).reshape(
        len(hash_sets), -1, similarity.band_registers
    )
    assert register_matches.all(axis=2).any(axis=1).all()
    sizes = np.full(len(hash_sets), 90)
    assert (
        JointLikelihood(left, right, sizes, sizes).may_reach(0.8, similarity.risk).all()
    )


def get_shingles(text, width):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def filter_similar_pairs(shingle_sets, pairs, threshold):
    exact_threshold = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= exact_threshold * len(shingle_sets[a] | shingle_sets[b])
        > 0
    ]


def find_component_roots(node_count, edges):
    roots = list(range(node_count))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low < high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_dedup(texts, width, threshold):
    shingle_sets = [get_shingles(text, width) for text in texts]
    nodes = range(len(texts))
    roots = find_component_roots(
        len(texts),
        filter_similar_pairs(shingle_sets, combinations(nodes, 2), threshold),
    )
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in nodes]


def apply_random_edits(tokens, edit_count, rng):
    edited_tokens = list(tokens)
    for _ in range(edit_count):
        position = rng.randrange(len(edited_tokens))
        edited_tokens[position : position + rng.randint(0, 2)] = words(
            rng.randint(0, 2), rng.random()
        )
    return edited_tokens


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_hot_buckets_edit_chains_and_short_texts_match_brute_force(
    spark, width, threshold
):
    rng = random.Random(width)
    original = words(100, "original")
    edit_chain = [words(100, "chain")]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [
        *(apply_random_edits(original, rng.randint(1, 7), rng) for _ in range(250)),
        *(original[:length] for length in range(40, 100, 7)),
        *edit_chain,
        *(
            apply_random_edits(words(60, group), 1, rng)
            for group in range(20)
            for _ in range(2)
        ),
        *([*words(12, "footer"), *words(rng.randint(0, 3), n)] for n in range(60)),
    ]
    texts = [*map(" ".join, texts), "Ab c", "aB\n\tC", "ab", "É", "é", "", ""]
    rng.shuffle(texts)
    marked_df = mark_near_duplicates(
        corpus(spark, texts).repartition(3), Similarity(width, threshold)
    )
    assert_same_rows(
        collect_tuples(marked_df.select(RESULT_COLUMNS)),
        brute_force_dedup(texts, width, threshold),
    )


def get_verified_pairs(texts, pairs, similarity):
    rows = [
        dict(left=a, right=b, left_text=texts[a], right_text=texts[b]) for a, b in pairs
    ]
    batches = similarity.keep_linked([pa.RecordBatch.from_pylist(rows)])
    return [pair for batch in batches for pair in collect_tuples(batch)]


@pytest.mark.parametrize("width", [1, 3, 5, 12])
def test_exact_verification_matches_python_sets_across_slices(width):
    rng = random.Random(width)
    texts = [
        " ".join(apply_random_edits(words(300, "original"), 2**n // 2, rng))
        for n in [*range(8)] * 4
    ]
    texts += ["ka", "KA", "ka ka", "ka\tka\nka ka", "ka lo", "lo ka", "É", "é"]
    pairs = list(combinations(range(len(texts)), 2))
    expected = filter_similar_pairs(
        [get_shingles(text, width) for text in texts], pairs, 0.8
    )
    assert expected and get_verified_pairs(texts, pairs, Similarity(width)) == expected


def test_shingles_exceeding_64_bits_are_distinguished_by_first_word():
    texts = [f"{first_word}{' c' * 39}" for first_word in "abb"]
    assert get_verified_pairs(texts, [(0, 1), (1, 2)], Similarity(40)) == [(1, 2)]


def one_original(rng):
    return apply_random_edits(words(200, "original"), rng.randint(0, 9), rng)


def two_versions(rng):
    version = apply_random_edits(
        words(200, "original"), rng.choice([0, 3]), random.Random(0)
    )
    return apply_random_edits(version, rng.randint(0, 3), rng)


def cut_short(rng):
    return [*words(200, "original")[: rng.randint(30, 200)], *words(1, rng.random())]


@pytest.mark.parametrize("family", [one_original, two_versions, cut_short])
def test_hot_bucket_requires_linear_number_of_comparisons(spark, family):
    rng, compared_pairs = random.Random(1), []
    texts = sorted({" ".join(family(rng)) for _ in range(600)})
    shingle_sets = [get_shingles(text, 5) for text in texts]

    def verify_pairs(pairs):
        compared_pairs.extend(pairs := collect_tuples(pairs))
        return create_literal_df(
            spark,
            filter_similar_pairs(shingle_sets, pairs, 0.8),
            "left long, right long",
        )

    rows = [(node, len(shingle_sets[node]), text) for node, text in enumerate(texts)]
    hot_bucket_df = create_literal_df(spark, rows, "node long, size long, text string")
    edges = collect_tuples(
        link_hot_bucket_nodes(hot_bucket_df, Similarity(), verify_pairs, pin)
    )
    assert len(compared_pairs) < 2 * len(texts)
    assert find_component_roots(len(texts), edges) == [
        row[2] for row in brute_force_dedup(texts, 5, 0.8)
    ]


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{n}" for n in range(22)]
    texts = [" ".join(tokens[:19]), " ".join(tokens), " ".join(tokens[4:])]
    marked_df = mark_near_duplicates(corpus(spark, texts), Similarity(3, 0.85))
    assert sorted(collect_tuples(marked_df.select(RESULT_COLUMNS))) == [
        (0, 17, 0, True),
        (1, 20, 0, False),
        (2, 16, 2, True),
    ]


def test_groups_edge_case_rows(spark):
    marked_df = mark_near_duplicates(make_edge_case_corpus(spark))
    actual = marked_df.select("doc_id", col("n_shingles") > 0, "component_id", "kept")
    assert Counter(collect_tuples(actual)) == Counter(
        [
            *((doc_id, False, doc_id, True) for doc_id in (1, 2, 3)),
            *(
                (doc_id, True, doc_id, True)
                for doc_id in (4, 5, 5, None, -(2**63), 2**63 - 1)
            ),
            (None, True, 4, False),
        ]
    )
    assert preserves_extra_columns(marked_df, but=["kept", "Component_ID"])


def test_empty_input_returns_empty_result(spark):
    assert mark_near_duplicates(corpus(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_register_count():
    with pytest.raises(ValueError, match="more registers"):
        Similarity(threshold=0.05)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_copy_groups(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, definitions.NEAR_COPY_GROUPS)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
