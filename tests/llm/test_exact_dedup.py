"""Tests for block-based exact deduplication, using grouping by full text as the reference."""

import random
from collections import Counter, defaultdict

import pytest

from finpanel.llm import definitions, queries
from finpanel.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import (
    WORD_PATTERN,
    corpus,
    preserves_extra_columns,
    make_edge_case_corpus,
)
from tests.support import assert_same_rows, run_sql, collect_tuples

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(WORD_PATTERN.findall(text))].append((-len(text), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


@pytest.mark.usefixtures("small_keys_are_hot")
def test_multilevel_dedup_with_skewed_blocks_matches_brute_force(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaab é\n", k=rng.randint(0, 12))) for _ in range(400)]
    texts += ["ab" * 9] * 200 + ["ab" * 9 + "a", "ab" * 8, "ab" * 8 + "ba", "a b" * 9]
    marked_df = mark_exact_duplicates(
        corpus(spark, texts).repartition(5), block_bytes=3
    )
    assert_same_rows(
        collect_tuples(marked_df.select(RESULT_COLUMNS)), brute_force_dedup(texts)
    )


def test_groups_edge_case_rows(spark):
    marked_df = mark_exact_duplicates(make_edge_case_corpus(spark), block_bytes=1 << 17)
    assert Counter(collect_tuples(marked_df.select(RESULT_COLUMNS))) == Counter(
        [
            *((doc_id, 3, 3, doc_id == 3) for doc_id in (1, 2, 3)),
            *((4, 4, 2, True), (None, 4, 2, False), (None, None, 1, True)),
            *((doc_id, doc_id, 1, True) for doc_id in (5, 5, -(2**63), 2**63 - 1)),
        ]
    )
    assert preserves_extra_columns(marked_df, but=["kept"])


def test_drop_duplicates_keeps_longest_text(spark):
    deduplicated_df = drop_exact_duplicates(
        corpus(spark, ["a b", "a  b", "a\t\tb", "A b", "a\xa0b"])
    )
    assert sorted(collect_tuples(deduplicated_df.select("doc_id"))) == [
        (1,),
        (3,),
        (4,),
    ]


def test_empty_input_returns_empty_result(spark):
    assert mark_exact_duplicates(corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_copy_groups(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, definitions.EXACT_COPY_GROUPS)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
