"""Tests for cached encoding against the plain tokenizer, and the ledger against a full recount."""

from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from finpanel.errors import LoadValidationError
from finpanel.llm import tokenizing
from finpanel.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from finpanel.llm.tokenizing import Encoder, Vocabulary, tokenizer_path
from finpanel.operators.reshape import create_literal_df
from finpanel.session import pin
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

TOKENIZER_FILES = {"words": "word_bpe_49k.json", "bytes": "byte_bpe_50k.json"}
TEXT_FRAGMENTS = [
    *(
        "the",
        "É",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "'s",
        "ΟΔΟΣ",
        "12",
        "漢字",
        "\U0001f3ed",
    ),
    *(
        "...",
        ",",
        "!",
        "#",
        "'",
        "<|endoftext|>",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
    ),
    *("\x85", "\N{NO-BREAK SPACE}", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}"),
]


@cache
def plain(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def memoized(name):
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def assert_same_encoding(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    ids, offsets = encoder.encode(sliced)
    assert [
        ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == expected
    assert encoder.count(sliced).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES.values())
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert_same_encoding(memoized(name), plain(name), texts)


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    for seed in range(4):
        assert_same_encoding(
            memoized(TOKENIZER_FILES["words"]),
            plain(TOKENIZER_FILES["words"]),
            [generate_text(500, seed)],
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES["bytes"]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_encoding(
        Encoder(tokenizer.to_str()), tokenizer, ["one\ntwo\tthree", ""]
    )


def reference_token_counts(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        for version, name in TOKENIZER_FILES.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += len(
                plain(name).encode(text or "").ids
            )
    return [(*key, doc_counts[key], token_counts[key]) for key in doc_counts]


def test_totals_track_inserts_updates_and_deletes_of_edge_case_rows(spark, tmp_path):
    def count_doc_tokens(docs_df):
        return count_tokens(docs_df, tokenizers)

    tokenizers = {
        key: Vocabulary(spark, tokenizer_path(name))
        for key, name in TOKENIZER_FILES.items()
    }
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = pin(count_doc_tokens(make_edge_case_corpus(spark)))
    assert ledger.totals().isEmpty()
    ledger.commit("nothing", build_insert_deltas(count_doc_tokens(corpus(spark, []))))
    ledger.commit("crawl", build_insert_deltas(counts_df))
    assert_same_rows(
        collect_tuples(ledger.totals()), reference_token_counts(EDGE_CASE_ROWS)
    )

    updated_row = (2, "Now it has words.", "fr", "news")
    ledger.commit(
        "edit",
        build_update_deltas(
            counts_df.where("doc_id = 2"),
            count_doc_tokens(corpus(spark, [updated_row])),
        ),
    )
    ledger.commit("takedown", build_delete_deltas(counts_df.where("source = 'books'")))
    unchanged_rows = [
        row for row in EDGE_CASE_ROWS if row[0] != 2 and row[3] != "books"
    ]
    assert_same_rows(
        collect_tuples(ledger.totals()),
        reference_token_counts([*unchanged_rows, updated_row]),
    )


@pytest.fixture
def one_count(spark):
    schema = "source string, lang string, tokenizer_version string, n_tokens long"
    return create_literal_df(spark, [("web", "en", "v1", 10)], schema)


def test_commit_is_idempotent_for_replayed_batches(spark, tmp_path, one_count):
    def commit(batch_id):
        return TokenLedger(spark, str(tmp_path)).commit(
            batch_id, build_insert_deltas(one_count)
        )

    batch_ids = ["b/2", "b/2", "a:1", "b/2", "a:1"]
    assert list(map(commit, batch_ids)) == [True, False, True, False, False]
    assert collect_tuples(TokenLedger(spark, str(tmp_path)).totals()) == [
        ("web", "en", "v1", 2, 20)
    ]


def test_interrupted_or_rejected_commit_leaves_ledger_unchanged(
    spark, tmp_path, one_count, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    with pytest.raises(LoadValidationError, match="never added"):
        ledger.commit("first", build_delete_deltas(one_count))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("finpanel.sources.files.Folder.write_text", None)
        ledger.commit("first", build_insert_deltas(one_count))
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", build_insert_deltas(one_count))
    assert collect_tuples(ledger.totals()) == [("web", "en", "v1", 1, 10)]
