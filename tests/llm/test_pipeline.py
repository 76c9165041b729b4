"""End-to-end tests of the corpus pipeline on synthetic documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from finpanel.session import pin_as_table
from finpanel.sources.tables import read_table
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write docs 100-299, every fifth with a synthetic toxic word, plus duplicates 300 and 301."""
    texts = {n: generate_text(100, n) for n in range(100, 300)}
    texts |= {
        n: text.replace(". ", " zorx. ") for n, text in texts.items() if n % 5 == 0
    }
    texts |= {300: texts[101].replace(" ", "", 30), 301: texts[102] + " more"}
    docs_df = corpus(
        spark, [(n, text, "en", f"site{n % 3}") for n, text in texts.items()]
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = docs_df.selectExpr("doc_id", "int(contains(text, 'zorx')) AS toxic")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    edge_case_df = make_edge_case_corpus(spark)
    docs_df = edge_case_df.unionByName(
        read_table(spark, data_dir, "documents"), allowMissingColumns=True
    )
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(pin_as_table(stage(spark, outputs[-1], data_dir)))
    _, non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = outputs

    assert ids(docs_df) - ids(non_toxic_df) == Counter(range(100, 300, 5))
    assert ids(non_toxic_df) - ids(exact_deduped_df) == Counter([1, 2, 4, None, 300])
    assert ids(exact_deduped_df) - ids(near_deduped_df) == Counter([301])
    assert (
        ids(mixed_df).keys() < ids(near_deduped_df).keys()
        and max(ids(mixed_df).values()) > 1
    )
    assert ids(packed_df.where("piece = 0")) == ids(mixed_df)
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    assert preserves_extra_columns(near_deduped_df.where("doc_id < 100"))


def test_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, []), data_dir).isEmpty()


def test_run_packs_only_documents_that_pass_filters(spark, data_dir):
    packed_ids = set(ids(corpus_pipeline.run(spark, data_dir)))
    assert len(packed_ids) > 80 and packed_ids < {n for n in range(100, 300) if n % 5}
