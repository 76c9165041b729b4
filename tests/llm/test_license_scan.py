"""Tests for license scanning, using injected license text and a literal search of sample data."""

import random
import re
from collections import Counter

import pytest

from finpanel.llm import queries
from finpanel.llm.license_scan import scan_licenses
from finpanel.llm.license_templates import TEMPLATES, Template
from finpanel.llm.wording import Alignment, find_alignments
from tests.llm.corpora import LONG_TEXT, corpus, make_edge_case_corpus, generate_text
from tests.support import run_sql, collect_tuples

LICENSE_TEXTS = {
    (template.license, template.form): template.text for template in TEMPLATES
}


def test_alignment_reports_substitutions_deletions_and_insertions():
    alignments = find_alignments(
        "a b c d e f g h".split(), "x a b X d f g new h y".split(), max_edits=3
    )
    assert alignments == [Alignment(1, 9, [("c", "X"), ("e", None), (None, "new")])]


def test_locates_every_template_regardless_of_case_and_layout(spark):
    formatters = [str, str.upper, lambda text: text.replace(" ", "\n * ")]
    variants = [
        (template, formatter(template.text))
        for template in TEMPLATES
        for formatter in formatters
    ]
    prefix = generate_text(400, "lead") + " \U0001f3ed "
    texts = [
        f"{prefix}{text} {generate_text(400, n)}"
        for n, (_, text) in enumerate(variants)
    ]
    findings = scan_licenses(corpus(spark, texts)).drop(
        "rank", "reduction", "differences"
    )
    assert sorted(collect_tuples(findings)) == [
        (
            n,
            len(prefix),
            len(prefix + text.rstrip(".")),
            template.license,
            template.form,
            True,
        )
        for n, (template, text) in enumerate(variants)
    ]


def test_detects_short_notice_regardless_of_context(spark):
    # Synthetic legal-sounding filler, built by randomly sampling words from the templates.
    legal_words = " ".join(
        text for (_, form), text in LICENSE_TEXTS.items() if form == "grant"
    ).split()
    rng = random.Random(0)
    contexts = [
        [" ".join(rng.choices(legal_words, k=200)) for _ in range(2)]
        for _ in range(100)
    ]
    texts = [f"{prefix} All rights reserved. {suffix}" for prefix, suffix in contexts]
    findings = scan_licenses(corpus(spark, texts))
    assert sorted(collect_tuples(findings.select("doc_id", "start", "license"))) == [
        (n, len(prefix) + 1, "LicenseRef-Proprietary")
        for n, (prefix, _) in enumerate(contexts)
    ]
    assert set(collect_tuples(findings.select("rank", "reduction", "exact"))) == {
        (1, 1.0, True)
    }


def test_reports_word_level_differences_for_altered_license(spark):
    # The grant text is deliberately altered for this test.
    grant = LICENSE_TEXTS["MIT", "grant"]
    altered_grant = grant.replace("is hereby", "is not hereby").replace(
        " sell", " lend"
    )
    (finding,) = scan_licenses(corpus(spark, [altered_grant])).collect()
    assert (finding.license, finding.rank, finding.exact) == ("MIT", 1, False)
    assert finding.differences == [(None, "not"), ("sell", "lend")]


def test_license_like_phrases_produce_no_false_positives(spark):
    texts = [
        "She renewed her driving license.",
        "All seats reserved.",
        "Licensed under CC BY 9.9.",
    ]
    assert scan_licenses(corpus(spark, texts)).isEmpty()


def test_reports_each_notice_once_in_long_document(spark):
    notices = f"{LICENSE_TEXTS['MIT', 'notice']} All rights reserved. {generate_text(30, 'between')}\n"
    findings = scan_licenses(corpus(spark, [f"{LONG_TEXT} {notices * 150}"]))
    assert Counter(collect_tuples(findings.select("license"))) == {
        ("MIT",): 150,
        ("LicenseRef-Proprietary",): 150,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    assert (
        scan_licenses(make_edge_case_corpus(spark)).isEmpty()
        and scan_licenses(corpus(spark, [])).isEmpty()
    )
    duplicate_docs = corpus(spark, [(None, "All rights reserved", None, None)] * 2)
    assert (
        collect_tuples(scan_licenses(duplicate_docs).select("doc_id", "start", "end"))
        == [(None, 0, 19)] * 2
    )


def test_custom_templates_require_cue_word(spark):
    custom_templates = [
        Template("LicenseRef-House", "notice", "Share this only within the house.")
    ]
    docs = corpus(spark, ["Note: share this only within the house!"])
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, custom_templates)
    assert (
        scan_licenses(docs, custom_templates, cues=["share"]).first().license
        == "LicenseRef-House"
    )


def test_query_matches_literal_search(spark, sample_dir):
    expected = [
        (doc_id, match.start(), template.license)
        for doc_id, text in collect_tuples(
            run_sql(sample_dir, "SELECT doc_id, text FROM documents")
        )
        for template in TEMPLATES
        for match in re.finditer(re.escape(template.text), text)
    ]
    findings = queries.license_findings(spark, sample_dir).select(
        "doc_id", "start", "license"
    )
    assert expected and sorted(collect_tuples(findings)) == sorted(expected)
