"""Detect license text using conditional compression.

A block that contains a template compresses much better when Zstandard uses that template as a raw
dictionary. Templates whose words nearly all occur near a license keyword are verified by word-level
alignment. Each match is then compressed against every template, and the templates are ranked by
bytes saved. Short notices save too few bytes for a reliable cutoff, so savings never filter out a
match. The scan is a single pass with no shuffle, and only texts with a keyword leave the JVM.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finpanel.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES, Template
from finpanel.llm.wording import find_alignments

_FINDINGS_SCHEMA = """doc_id long, start long, end long, license string, form string, rank int,
    reduction double, exact boolean, differences array<struct<expected: string, found: string>>"""
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_COMPRESSION_LEVEL = -1
_REACHES_PER_BLOCK = 6


class _Finding(NamedTuple):
    """A verified template match over the word range ``[start, end)``."""

    start: int
    end: int
    template: int
    differences: list


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    *,
    max_edit_share: float = 0.15,
) -> DataFrame:
    """Scan the full text of each document and return one row per license match.

    ``start`` and ``end`` are code point offsets. ``reduction`` is the template's compression saving
    on the match relative to its saving on its own text, and ``rank`` is its rank among all
    templates by that measure. ``differences`` lists the word edits, capped at ``max_edit_share`` of
    the template length. Only ``exact`` findings are safe to accept without review. Case,
    punctuation and line breaks are ignored. Overlaps resolve to the template that matches the most
    words, with ties broken by template order.

    Null and empty texts produce no rows. Duplicate rows and rows with null IDs are each scanned.
    """
    keyword_pattern = "(?i)" + "|".join(map(re.escape, cues))
    if not all(re.search(keyword_pattern, template.text) for template in templates):
        raise ValueError("every template must hold a cue, or it could never be found")
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(templates, keyword_pattern, max_edit_share)
        for batch in batches:
            rows = [
                {"doc_id": doc_id.as_py(), **finding}
                for doc_id, text in zip(*batch.columns, strict=True)
                for finding in scanner.scan(text.as_py())
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
        col("text").rlike(keyword_pattern)
    )
    return texts.mapInArrow(scan_batches, schema)


class _LicenseScanner:
    """Per-task license scanner with one compressor for each template."""

    def __init__(
        self, templates: Sequence[Template], keyword_pattern: str, max_edit_share: float
    ):
        self._templates = templates
        self._cue = re.compile(keyword_pattern)
        self._wordings = [
            _WORD_PATTERN.findall(template.text.lower()) for template in templates
        ]
        self._vocabularies = list(map(set, self._wordings))
        self._max_edits = [int(max_edit_share * len(words)) for words in self._wordings]
        self._reach = max(map(len, self._wordings)) + max(self._max_edits)
        template_blocks = [_encode_block(words) for words in self._wordings]
        self._plain = _build_compressor(bytes(8))
        self._primed = list(map(_build_compressor, template_blocks))
        self._full_savings = [
            max(self._savings(block)[index], 1)
            for index, block in enumerate(template_blocks)
        ]

    def scan(self, text: str) -> Iterator[dict]:
        """Yield the findings in a text, ordered by position."""
        spans = np.fromiter(
            (word.span() for word in _WORD_PATTERN.finditer(text)), (np.int64, 2)
        )
        keyword_positions = np.searchsorted(
            spans[:, 1], [match.start() for match in self._cue.finditer(text)]
        )
        findings = []
        for start, end in self._blocks(keyword_positions.tolist()):
            findings += self._confirm(_words(text, spans[start:end]), start)
        for finding in sorted(self._without_overlaps(findings)):
            template = self._templates[finding.template]
            matched_words = _words(text, spans[finding.start : finding.end])
            rank, reduction = self._rank(finding.template, matched_words)
            yield finding._asdict() | {
                "start": spans[finding.start, 0],
                "end": spans[finding.end - 1, 1],
                "license": template.license,
                "form": template.form,
                "rank": rank,
                "reduction": reduction,
                "exact": not finding.differences,
            }

    def _blocks(self, cues: list[int]) -> list[list[int]]:
        """Merge the search windows around keyword positions into blocks of bounded size."""
        blocks = []
        for position in cues:
            start = max(position - self._reach, 0)
            end = position + self._reach
            if blocks and end - blocks[-1][0] <= _REACHES_PER_BLOCK * self._reach:
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        return blocks

    def _savings(self, block: bytes) -> list[int]:
        baseline_size = len(self._plain.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in self._primed
        ]

    def _rank(self, template_index: int, words: list[str]) -> tuple[int, float]:
        """Return a template's rank and reduction on the match only, as other text biases both."""
        savings = zip(
            self._savings(_encode_block(words)), self._full_savings, strict=True
        )
        reductions = [saving / full_saving for saving, full_saving in savings]
        return (
            1 + sum(other > reductions[template_index] for other in reductions),
            reductions[template_index],
        )

    def _confirm(self, words: list[str], offset: int) -> Iterator[_Finding]:
        block_vocabulary = set(words)
        for index, max_edits in enumerate(self._max_edits):
            # Each missing template word costs an edit, so this prefilter has no false negatives.
            if len(self._vocabularies[index] - block_vocabulary) <= max_edits:
                for start, end, edits in find_alignments(
                    self._wordings[index], words, max_edits
                ):
                    yield _Finding(offset + start, offset + end, index, edits)

    def _without_overlaps(self, findings: list[_Finding]) -> Iterator[_Finding]:
        def sort_key(finding: _Finding) -> tuple[int, int]:
            score = len(self._wordings[finding.template]) - 2 * len(finding.differences)
            return -score, finding.template

        covered_positions = set()
        for finding in sorted(findings, key=sort_key):
            if covered_positions.isdisjoint(range(finding.start, finding.end)):
                covered_positions.update(range(finding.start, finding.end))
                yield finding


def _words(text: str, spans: np.ndarray) -> list[str]:
    return [text[start:end].lower() for start, end in spans.tolist()]


def _encode_block(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, raw_dict, write_content_size=False
    )
