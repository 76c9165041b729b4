"""Reject documents whose text statistics are outliers for their language and source.

Implemented entirely in Spark SQL. Texts are read once and never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from finpanel.llm.distributions import chi_squared_quantile
from finpanel.llm.robust_distance import add_robust_distance
from finpanel.session import pin_as_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Each feature has a transform that makes it roughly normal for prose, and a standard deviation
# floor. Differences on the scale of the floor are harmless even in a very uniform source.
_FEATURE_TRANSFORMS = {
    "word_length": ("log1p(word_chars / greatest(n_words, 1))", 0.08),
    "symbol_density": ("asinh(sqrt(n_symbols / greatest(n_words, 1)))", 0.08),
    "capital_share": ("sqrt(n_capitals / greatest(word_chars, 1))", 0.08),
    "dup_line_share": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.2),
    "repeat_share": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.2),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the following counts over each full text.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts characters in ``#*$%&|<>`` and ``n_capitals`` uppercase letters.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram. All are 0 for null or empty text.
    """
    tokenized = docs.selectExpr(
        "doc_id", "lang", "source", "coalesce(text, '') AS text"
    ).selectExpr(
        "*",
        f"regexp_extract_all(text, r'{_WORD_PATTERN}', 0) AS words",
        rf"filter(split(text, r'\n'), line -> line RLIKE r'{_WORD_PATTERN}') AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, r'{_SYMBOL_PATTERN}')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "n_repeat_words",
    }
    return _count_repeat_words(tokenized).selectExpr(
        "doc_id",
        "lang",
        "source",
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 0.999,
) -> DataFrame:
    """Return ``compute_text_statistics`` plus ``base_failed``, ``squared_distance`` and ``kept``.

    A document fails the base rules if it is too short (including null or empty text) or too
    repetitive. The remaining documents are fitted per language and source, null keys included, and
    are kept if they lie in the ellipsoid containing a ``coverage`` fraction of normal data. Small
    groups fall back to the corpus-wide fit. If the corpus is too small to fit, only the base rules
    apply. Duplicate rows are evaluated and counted individually. Empty input gives empty output.
    """
    failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    statistics = pin_as_table(compute_text_statistics(docs)).withColumn(
        "base_failed", expr(failed_sql)
    )
    feature_columns = {
        name: expr(sql) for name, (sql, _) in _FEATURE_TRANSFORMS.items()
    }
    std_floors = {name: floor for name, (_, floor) in _FEATURE_TRANSFORMS.items()}
    distances = add_robust_distance(
        statistics.withColumns(feature_columns),
        ["lang", "source"],
        std_floors,
        "NOT base_failed",
    )
    threshold = chi_squared_quantile(coverage, len(std_floors))
    is_kept = expr(
        f"NOT base_failed AND coalesce(squared_distance <= {threshold}D, true)"
    )
    return distances.drop(*std_floors).withColumn("kept", is_kept)


def _count_repeat_words(tokenized: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting the trigrams within each row, in O(n log n).

    Trigrams are first sorted as longs, with a hash in the high bits and the position in the low
    bits. Only those with a duplicate hash are then sorted by text, which makes the count exact.
    """
    trigram = "words[start], words[start + 1], words[start + 2]"
    sorted_hashes = f"""IF(size(words) < 3, array(), sort_array(transform(
        sequence(0, size(words) - 3), start -> shiftleft(bigint(hash({trigram})), 32) + start)))"""
    candidates = f"transform({_adjacent_duplicates_sql('hashed', 'shiftright({}, 32)')}, key -> int(key & 4294967295L))"
    sorted_trigrams = f"""sort_array(transform(
        {candidates}, start -> named_struct('run', concat_ws(' ', {trigram}), 'start', start)))"""
    starts = f"sort_array({_adjacent_duplicates_sql('worded', '{}.run')}.start)"
    newly_covered = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    return (
        tokenized.withColumn("hashed", expr(sorted_hashes))
        .withColumn("worded", expr(sorted_trigrams))
        .withColumn("starts", expr(starts))
        .withColumn(
            "n_repeat_words", expr(f"aggregate({newly_covered}, 0, (a, b) -> a + b)")
        )
    )


def _adjacent_duplicates_sql(sorted_array: str, key_template: str) -> str:
    """Return SQL for the elements of a sorted array that share a key with an adjacent element."""
    prev_key, next_key = (
        key_template.format(f"get({sorted_array}, i {offset})")
        for offset in ("- 1", "+ 1")
    )
    item_key = key_template.format("item")
    return f"filter({sorted_array}, (item, i) -> {item_key} = {prev_key} OR {item_key} = {next_key})"
