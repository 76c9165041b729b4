"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from finpanel.operators.reshape import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tä", "ro", "vé", "pi", "da", "hu", "ge"]

# Names that the operators use for their own intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "doc",
        "kept",
        "score",
        "size",
        "node",
        "count",
        "name",
        "label",
        "copy",
        "rate",
    ),
    *(
        "draw",
        "words",
        "spans",
        "length",
        "offset",
        "document",
        "Component_ID",
        "a.b",
        "c`d",
    ),
]


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count, seed):
    """Generate random text with ten words per sentence and five sentences per line."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "."
        for i in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def corpus(spark, rows):
    """Create a documents DataFrame from row tuples or from texts, which get IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (i, row, "en", "web")
        for i, row in enumerate(rows)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


LONG_TEXT = generate_text(60_000, "long")

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\v\f\r", "en", None),
    (4, generate_text(80, "repeated"), "en", "web"),
    (4, generate_text(80, "repeated"), "en", "web"),
    (5, generate_text(80, "first under one id"), "de", "web"),
    (5, generate_text(80, "second under one id"), "de", "web"),
    (None, generate_text(80, "repeated"), "en", "books"),
    (None, "one", None, "books"),
    (-(2**63), "\U0001f3ed\N{NO-BREAK SPACE}É \N{EM SPACE} x\x00y", "fr", "books"),
    (2**63 - 1, LONG_TEXT, "en", "books"),
]


def make_edge_case_corpus(spark):
    """Create the edge-case corpus, with extra columns that could collide with an operator's own."""
    extra_columns = (lit(name).alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    return corpus(spark, EDGE_CASE_ROWS).select("*", *extra_columns)


def preserves_extra_columns(df, but=()):
    """Return whether the extra columns of ``make_edge_case_corpus`` are unchanged.

    Columns listed in ``but`` are not checked.
    """
    table = df.toArrow()
    return all(
        set(table[name].to_pylist()) == {name}
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in but
    )
