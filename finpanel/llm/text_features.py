"""Extract language-independent structural features from whole texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finpanel.llm.texts import (
    Words,
    distinct_per_row,
    build_hashed_shingle_sets,
    split_lines,
    split_words,
    mark_run_starts,
)

# ASCII character classes that are counted separately; all other bytes share one extra class.
_CHARACTER_CLASSES = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\r\n"),
    *(".", ",;:", "!?", "'\"", "-_", "()[]{}", "|", "#*$%&", "<>=+~^`", "/\\@"),
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                index
                for index, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_SHAPES = (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title)

FEATURE_COUNT = len(_CHARACTER_CLASSES) + 1 + len(_WORD_SHAPES) + 6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_COUNT`` features per text, each roughly in [0, 1].

    The features are the square roots of the character class, word shape and repetition ratios,
    followed by the log-scaled word count and mean word length. An empty text yields all zeros.
    """
    words = split_words(texts)
    lines = split_lines(texts)

    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    def duplicate_ratio(parts: Words) -> np.ndarray:
        n_distinct = sum_per_text(distinct_per_row(parts.ids, parts.rows)[1])
        return _safe_ratio(
            sum_per_text(parts.rows) - n_distinct, sum_per_text(parts.rows)
        )

    def word_mean(vocabulary_values: pa.Array) -> np.ndarray:
        values = vocabulary_values.to_numpy(zero_copy_only=False)[words.ids]
        return _safe_ratio(sum_per_text(words.rows, values), n_words)

    n_words = sum_per_text(words.rows)
    n_trigrams = np.maximum(n_words - 2, n_words > 0)
    repeats_previous = ~(mark_run_starts(words.ids) | mark_run_starts(words.rows))
    ratios = [
        *_character_class_ratios(texts).T,
        *(word_mean(has_shape(words.vocabulary)) for has_shape in _WORD_SHAPES),
        duplicate_ratio(words),
        duplicate_ratio(lines),
        _safe_ratio(sum_per_text(words.rows, repeats_previous), n_words),
        _safe_ratio(
            n_trigrams - sum_per_text(build_hashed_shingle_sets(words, 3)[1]),
            n_trigrams,
        ),
    ]
    lengths = [
        np.log1p(n_words) / 10,
        np.log1p(word_mean(pc.utf8_length(words.vocabulary))) / 3,
    ]
    return np.column_stack([*np.sqrt(ratios), *lengths])


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_lengths = pc.binary_length(texts).to_numpy()
    n_classes = len(_CHARACTER_CLASSES) + 1
    content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, byte_lengths)
    bin_indices += _BYTE_TO_CLASS[np.frombuffer(content, np.uint8)]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return _safe_ratio(counts, byte_lengths[:, None])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
