"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching the ids of each word."""

import os
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

SLICE_BYTES = 10 << 20

_MEMO_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 16
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_TRAILING_PUNCTUATION = b".,;:!?#$%&*"
_SPACING_PROBE = (
    "One of the two.\nIt's  in the\tend, \xe9 \N{COMBINING ACUTE ACCENT}x 12 3 !\r\n\n"
    " ( a ) \xa0 b; c? d! "
)


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shipped = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self._shipped.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    Most tokenizers encode a word independently of the whitespace or punctuation after it. For
    these, texts are split at those boundaries and each word's ids are kept in a bounded cache. If
    splitting changes the encoding of a probe string, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_SPACING_PROBE], pa.large_string())
        split_probe_ids = self._look_up_anew(
            _split_at_word_boundaries(probe)[0]
        ).flatten()
        self._may_cut = split_probe_ids.equals(self._look_up_anew(probe).flatten())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        encodings, word_indices, text_offsets = self._spell(texts)
        ids = encodings.take(word_indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        encodings, word_indices, text_offsets = self._spell(texts)
        end_offsets = np.cumsum(
            encodings.value_lengths().to_numpy()[word_indices], dtype=np.int64
        )
        return np.diff(np.append(0, end_offsets)[text_offsets])

    def _spell(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct word, the dictionary indices, and word offsets per text."""
        texts = texts.cast(pa.large_string())
        unsplit = texts, np.arange(len(texts) + 1)
        words, text_offsets = (
            _split_at_word_boundaries(texts) if self._may_cut else unsplit
        )
        words = words.dictionary_encode()
        return self._look_up(words.dictionary), words.indices.to_numpy(), text_offsets

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Keep the hash table small: build it on the input words and probe with the larger cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._look_up_anew(cache_misses)])
        encodings = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words are cached early, so evict the newest entries first.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return encodings

    def _look_up_anew(self, words: pa.Array) -> pa.ListArray:
        batch_ids = np.cumsum(pc.binary_length(words).to_numpy()) // _BYTES_PER_CALL
        encodings = []
        for batch in np.split(
            words.to_numpy(False), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            encoded = self._tokenizer.encode_batch_fast(
                batch.tolist(), add_special_tokens=False
            )
            encodings.append(pa.array([word.ids for word in encoded], self._ids.type))
        return pa.concat_arrays(encodings)


def _split_at_word_boundaries(
    texts: pa.LargeStringArray,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying; return the parts and the index of each text's first part.

    Splits occur before ASCII whitespace that follows a character known not to be whitespace, and
    before trailing punctuation that follows an ASCII letter.
    """
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = (content or pa.py_buffer(b""))[bounds[0] : bounds[-1]]
    codes = np.frombuffer(content, np.uint8)
    bounds = bounds - bounds[0]
    candidates = np.flatnonzero(codes < ord("A"))
    byte, prev1, prev2, prev3 = (
        codes.take(candidates - n, mode="clip") for n in range(4)
    )
    # In UTF-8, non-ASCII whitespace starts with the lead byte C2 or E1 to E3.
    after_space = (prev1 <= 0x20) | (prev2 == 0xC2) | _is_one_of(prev3, b"\xe1\xe2\xe3")
    after_letter = _is_one_of(prev1, ascii_letters.encode())
    is_split = np.zeros(len(codes) + 1, bool)
    is_split[candidates] = _is_one_of(byte, _WHITESPACE_BYTES) & ~after_space
    is_split[candidates[_is_one_of(byte, _TRAILING_PUNCTUATION) & after_letter]] = (
        is_split[bounds]
    ) = True
    splits = np.flatnonzero(is_split)
    parts = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), content
    )
    return parts, np.searchsorted(splits, bounds)


def _is_one_of(codes: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values)).take(codes)
