"""Near-duplicate criteria, with the steps that sketch texts and verify candidate pairs."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finpanel.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, sketch
from finpanel.llm.texts import (
    distinct_per_row,
    build_exact_shingle_sets,
    build_hashed_shingle_sets,
    slice_batches,
    split_words,
)

Batches = Iterable[pa.RecordBatch]

_PAIR_TEXT_COLUMNS = ["left_text", "right_text"]


@dataclass(frozen=True)
class Similarity:
    """Texts are near-duplicates if their shingle sets' Jaccard similarity reaches ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than
    ``shingle_words`` is a single shingle. The LSH bands and the likelihood test each have a
    false-negative rate below ``risk`` at the threshold, and a lower one for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 128
    risk: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        if self._miss_chance(1) > self.risk:
            raise ValueError("this threshold needs more registers")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def band_registers(self) -> int:
        """The largest (most selective) band width with a false-negative rate within ``risk``."""
        widths = range(1, self.registers + 1)
        return max(width for width in widths if self._miss_chance(width) <= self.risk)

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's distinct shingle count and packed sketch registers."""
        shingles, row_ids = self._hashed_sets(texts)
        registers = sketch(shingles, row_ids, len(texts), self.registers)
        packed = pa.array([row.tobytes() for row in registers], pa.binary())
        return [np.bincount(row_ids, minlength=len(texts)), packed]

    def list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Explode each ``text`` into one row per hashed ``shingle``, with ``node`` and ``size``."""
        for batch in slice_batches(batches):
            shingles, row_ids = self._hashed_sets(batch["text"])
            nodes = batch.select(["node", "size"]).take(row_ids)
            yield nodes.append_column("shingle", pa.array(shingles.view(np.int64)))

    def keep_plausible(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs whose sketches pass the joint likelihood-ratio test."""
        for batch in filter(len, batches):
            likelihood = JointLikelihood(
                *(
                    self._unpack(batch[f"{side}_registers"])
                    for side in ("left", "right")
                ),
                *(batch[f"{side}_size"].to_numpy() for side in ("left", "right")),
            )
            plausible = likelihood.may_reach(self.threshold, self.risk)
            yield batch.select(["left", "right"]).filter(plausible)

    def keep_linked(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the pairs whose exact Jaccard similarity on unhashed shingles reaches the threshold."""
        numerator, denominator = self.ratio
        for batch in slice_batches(batches, texts=_PAIR_TEXT_COLUMNS):
            intersection, union = self._overlaps(
                *batch.select(_PAIR_TEXT_COLUMNS).columns
            )
            yield batch.drop_columns(_PAIR_TEXT_COLUMNS).filter(
                denominator * intersection >= numerator * union
            )

    def _miss_chance(self, band_registers: int) -> float:
        return (1 - self.threshold**band_registers) ** (
            self.registers // band_registers
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return build_hashed_shingle_sets(
            split_words(pc.ascii_lower(texts)), self.shingle_words
        )

    def _overlaps(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact sizes of each pair's intersection and union."""
        interleaved_indices = np.arange(2 * len(left)).reshape(2, -1).T.ravel()
        words = split_words(
            pc.ascii_lower(pa.concat_arrays([left, right]).take(interleaved_indices))
        )
        shingles, row_ids = build_exact_shingle_sets(words, self.shingle_words)
        pair_ids = row_ids // 2
        union = np.bincount(
            distinct_per_row(shingles, pair_ids)[1], minlength=len(left)
        )
        return np.bincount(pair_ids, minlength=len(left)) - union, union

    def _unpack(self, packed: pa.Array) -> np.ndarray:
        values = np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)), REGISTER_DTYPE
        )
        return values.reshape(-1, self.registers)
