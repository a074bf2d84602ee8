"""Per-document sketches of a shingle set: one-permutation MinHash with LSH banding, and a parity sketch."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from dockcast.llm.hashing import (
    hash_strings,
    hash_windows,
    mix,
    run_starts,
    sorted_distinct,
)

_SKETCH_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if the Jaccard similarity of their shingles is at least ``threshold``.

    Texts are split on ASCII whitespace, and only A-Z is lower-cased. A text with fewer than ``shingle_words``
    words forms a single shingle. The LSH false negative rate for a pair with similarity s is about
    ``(1 - s ** rows) ** bands``: with the defaults, 2 in 100,000 at 0.75 and 1 in 8 million at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0.5 <= self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                f"the threshold must be from 0.5 to 1 and all counts positive, got {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so boundary cases are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in the text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        word_hashes = hash_strings(text.lower().split())
        return sorted_distinct(
            hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)))
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""
        left_set = self.shingles(left)
        right_set = self.shingles(right)
        overlap, (numerator, denominator) = len(left_set & right_set), self.ratio
        return overlap > 0 and denominator * overlap >= numerator * (
            len(left_set) + len(right_set) - overlap
        )


class OnePermutationHasher:
    """One-permutation MinHash with optimal densification (Shrivastava, 2017).

    Each bin keeps its minimum hash. An empty bin probes the other bins in its own random order,
    which is fixed across documents, and copies the value of the first non-empty one.
    """

    def __init__(self, bands: int, rows: int) -> None:
        self._bands, self._bins = bands, bands * rows
        random_values = mix(np.arange(1, self._bins**2 + 1, dtype=np.uint64)).reshape(
            self._bins, self._bins
        )
        self._bin_keys = random_values[0].copy()
        self._probed_at = random_values.argsort(axis=1).astype(np.int32)
        np.fill_diagonal(self._probed_at, -1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one value per bin. ``hashes`` must be non-empty and sorted ascending."""
        bins = ((hashes >> 32) * self._bins >> 32).astype(np.intp)
        bin_starts = run_starts(bins)
        return hashes[bin_starts][self._probed_at[:, bins[bin_starts]].argmin(axis=1)]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket id per band of the signature."""
        return (
            mix(self.signature(hashes) ^ self._bin_keys)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit. Its length is a power of two that grows with the set.

    The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference,
    so it prunes pairs with no false negatives. XORing a sketch's two halves gives the same set's half-length sketch.
    """
    num_bits = max(1 << (_SKETCH_BITS_PER_SHINGLE * len(hashes) - 1).bit_length(), 64)
    flip_counts = np.bincount(
        (hashes & (num_bits - 1)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)
