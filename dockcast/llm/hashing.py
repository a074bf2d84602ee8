"""Vectorized 64-bit hashing that is deterministic across processes."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudo-random permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_strings(strings: Iterable[str | bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. The result is empty if the input is shorter than ``width``."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * ODD_MULTIPLIER + hashes[offset : offset + num_windows]
    return mix(combined)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
