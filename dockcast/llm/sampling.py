"""Deterministic sampling that each task can compute independently from a seed."""

import numpy as np

from dockcast.llm.hashing import mix

_FEISTEL_ROUNDS = 6


def multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for ``sample_size`` items drawn without replacement from a population of any size.

    Items are independently added to or removed from the sample until it has the requested size. All items
    have the same probability, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(counts)
    while deficit := sample_size - int(sampled.sum()):
        pool = counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def shard_quotas(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the quota allocated to all earlier shards and the quota allocated to this shard.

    Shards are the leaves of a binary tree in which each node splits its quotas between its children with
    one multivariate hypergeometric draw. Shard sizes differ by at most one. A node's draw depends only on
    the seed and its range, so each shard can traverse its own path independently and get consistent results.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_quotas = multivariate_hypergeometric(
            quotas, left_size, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute_indexes(indexes: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudo-random permutation of ``range(size)`` selected by its key.

    Uses a Feistel network with cycle walking: it is reapplied to any value outside ``range(size)``.
    """
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    values = indexes.astype(np.uint64)
    pending = np.ones(len(indexes), bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & mask
        round_key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            round_key = mix(round_key + 1)
            left, right = right, left ^ mix(right ^ round_key) & mask
        values[pending] = left << half_bits | right
        pending = values >= size
    return values.astype(np.int64)
