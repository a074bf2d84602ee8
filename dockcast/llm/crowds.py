"""Split hot MinHash buckets by rehashing the shingles in which their members differ.

Templated documents share most of their shingles, so they collide in every band even when no pair meets the
similarity threshold. Nodes connected by such buckets form a *hot cluster* (the ``crowd`` column). The cluster's
*consensus* is the set of shingles present in most members, and a member's *deviation* is its symmetric
difference from the consensus. Two members have the same symmetric difference as their deviations, but unrelated
deviations barely overlap, so LSH banding on the deviations splits the cluster.

A member's *slack* is its share of the symmetric difference that the threshold allows. Banding would miss pairs
with enough slack to match despite dissimilar deviations. Those pairs are compared in *slack levels*, fallback
buckets that depend only on slack.

The cost is still superlinear in the cluster size, but subquadratic: for templated documents with edits at
arbitrary positions, doubling the document count roughly triples the work.

A *membership* row assigns a ``node`` of a ``component`` to a ``bucket``. A bucket costs one comparison per
(``hub``, ``spoke``) pair, where the two flags mark the sides of the comparison. Only *minority* nodes, those
outside the largest component (the ``stray`` column), can be hubs.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from dockcast.llm.components import connected_components
from dockcast.llm.hashing import mix
from dockcast.llm.minhash import OnePermutationHasher, SimilarityConfig
from dockcast.llm.tasks import map_rows
from dockcast.operators.joins import join_narrow_lookup, hint_narrow_lookup, salted_join
from dockcast.session import store_coalesced

# False-negative probability of banding the deviations, for a matching pair exactly at ``Banding.reach``.
_MISS_RATE = 1e-6
# A bucket with more hubs than this is considered hot.
_MAX_UNSPLIT_HUBS = 8
_BANDS_PER_PASS = 32
_PASS_COUNTS = sorted({round(2 ** (step / 2)) for step in range(21)})
_MAX_ROWS_PER_BAND = 16
# Maximum sample size per cluster, for minority and other members each. The sample is used only to estimate
# costs; every member is then banded.
_SAMPLE_SIZE = 128

# Cached manually because a ``functools.cache`` function cannot be pickled by value for executors.
_HASHER_CACHE: dict[int, OnePermutationHasher] = {}


def _get_hasher(rows_per_band: int) -> OnePermutationHasher:
    if rows_per_band not in _HASHER_CACHE:
        _HASHER_CACHE[rows_per_band] = OnePermutationHasher(
            _BANDS_PER_PASS, rows_per_band
        )
    return _HASHER_CACHE[rows_per_band]


class Banding(NamedTuple):
    """LSH banding parameters: ``passes`` independent permutations, split into bands of ``rows`` values each."""

    passes: int
    rows: int

    @property
    def bands(self) -> int:
        """Total number of bands, which is the number of buckets per member."""
        return self.passes * _BANDS_PER_PASS

    @property
    def reach(self) -> float:
        """Dice distance (symmetric difference over summed sizes) below which two sets almost certainly collide."""
        min_similarity = (
            (1 - _MISS_RATE ** (1 / self.bands)) ** (1 / self.rows)
            if self.passes
            else 1
        )
        return (1 - min_similarity) / (1 + min_similarity)

    def buckets(self, deviation: Sequence[int]) -> list[int]:
        """Return one bucket id per band, or an empty list for an empty set."""
        values = np.array(deviation, np.int64).view(np.uint64)
        permutations = (
            np.sort(mix(values + np.uint64(seed)))
            for seed in range(self.passes)
            if len(values)
        )
        return [
            bucket
            for hashes in permutations
            for bucket in _get_hasher(self.rows).buckets(hashes).tolist()
        ]


_PROBE_BANDING = Banding(passes=8, rows=1)


def choose_banding(sample: list[dict], num_members: int, num_minority: int) -> Banding:
    """Choose the banding that minimizes memberships plus comparisons. Larger clusters can justify longer bands."""
    is_minority, slack, sizes = (
        np.array([row[name] for row in sample]) for name in ("stray", "slack", "spread")
    )
    signatures = np.array(
        [row["probe"] or [i] * _PROBE_BANDING.bands for i, row in enumerate(sample)]
    )
    weights = np.where(
        is_minority,
        num_minority / max(is_minority.sum(), 1),
        (num_members - num_minority) / max((~is_minority).sum(), 1),
    )
    pair_weights = np.outer(weights * is_minority, weights)
    np.fill_diagonal(pair_weights, 0)
    match_counts = np.array(
        [(signatures == signature).sum(axis=1) for signature in signatures]
    )
    pair_slacks = np.add.outer(slack, slack)
    pair_sizes = np.add.outer(sizes, sizes)

    costs = {Banding(0, 1): pair_weights[pair_slacks >= 0].sum()}
    collisions = pair_weights
    for rows in range(1, _MAX_ROWS_PER_BAND + 1):
        collisions = (
            collisions
            * np.maximum(match_counts - rows + 1, 0)
            / (_PROBE_BANDING.bands - rows + 1)
        )
        for banding in (
            Banding(passes, rows)
            for passes in _PASS_COUNTS
            if passes * _BANDS_PER_PASS < num_minority
        ):
            fallback_cost = pair_weights[
                pair_slacks >= banding.reach * pair_sizes
            ].sum()
            costs[banding] = (
                banding.bands * (num_members + collisions.sum()) + fallback_cost
            )
    return min(costs, key=costs.get)


def _slack_level(slack: float) -> int:
    """Quantize slack on a monotonic, log-like scale so that even very long texts need few levels."""
    return math.floor(4 * math.asinh(slack / 4))


def find_candidate_buckets(memberships: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the buckets that could merge two components.

    Each row has the hub count (``hubs``), the smallest node (``first``) and the comparison count (``weight``).
    """
    buckets = memberships.groupBy("bucket", *extra_cols).agg(
        count_if("hub").alias("hubs"),
        F.min("node").alias("first"),
        (count_if("hub").cast("double") * count_if("spoke")).alias("weight"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    return store_coalesced(buckets.filter("divided AND weight > 0").drop("divided"))


def join_bucket_memberships(
    memberships: DataFrame, buckets: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter memberships to ``buckets`` from ``find_candidate_buckets``; an inner join adds the bucket columns."""
    return join_narrow_lookup(
        memberships, buckets, ["bucket"], how, spread_by=["node"], weights=buckets
    )


def find_hot_clusters(memberships: DataFrame, buckets: DataFrame) -> DataFrame | None:
    """Map each ``node`` in a hot candidate bucket to its cluster (``crowd``); return None if no bucket is hot."""
    hot_buckets = buckets.filter(col("hubs") > _MAX_UNSPLIT_HUBS)
    if hot_buckets.isEmpty():
        return None
    non_roots = connected_components(
        join_bucket_memberships(memberships, hot_buckets, "inner").select(
            "node", "first"
        )
    ).toDF("node", "crowd")
    return store_coalesced(
        non_roots.union(
            non_roots.select(col("crowd").alias("node"), "crowd").distinct()
        )
    )


def _compute_cluster_stats(members: DataFrame) -> DataFrame:
    """Compute each cluster's size (``weight``), ``main`` component, minority count (``strays``) and maximum slack."""
    per_component = members.groupBy("crowd", "component").agg(
        count("*").alias("held"), F.max("slack").alias("slack")
    )
    return per_component.groupBy("crowd").agg(
        F.sum("held").alias("weight"),
        F.max(struct("held", "component"))["component"].alias("main"),
        (F.sum("held") - F.max("held")).alias("strays"),
        F.max("slack").alias("most_slack"),
    )


def _compute_deviations(members: DataFrame, cluster_stats: DataFrame) -> DataFrame:
    """Compute each member's ``deviation``. A consensus is at most twice its cluster's mean shingle set size."""
    shingle_counts = (
        members.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    majority_shingles = join_narrow_lookup(
        shingle_counts,
        cluster_stats,
        ["crowd"],
        spread_by=["shingle"],
        weights=cluster_stats,
    ).filter("2 * count > weight")
    consensus = majority_shingles.groupBy("crowd").agg(
        collect_list("shingle").alias("consensus")
    )
    cluster_lookup = cluster_stats.join(consensus.hint("merge"), "crowd", "left")
    consensus_col = coalesce("consensus", array())
    return salted_join(
        members, cluster_lookup, ["crowd"], spread_by=["node"], weights=cluster_stats
    ).select(
        "crowd",
        "node",
        "component",
        (col("component") != col("main")).alias("stray"),
        "slack",
        concat(
            array_except("shingles", consensus_col),
            array_except(consensus_col, "shingles"),
        ).alias("deviation"),
    )


def _choose_cluster_bandings(
    deviations: DataFrame, cluster_stats: DataFrame
) -> DataFrame:
    """Choose each cluster's banding (``passes``, ``rows``) and compute its highest slack level (``top``)."""

    def compute_signature(
        cluster_id: int, is_minority: bool, slack: float, deviation: list[int]
    ) -> Iterator[tuple]:
        yield cluster_id, is_minority, slack, len(deviation), _PROBE_BANDING.buckets(
            deviation
        )

    def tune_banding(
        cluster_id: int,
        sample: list[dict],
        num_members: int,
        num_minority: int,
        max_slack: float,
    ) -> Iterator[tuple]:
        yield cluster_id, *choose_banding(
            sample, num_members, num_minority
        ), _slack_level(max_slack)

    sample_bins = deviations.groupBy(
        "crowd", "stray", pmod(xxhash64("node"), lit(_SAMPLE_SIZE))
    )
    sampled = sample_bins.agg(
        min_by(struct("slack", "deviation"), xxhash64("node", "slack")).alias("member")
    )
    schema = "crowd long, stray boolean, slack double, spread long, probe array<long>"
    signatures = map_rows(
        sampled.select("crowd", "stray", "member.*"), compute_signature, schema
    )
    samples = signatures.groupBy("crowd").agg(
        sort_array(collect_list(struct(*signatures.columns[1:]))).alias("sample")
    )
    samples_with_stats = samples.join(cluster_stats.hint("merge"), "crowd").select(
        "crowd", "sample", "weight", "strays", "most_slack"
    )
    return map_rows(
        samples_with_stats, tune_banding, "crowd long, passes int, rows int, top int"
    )


def _rebucket_members(members: DataFrame) -> DataFrame:
    """Assign every member to the band buckets and slack levels of its cluster."""

    def assign_buckets(
        member: dict,
        slack: float,
        deviation: list[int],
        passes: int,
        rows: int,
        max_level: int,
    ) -> Iterator[tuple]:
        banding = Banding(passes, rows)
        # A matching pair can fall outside ``banding.reach`` only if its two excess slacks sum to zero or more.
        excess_slack = slack - banding.reach * len(deviation)
        yield member, member["stray"], True, banding.buckets(deviation)
        yield member, False, True, [_slack_level(excess_slack)]
        if member["stray"]:
            yield member, True, False, list(
                range(_slack_level(-excess_slack), max_level + 1)
            )

    cluster_stats = store_coalesced(_compute_cluster_stats(members))
    deviations = store_coalesced(_compute_deviations(members, cluster_stats))
    bandings = store_coalesced(_choose_cluster_bandings(deviations, cluster_stats))
    with_banding = join_narrow_lookup(
        deviations, bandings, ["crowd"], spread_by=["node"], weights=cluster_stats
    )
    member = struct("crowd", "node", "component", "stray")
    assignments = map_rows(
        with_banding.select(member, "slack", "deviation", "passes", "rows", "top"),
        assign_buckets,
        "member struct<crowd: long, node: long, component: long, stray: boolean>, "
        "hub boolean, spoke boolean, buckets array<long>",
    )
    memberships = assignments.select(
        "member.*", "hub", "spoke", explode("buckets").alias("bucket")
    )
    return memberships.withColumn("bucket", xxhash64("crowd", "bucket"))


def split_hot_clusters(
    memberships: DataFrame,
    buckets: DataFrame,
    clusters: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``memberships`` with each hot cluster split into smaller buckets, where that reduces comparisons.

    ``members`` has one row per shingle set of a cluster's nodes: ``crowd``, ``node``, ``component``, the set's
    ``size``, and the subset of its ``shingles`` that also occur in another component.
    """
    numerator, denominator = similarity.ratio
    # Round the required overlap down so that pairs exactly at the threshold are kept.
    min_overlap = floor(2 * numerator * col("size") / (numerator + denominator))
    slack = (size("shingles") - min_overlap).cast("double")
    rebucketed = store_coalesced(
        _rebucket_members(store_coalesced(members.withColumn("slack", slack)))
    )
    is_hot = col("hubs") > _MAX_UNSPLIT_HUBS
    old_buckets = buckets.filter(is_hot).join(
        hint_narrow_lookup(clusters.toDF("first", "crowd")), "first"
    )
    new_buckets = find_candidate_buckets(rebucketed, "crowd")
    savings = old_buckets.select("crowd", "weight").union(
        new_buckets.select("crowd", -col("weight"))
    )
    should_split = (F.sum("weight") > 0).alias("moves")
    split_decisions = store_coalesced(
        savings.groupBy("crowd").agg(should_split, count("*").alias("weight"))
    )
    candidates = old_buckets.withColumn("moves", lit(False)).unionByName(
        new_buckets.withColumn("moves", lit(True))
    )
    selected = join_narrow_lookup(
        candidates,
        split_decisions,
        ["crowd", "moves"],
        "left_semi",
        spread_by=["bucket"],
    )
    final_buckets = store_coalesced(
        selected.select("bucket", "weight").union(
            buckets.filter(~is_hot).select("bucket", "weight")
        )
    )
    return join_bucket_memberships(
        memberships.unionByName(rebucketed.drop("crowd")), final_buckets
    )
