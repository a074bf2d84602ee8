"""Near-duplicate detection with banded MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into one *node*, identified by their smallest id.
2. Each node is assigned to one bucket per band. A bucket's nodes are paired only with its centre.
3. Candidate pairs are verified on their full shingle sets and merged into connected components.
4. A star misses an edge between two nodes that are not both linked to its centre. So each *outlier* (the
   ``stray`` column), a node outside its bucket's main component, becomes the centre of its own star.
5. A bucket with many outliers is first split by a second round of banding, on how its nodes deviate from their
   majority shingles (see ``crowds``). This separates a matching pair with probability at most about 1e-6.

Three exact bounds limit the number and size of the outliers' stars. An outlier that shares too few shingles
with all other components combined is pruned, which handles documents that only share boilerplate in linear
time. The remaining edges are emitted only if they pass the set size and parity sketch filters.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from dockcast.llm.components import connected_components
from dockcast.llm.corpus import (
    KEY_TYPE,
    doc_id,
    doc_key,
    filter_by_ids,
    text_bytes,
    exclude_by_keys,
)
from dockcast.llm.crowds import (
    find_hot_clusters,
    find_candidate_buckets,
    join_bucket_memberships,
    split_hot_clusters,
)
from dockcast.llm.minhash import OnePermutationHasher, SimilarityConfig, parity_sketch
from dockcast.llm.tasks import map_partitions, map_rows
from dockcast.operators.joins import (
    compute_key_weights,
    join_narrow_lookup,
    hint_narrow_lookup,
    salted_join,
)
from dockcast.session import store, store_coalesced


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, digest, LSH buckets and parity sketch of each row's shingle set.

    Rows with no id or no shingles cannot be matched, so only their size is populated.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = OnePermutationHasher(similarity.bands, similarity.rows)
        for doc, text in rows:
            hashes = similarity.shingle_hashes(text)
            if len(hashes) and doc["doc_id"] is not None:
                yield doc, len(hashes), xxh3_128_digest(hashes), hasher.buckets(
                    hashes
                ), parity_sketch(hashes)
            else:
                yield doc, len(hashes), None, None, None

    schema = f"doc {KEY_TYPE}, size long, digest binary, buckets array<long>, sketch array<long>"
    return map_partitions(docs.select(doc_key(), text_bytes()), hash_partition, schema)


def _shared_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return the memberships of buckets with two or more nodes, with the bucket size as ``weight``."""
    memberships = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = store_coalesced(
        compute_key_weights(memberships, ["bucket"]).filter(col("weight") > 1)
    )
    return join_narrow_lookup(
        memberships,
        shared_buckets,
        ["bucket"],
        spread_by=["node"],
        weights=shared_buckets,
    ).distinct()


def _passes_size_filter(
    left_size: Column, right_size: Column, similarity: SimilarityConfig
) -> Column:
    numerator, denominator = similarity.ratio
    return denominator * least(left_size, right_size) >= numerator * greatest(
        left_size, right_size
    )


def _passes_sketch_filter(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Check that the Hamming distance between two nodes' sketches is small enough for a match.

    For pairs that pass the size filter, sketch lengths differ by at most a factor of two.
    """

    def fold_to_match(sketch: Column, other: Column) -> Column:
        half = size(other)
        folded = zip_with(
            F.slice(sketch, 1, half),
            F.slice(sketch, half + 1, half),
            lambda a, b: a.bitwiseXOR(b),
        )
        return when(size(sketch) > half, folded).otherwise(sketch)

    left_sketch = fold_to_match(left["sketch"], right["sketch"])
    right_sketch = fold_to_match(right["sketch"], left["sketch"])
    bit_diffs = zip_with(
        left_sketch, right_sketch, lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    distance = aggregate(bit_diffs, lit(0).cast("long"), lambda acc, x: acc + x)
    numerator, denominator = similarity.ratio
    return (denominator + numerator) * distance <= (denominator - numerator) * (
        left["size"] + right["size"]
    )


def _with_bucket_centres(memberships: DataFrame) -> DataFrame:
    """Add the bucket's ``centre`` to each membership and drop the centre's own row.

    The centre is the node with the largest total bucket size, which makes it the most representative.
    """
    scored = memberships.withColumn(
        "company", F.sum("weight").over(Window.partitionBy("node"))
    )
    centre = F.max(struct("company", "node", "size")).alias("centre")
    centres = store_coalesced(scored.groupBy("bucket", "weight").agg(centre))
    joined = join_narrow_lookup(
        memberships,
        centres.drop("weight"),
        ["bucket"],
        spread_by=["node"],
        weights=centres,
    )
    return joined.filter(col("node") != col("centre.node"))


def _verify_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``centre``) edges whose full shingle sets meet the similarity threshold."""

    def verify_pair(
        node: int, centre: int, text: bytes, centre_text: bytes
    ) -> Iterator[tuple]:
        if similarity.links(text, centre_text):
            yield node, centre

    edges = store_coalesced(edges.distinct())
    with_text = edges.join(texts.hint("merge"), "node")
    degrees = compute_key_weights(edges, ["centre"])
    pairs = salted_join(
        with_text,
        texts.toDF("centre", "centre_text"),
        ["centre"],
        spread_by=["node"],
        weights=degrees,
    )
    return map_rows(
        pairs.select("node", "centre", "text", "centre_text"),
        verify_pair,
        "node long, centre long",
    )


def _unresolved_memberships(spokes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the memberships of buckets that still span multiple components.

    ``stray`` flags nodes outside the bucket's main component, and ``least_size`` is the bucket's minimum set size.
    """
    component = coalesce("component", "node").alias("component")
    memberships = spokes.join(hint_narrow_lookup(components), "node", "left").select(
        "bucket", "node", "size", component
    )
    component_stats = memberships.groupBy("bucket", "component").agg(
        count("*").alias("weight"), F.min("size").alias("size")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        F.min("size").alias("least_size"),
        F.sum("weight").alias("weight"),
        count("*").alias("components"),
    )
    unresolved = store_coalesced(buckets.filter(col("components") > 1))
    joined = join_narrow_lookup(
        memberships, unresolved, ["bucket"], spread_by=["node"], weights=unresolved
    )
    return joined.select(
        *memberships.columns,
        "least_size",
        "weight",
        (col("component") != col("main")).alias("stray"),
    )


def _build_shingle_sets(
    memberships: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for each text of each member node. ``stray`` flags nodes that are outliers in any bucket."""

    def shingle_text(
        node: int, component: int, is_outlier: bool, text: bytes
    ) -> Iterator[tuple]:
        hashes = similarity.shingle_hashes(text)
        yield node, component, is_outlier, len(hashes), hashes.view(np.int64)

    nodes = (
        memberships.groupBy("node")
        .agg(F.min("component"), bool_or("stray"))
        .join(texts.hint("merge"), "node")
    )
    return map_rows(
        nodes,
        shingle_text,
        "node long, component long, stray boolean, size long, shingles array<long>",
    )


def _find_cross_component_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return the outliers' shingles that occur in two or more components, with their frequency as ``weight``."""
    shingles = shingle_sets.select(
        "component", "stray", explode("shingles").alias("shingle")
    )
    is_cross_component = (F.min("component") < F.max("component")) & bool_or("stray")
    shingle_stats = shingles.groupBy("shingle").agg(
        is_cross_component.alias("is_foreign"), count("*").alias("weight")
    )
    return shingle_stats.filter("is_foreign").drop("is_foreign")


def _filter_cross_component_shingles(
    shingle_sets: DataFrame, cross_shingles: DataFrame
) -> DataFrame:
    """Explode each set into one row per cross-component ``shingle``."""
    shingles = shingle_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    return join_narrow_lookup(
        shingles,
        cross_shingles,
        ["shingle"],
        "left_semi",
        spread_by=["node"],
        weights=cross_shingles,
    )


def _prune_memberships(
    memberships: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the memberships that could still link two components, and their buckets, after splitting hot clusters."""
    shingle_sets = store_coalesced(_build_shingle_sets(memberships, texts, similarity))
    cross_shingles = store_coalesced(_find_cross_component_shingles(shingle_sets))
    counts = (
        _filter_cross_component_shingles(shingle_sets.filter("stray"), cross_shingles)
        .groupBy("node")
        .agg(count("*").alias("foreign"))
    )
    numerator, denominator = similarity.ratio
    partner_size = greatest("least_size", "foreign")
    has_min_overlap = (denominator + numerator) * col("foreign") >= numerator * (
        col("size") + partner_size
    )
    candidates = store_coalesced(
        memberships.join(counts.hint("merge"), "node", "left")
        .filter(~col("stray") | has_min_overlap)
        .select(
            "bucket",
            "node",
            "component",
            "stray",
            col("stray").alias("hub"),
            lit(True).alias("spoke"),
        )
    )
    buckets = find_candidate_buckets(candidates)
    hot_clusters = find_hot_clusters(candidates, buckets)
    if hot_clusters is None:
        return candidates, buckets
    hot_sets = shingle_sets.join(hint_narrow_lookup(hot_clusters), "node").withColumn(
        "set", xxhash64("shingles")
    )
    per_set = _filter_cross_component_shingles(hot_sets, cross_shingles).groupBy(
        "crowd", "node", "component", "set", "size"
    )
    members = per_set.agg(collect_list("shingle").alias("shingles"))
    rebucketed = store_coalesced(
        split_hot_clusters(candidates, buckets, hot_clusters, members, similarity)
    )
    return rebucketed, find_candidate_buckets(rebucketed)


def _build_candidate_edges(
    memberships: DataFrame,
    buckets: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build a star around each hub in ``buckets``, keeping only edges that pass the size and sketch filters."""
    sketches = nodes.groupBy("node").agg(
        collect_set(struct("size", "sketch")).alias("sketches")
    )
    with_sketches = (
        join_bucket_memberships(memberships, buckets)
        .join(sketches.hint("merge"), "node")
        .select("*", inline("sketches"))
    )
    member_struct = struct("node", "component", "stray", "size", "sketch").alias(
        "member"
    )
    members = store_coalesced(
        with_sketches.select("bucket", "node", "hub", "spoke", member_struct)
    )

    member, centre = col("member"), col("centre")
    centres = members.filter("hub").select("bucket", member.alias("centre"))
    pairs = salted_join(
        members.filter("spoke"),
        centres,
        ["bucket"],
        spread_by=["node"],
        weights=buckets,
    )
    is_eligible = ~member["stray"] | (member["component"] > centre["component"])
    should_compare = is_eligible & _passes_size_filter(
        member["size"], centre["size"], similarity
    )
    is_candidate = when(
        should_compare, _passes_sketch_filter(member, centre, similarity)
    )
    return pairs.filter(is_candidate).select("node", centre["node"].alias("centre"))


def _assign_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is connected to a node with a smaller id."""
    memberships = store_coalesced(_shared_bucket_memberships(nodes))
    candidate_docs = filter_by_ids(docs, memberships.select("node"))
    texts = store_coalesced(
        candidate_docs.select(doc_id(), text_bytes()).toDF("node", "text").distinct()
    )
    spokes = store_coalesced(_with_bucket_centres(memberships))
    edges = spokes.filter(
        _passes_size_filter(col("size"), col("centre.size"), similarity)
    )
    verified_edges = _verify_edges(
        edges.select("node", col("centre.node").alias("centre")), texts, similarity
    )
    components = connected_components(verified_edges)
    unresolved = store_coalesced(
        _unresolved_memberships(spokes.filter("weight > 2"), components)
    )
    candidates, buckets = _prune_memberships(unresolved, texts, similarity)
    missed_edges = _verify_edges(
        _build_candidate_edges(candidates, buckets, nodes, similarity),
        texts,
        similarity,
    )
    return connected_components(components.union(missed_edges))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark one per component to keep.

    Returns one row per input row: ``doc`` (its key), ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The component id is the smallest document id in the component, and that document is kept. A text that
    is null or has no words matches nothing. A row with a null id also matches nothing and is kept with a
    null component. Rows with the same id and text get the same result, and different texts with the same
    id share their edges.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    signatures = store(_compute_signatures(docs, similarity)).withColumn(
        "doc_id", col("doc.doc_id")
    )
    matchable = signatures.filter(col("digest").isNotNull())
    digests = matchable.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("weight")
    )
    duplicate_digests = store_coalesced(digests.filter(col("weight") > 1))
    exact_matches = join_narrow_lookup(
        matchable.select("doc", "doc_id", "digest"),
        duplicate_digests,
        ["digest"],
        weights=duplicate_digests,
    )
    non_canonical = exact_matches.filter(col("doc_id") != col("first_id"))
    duplicates = store_coalesced(
        non_canonical.select("doc", col("first_id").alias("node")).distinct()
    )
    canonical_ids = hint_narrow_lookup(duplicates)
    nodes = matchable.join(canonical_ids, "doc", "left_anti").withColumnRenamed(
        "doc_id", "node"
    )
    components = _assign_components(docs, nodes, similarity)

    with_nodes = signatures.join(canonical_ids, "doc", "left").withColumn(
        "node", coalesce("node", "doc_id")
    )
    with_components = join_narrow_lookup(
        with_nodes,
        components,
        ["node"],
        "left",
        spread_by=["doc"],
        weights=compute_key_weights(duplicates, ["node"]),
    )
    component = coalesce("component", "node")
    return with_components.select(
        "doc",
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return exclude_by_keys(
        docs, find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc")
    )
