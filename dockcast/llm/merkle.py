"""Merkle tree manifest of a corpus, used to verify later copies row by row.

Each row is a leaf. The leaves of each source, ordered by id, form a tree with a fan-out of 16. The roots of these
trees (*subroots*) form the top tree in the same way. All digests are hex-encoded SHA-256.

*Folding* a leaf recomputes the root with that leaf in place of the recorded one. Each parent caches its hash
state before every child slot. Folding resumes from that state with the replacement and its right siblings,
so the left siblings are never rehashed.

The tree is built bottom-up and proof paths are propagated top-down, one level at a time. Neither step has more
than 16 rows per key, so large sources do not cause skew.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from dockcast.llm.corpus import doc_id
from dockcast.llm.tasks import map_partitions
from dockcast.operators.joins import lookup_join, salted_join
from dockcast.operators.numbering import with_row_index
from dockcast.session import store
from dockcast.stores.versions import VersionedFolder

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SLOT_BITS = 4
_FAN_OUT = 1 << _SLOT_BITS
_DIGEST_LENGTH = 64
# Sentinel id for the top tree; source trees are numbered from 0 in source order.
_TOP_TREE = -1
_VERIFICATION_SCHEMA = "doc_id long, leaf string, subroot string, proof array<struct<slot: int, siblings: string>>, folded_root string"


class ParentNode:
    """An internal node holding its concatenated child digests and the cached hash state before each slot."""

    def __init__(self, children: bytes) -> None:
        self._children = children
        self._states = []
        state = hashlib.sha256()
        for start in range(0, len(children), _DIGEST_LENGTH):
            self._states.append(state.copy())
            state.update(children[start : start + _DIGEST_LENGTH])
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """Compute this node's digest with ``replacement`` substituted for the child in ``slot``."""
        state = self._states[slot].copy()
        state.update(
            replacement.encode() + self._children[(slot + 1) * _DIGEST_LENGTH :]
        )
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated digests of all children except the one in ``slot``, left to right."""
        return (
            self._children[: slot * _DIGEST_LENGTH]
            + self._children[(slot + 1) * _DIGEST_LENGTH :]
        )


def _leaf_digest(columns: Sequence[str]) -> Column:
    """Hash the columns, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in columns]
    fields = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*fields), 256).alias("digest")


def _tree_height(num_leaves: int) -> int:
    """Return the number of parent levels in a tree with ``num_leaves`` leaves."""
    return -(-max(num_leaves - 1, 0).bit_length() // _SLOT_BITS)


def _index_leaves(
    docs: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their ``tree``, ``index`` in it and tree ``width``, and a one-row-per-source table."""
    # Wrap in a struct so that a null source is a valid join key and sorts first.
    source = struct(col("source").cast("string")).alias("source")
    # Break ties by input partition id so that heavily duplicated rows still spread across tasks.
    hashed = store(
        docs.select(
            source,
            doc_id(),
            _leaf_digest(columns),
            spark_partition_id().alias("origin"),
        )
    )
    leaves = with_row_index(hashed.orderBy(*hashed.columns), "index")
    source_ranges = leaves.groupBy("source").agg(
        F.min("index").alias("first"), count("*").alias("width")
    )
    sources = with_row_index(source_ranges.orderBy("first"), "tree")
    joined = lookup_join(leaves, sources, ["source"], spread_by=["index"])
    return (
        joined.select(
            "doc_id",
            "digest",
            "tree",
            (col("index") - col("first")).alias("index"),
            "width",
        ),
        sources,
    )


def _assign_parent_slots(
    nodes: DataFrame, level: int, num_sources: int, top_level: int
) -> DataFrame:
    """Add each node's ``parent`` and ``slot``. Subroots attach to the top tree, and the root has no parent."""

    def get_parent_slot(
        tree: Column, parent_level: int, index: Column, width: Column
    ) -> Column:
        parent = struct(
            lit(parent_level).alias("level"),
            tree.cast("long").alias("tree"),
            shiftright(index, _SLOT_BITS).alias("index"),
            shiftright(width.cast("long") + (_FAN_OUT - 1), _SLOT_BITS).alias("width"),
        )
        return when(
            width > 1,
            struct(
                parent.alias("parent"), (index % _FAN_OUT).cast("int").alias("slot")
            ),
        )

    tree = col("tree")
    top_tree_slot = when(
        tree != _TOP_TREE,
        get_parent_slot(lit(_TOP_TREE), top_level, tree, lit(num_sources)),
    )
    parent_slot = coalesce(
        get_parent_slot(tree, level + 1, col("index"), col("width")), top_tree_slot
    )
    return nodes.withColumns(
        {name: parent_slot[name] for name in ("parent", "slot")}
    ).drop("tree", "index", "width")


def _build_parents(nodes: DataFrame) -> DataFrame:
    children = array_join(
        sort_array(collect_list(struct("slot", "digest")))["digest"], ""
    )
    parents = nodes.groupBy(col("parent").alias("node")).agg(children.alias("children"))
    return parents.select("*", sha2("children", 256).alias("digest"), "node.*")


def _with_paths(parents: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Add each parent's ``path``: its own child digests, followed by its ancestors' from ``ancestor_paths``."""
    in_source = (col("node.tree") != _TOP_TREE).alias("in_source")
    step = array(
        struct(col("children").cast("binary").alias("children"), "slot", in_source)
    )
    joined = parents.join(
        ancestor_paths.toDF("parent", "onward").hint("merge"), "parent", "left"
    )
    # In a single-leaf tree the leaf has no parent, so its path is null.
    return joined.withColumn(
        "path", when(col("node").isNotNull(), concat(step, coalesce("onward", array())))
    )


def _fold_proof_paths(runs: Iterator[tuple]) -> Iterator[tuple]:
    """Recompute the root for each claimed leaf. Sibling groups arrive in tree order, so cached parents get reused."""
    get_cached_parent = lru_cache(maxsize=4096)(ParentNode)
    for claims, path in runs:
        ancestors = [(get_cached_parent(step["children"]), step) for step in path or ()]
        for claim in claims:
            slot = claim["slot"]
            subroot = claim["digest"]
            folded_digest = claim["claimed"]
            proof = []
            for parent, step in ancestors:
                proof.append((slot, parent.siblings(slot)))
                folded_digest = folded_digest and parent.fold(slot, folded_digest)
                slot = step["slot"]
                subroot = parent.digest if step["in_source"] else subroot
            yield claim["doc_id"], claim["digest"], subroot, proof, folded_digest


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree over the ``columns`` of a corpus. Each row of ``leaves`` and ``parents`` references its parent.

    ``root`` is the only digest that must be stored securely. It is None for an empty corpus.
    """

    root: str | None
    height: int
    columns: Sequence[str]
    leaves: DataFrame
    parents: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
    ) -> "Manifest":
        """Build a manifest of all rows. Texts are read once, in full, and never shuffled; other columns are ignored.

        Null and empty values hash differently in every column. A null source is treated as a separate source.
        Null sources and ids sort first. Rows sharing an id are ordered by digest, and duplicates each get a leaf.
        """
        leaves, sources = _index_leaves(docs, columns)
        num_sources, max_width = sources.agg(count("*"), F.max("width")).first()
        top_level = _tree_height(max_width or 0) + 1
        height = top_level - 1 + _tree_height(num_sources)
        levels = [store(_assign_parent_slots(leaves, 0, num_sources, top_level))]
        for level in range(1, max(height, 1) + 1):
            # Subroots can come from any lower level, because smaller sources have shallower trees.
            child_levels = levels if level == top_level else levels[-1:]
            children = reduce(
                DataFrame.union,
                (nodes.select("parent", "slot", "digest") for nodes in child_levels),
            )
            parents = _build_parents(children.filter(col("parent.level") == level))
            levels.append(
                store(_assign_parent_slots(parents, level, num_sources, top_level))
            )
        root = levels[height].agg(F.min("digest")).first()[0]
        return cls(
            root, height, columns, levels[0], reduce(DataFrame.union, levels[1:])
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load the latest manifest version from ``folder``."""
        versions = VersionedFolder(spark, folder)
        version = versions.latest()
        tables = {
            name: spark.read.parquet(f"{versions.path(version)}/{name}")
            for name in ("leaves", "parents")
        }
        return cls(**versions.manifest(version), **tables)

    def save(self, folder: str) -> None:
        """Atomically publish the manifest as the next version in ``folder``."""
        versions = VersionedFolder(self.leaves.sparkSession, folder)
        with versions.publish(
            {"root": self.root, "height": self.height, "columns": self.columns}
        ) as version:
            self.leaves.write.parquet(f"{versions.path(version)}/leaves")
            self.parents.write.parquet(f"{versions.path(version)}/parents")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each recorded row by recomputing the root from its current contents in ``docs``.

        Returns ``doc_id``, the recorded ``leaf``, ``subroot`` and ``root``, the ``proof`` (slot and siblings per
        level), ``folded_root``, and ``verified`` (whether it equals the root). Deleted rows have a null folded root.
        Among rows with a duplicate or null id, an unchanged row verifies itself and its exact duplicates, and the
        rest are folded with the smallest new digest for that id. Use ``unlisted`` to find added rows.
        """
        leaves = salted_join(
            self.leaves, self._changes(docs), ["digest"], "left", spread_by=["parent"]
        )
        claimed = (
            when(col("changed"), col("claimed"))
            .otherwise(col("digest"))
            .alias("claimed")
        )
        claims = collect_list(struct("doc_id", "slot", "digest", claimed)).alias(
            "claims"
        )
        sibling_groups = leaves.groupBy(col("parent").alias("node")).agg(claims)
        with_paths = _with_paths(
            sibling_groups.join(self.parents.hint("merge"), "node", "left"),
            self._upper_paths(),
        )
        results = map_partitions(
            with_paths.select("claims", "path"), _fold_proof_paths, _VERIFICATION_SCHEMA
        )
        root = lit(self.root).cast("string")
        return results.withColumns(
            {"root": root, "verified": col("folded_root").eqNullSafe(root)}
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``digest`` of rows missing from the manifest, i.e. changed or added."""
        current = docs.select(doc_id(), _leaf_digest(self.columns)).distinct()
        return current.join(
            self.leaves.select("digest").distinct().hint("merge"), "digest", "left_anti"
        )

    def _changes(self, docs: DataFrame) -> DataFrame:
        """Return each recorded ``digest`` missing from ``docs``, with the new digest for its id as ``claimed``."""
        recorded = self.leaves.select("doc_id", "digest", lit(False).alias("is_new"))
        combined = recorded.union(
            docs.select(doc_id(), _leaf_digest(self.columns), lit(True))
        )
        flagged = combined.groupBy(struct("doc_id").alias("id"), "digest").agg(
            every("is_new").alias("added"), every(~col("is_new")).alias("changed")
        )
        diff = store(flagged.filter("added OR changed"))
        replacements = (
            diff.filter("added").groupBy("id").agg(F.min("digest").alias("claimed"))
        )
        return salted_join(diff.filter("changed"), replacements, ["id"], "left").drop(
            "id", "added"
        )

    def _upper_paths(self) -> DataFrame:
        """Return the ``path`` of every ``node`` above level 1 (the leaves' direct parents)."""
        paths = self.parents.select("node", array().alias("path")).limit(0)
        for level in range(self.height, 1, -1):
            level_paths = _with_paths(self.parents.filter(col("level") == level), paths)
            paths = store(level_paths.select("node", "path")).union(paths)
        return paths
