"""Test the Merkle manifest against a reference tree that rehashes every node. Corrupted rows are synthetic."""

from collections import defaultdict
from collections.abc import Callable
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from dockcast.llm import jobs
from dockcast.llm.merkle import Manifest, ParentNode
from dockcast.session import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, stored_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

FIELDS = {
    "doc_id": "long",
    "source": "string",
    "lang": "string",
    "n_chars": "long",
    "text": "string",
}


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_merkle_proof(
    nodes: list[str], index: int, replacement: str
) -> tuple[str, list[str], str]:
    """Return the Merkle root, the sibling hashes for ``nodes[index]``, and the root with that node replaced."""
    siblings = []
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        index, slot = divmod(index, 16)
        left = groups[index][:slot]
        right = groups[index][slot + 1 :]
        siblings += left + right
        nodes, replacement = [digest(*group) for group in groups], digest(
            *left, replacement, *right
        )
    return nodes[0], siblings, replacement


def brute_force_report(
    rows: list[dict], transform: Callable[[dict], dict] = dict
) -> list[tuple]:
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row))
    ):
        by_source[row["source"] is not None, (row["source"] or "").encode()].append(row)
    trees = [
        (source_rows, list(map(leaf, source_rows)))
        for _, source_rows in sorted(by_source.items())
    ]
    subroots = [compute_merkle_proof(leaves, 0, "")[0] for _, leaves in trees]
    report = []
    for tree_index, (source_rows, leaves) in enumerate(trees):
        for i, row in enumerate(source_rows):
            subroot, lower_proof, recomputed = compute_merkle_proof(
                leaves, i, leaf(transform(row))
            )
            root, upper_proof, recomputed = compute_merkle_proof(
                subroots, tree_index, recomputed
            )
            report.append(
                (
                    row["doc_id"],
                    leaves[i],
                    subroot,
                    root,
                    digest(*lower_proof, *upper_proof),
                    recomputed,
                    recomputed == root,
                )
            )
    return report


def corpus(sizes: dict[str | None, int]) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = (i * 7919 % 10007 - 5000 for i in range(len(sources)))
    return [
        dict(doc_id=n, source=source, lang="en", n_chars=n, text=f"Text {n} é")
        for n, source in zip(ids, sources)
    ]


def table(spark, rows: list[dict]):
    return spark.createDataFrame(rows, ", ".join(map(" ".join, FIELDS.items())))


def every_third_changed(row: dict) -> dict:
    return row | {"text": "changed"} if row["doc_id"] % 3 == 0 else row


def test_report_matches_reference_tree(spark, small):
    report = jobs.manifest_check(spark, small)
    assert report.columns == [
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        "verified",
    ]
    assert_same_rows(report, brute_force_report(stored_rows(small)))


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {"only": 17},
        {"a": 1, "b": 1},
        {None: 2, "": 1, "Z": 16, "a": 257, "￿": 17, "\U0001f600": 256}
        | {f"s{n}": 1 + n % 2 for n in range(27)},
    ],
    ids=["one row", "one source", "lone leaves", "uneven forest"],
)
def test_verification_matches_reference_across_tree_shapes(spark, sizes):
    rows = corpus(sizes)
    modified_df = table(spark, list(map(every_third_changed, rows)))
    report = jobs.build_verification_report(
        Manifest.build(table(spark, rows)), modified_df
    )
    assert_same_rows(report, brute_force_report(rows, every_third_changed))


@pytest.mark.parametrize("width", [1, 2, 16])
def test_cached_hash_state_is_reusable(width):
    children = [digest(str(i)) for i in range(width)]
    parent = ParentNode("".join(children).encode())
    for slot in [*range(width)] * 2:
        assert parent.fold(slot, digest("other")) == digest(
            *children[:slot], digest("other"), *children[slot + 1 :]
        )
        assert parent.fold(slot, children[slot]) == parent.digest == digest(*children)


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_rows_match_reference_tree(spark):
    rows = [
        dict(zip(("doc_id", "text", "lang", "source"), row), n_chars=None)
        for row in EDGE_CASE_ROWS
    ]
    docs = with_clashing_columns(table(spark, rows))
    assert_same_rows(
        jobs.build_verification_report(Manifest.build(docs), docs),
        brute_force_report(rows),
    )


def test_empty_corpus_has_no_root(spark, tmp_path):
    Manifest.build(table(spark, [])).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert (
        manifest.root is None
        and collect_rows(manifest.verify(table(spark, corpus({"a": 2})))) == []
    )


def test_saved_manifest_detects_modified_deleted_and_added_rows(spark, tmp_path):
    emptied, moved, deleted, *unchanged, added = corpus({"a": 20, "b": 3})
    Manifest.build(
        table(spark, [emptied | {"text": None}, moved, deleted, *unchanged])
    ).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    updated_df = table(
        spark, [emptied | {"text": ""}, moved | {"source": "b"}, *unchanged, added]
    )
    results = manifest.verify(updated_df).collect()
    failed = {
        row.doc_id: row.folded_root is None for row in results if not row.verified
    }
    assert failed == {
        emptied["doc_id"]: False,
        moved["doc_id"]: False,
        deleted["doc_id"]: True,
    }
    assert_same_rows(
        manifest.unlisted(updated_df).select("doc_id"),
        [(row["doc_id"],) for row in (emptied, moved, added)],
    )
    for row in results:
        node = row.leaf
        for slot, siblings in row.proof:
            node = digest(siblings[: 64 * slot], node, siblings[64 * slot :])
        assert node == manifest.root


def test_skewed_source_is_spread_across_partitions(spark):
    docs = table(spark, corpus({"hot": 9000, "cold": 100}))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_counts = collect_rows(
            Manifest.build(docs)
            .verify(docs)
            .filter("verified")
            .groupBy(spark_partition_id())
            .count()
        )
    assert (
        sum(count for _, count in partition_counts) == 9100
        and max(count for _, count in partition_counts) < 9100 / 4
    )
