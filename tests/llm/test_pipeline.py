"""Test the corpus pipeline, per stage and end to end."""

import pytest

import corpus_pipeline
from dockcast.llm import corpus
from dockcast.session import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    generate_text,
    stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def test_each_stage_drops_expected_rows_and_handles_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "_BROADCAST_KEYS", 0)
    clean = [(i, generate_text(60, i), "en", f"source{i % 2}") for i in range(100, 160)]
    # Synthetic junk documents with deliberately corrupted text.
    junk = [
        (i, generate_text(60, i).upper().replace(" ", "!! "), "en", "web")
        for i in range(200, 220)
    ]
    injected = [
        (99, generate_text(60, 100)),
        (300, f"{generate_text(60, 101)} more"),
        (301, f"{generate_text(50, 301)} {generate_text(20, 900)}"),
    ]
    labels = [(row[0], 1, 0) for row in clean[:50]] + [
        (row[0], 0, None) for row in junk[:15]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark(spark, [(1, generate_text(20, 900))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = with_clashing_columns(
        documents(spark, clean + junk + injected + EDGE_CASE_ROWS)
    )
    expected_dtypes = docs.dtypes
    remaining_ids = [row[0] for row in clean + junk + injected + EDGE_CASE_ROWS]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [range(200, 220), [99, 1, None, 4], [300], [301]], strict=True
    ):
        docs = store(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        ) == sorted(remaining_ids, key=str)
    assert {
        row.doc_id for row in mix_stage(spark, docs, str(tmp_path)).collect()
    } == set(remaining_ids) - {2, 3}


@pytest.fixture(scope="module")
def pieces(spark, small) -> list:
    return corpus_pipeline.run(spark, small).collect()


def test_mix_upsamples_deduplicated_documents_to_target_volume(small, pieces):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(small)}
    used_ids = {chunk.doc_id for chunk in pieces}
    assert len({texts[doc_id] for doc_id in used_ids}) == len(used_ids) > len(texts) / 2
    assert (
        1.49
        < sum(chunk.n_words for chunk in pieces)
        / sum(len(texts[doc_id].split()) for doc_id in used_ids)
        < 2
    )


def test_cli_resumes_failed_run_from_checkpoints(
    spark, small, pieces, tmp_path, monkeypatch
):
    argv = ["--source", small, "--output-dir", str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "drop_near_duplicates", lambda docs: 1 / 0)
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert [
        len(list((tmp_path / name).iterdir())) for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 2, 1, 1]
    assert_same_rows(
        corpus_pipeline.run_with_checkpoints(spark, small, str(tmp_path)),
        map(tuple, pieces),
    )


def test_empty_input(spark, no_docs, small):
    for _, stage in corpus_pipeline.STAGES:
        assert collect_rows(stage(spark, no_docs, small)) == []
