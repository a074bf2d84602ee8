"""Test ordinal quality grading: parameter recovery for a known model and accuracy on held-out ratings."""

import math
import tracemalloc
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from dockcast.llm import jobs
from dockcast.llm.ordinal import OrdinalModel, TrainingConfig, fit_ordinal
from dockcast.llm.quality import grade_documents, text_features, train_quality_model
from tests.llm.corpora import make_numbered_docs, generate_text, stored_rows, words
from tests.support import assert_same_rows, collect_rows


def make_ratings_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_recovers_known_cumulative_link_model():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.7, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    feature_matrix = rng.random((4000, 4)) < 0.5
    grades = 10 * np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=4000)
    )
    model = fit_ordinal(list(map(np.flatnonzero, feature_matrix)), grades)
    assert list(model.grades) == [0, 10, 20, 30]
    assert model.thresholds == pytest.approx(thresholds, abs=0.3)
    assert [model.score(np.array([i])) for i in range(4)] == pytest.approx(
        weights, abs=0.3
    )
    assert model.probabilities(np.array([0, 2])).sum() == pytest.approx(1)


def test_uninformative_features_get_no_weight():
    rng = np.random.default_rng(1)
    grades = np.repeat([0, 1], [100, 300])
    model = fit_ordinal(list(map(np.flatnonzero, rng.random((400, 200)) < 0.1)), grades)
    assert len(model.features) == 0
    assert model.probabilities(np.arange(200)) == pytest.approx([0.25, 0.75], abs=0.01)


def test_flags_unseen_word_variants_but_not_a_single_prefix_match():
    # Words starting with "grumph" are placeholders for insults. Half of the clean texts have one incidental match.
    def make_text(seed: int, num_variants: int) -> str:
        return " ".join(
            [
                generate_text(30, seed),
                *(f"grumph{suffix}" for suffix in words(num_variants, -seed - 1)),
            ]
        )

    variant_counts = [3, 0, 1] * 60
    features = [
        text_features(make_text(i, num_variants))
        for i, num_variants in enumerate(variant_counts)
    ]
    model = fit_ordinal(features[:120], np.array(variant_counts[:120]) < 2)
    assert [
        model.probabilities(doc_features)[1] > 0.5 for doc_features in features[120:]
    ] == [False, True, True] * 20


def predict_holdout(spark, data_dir: str, tmp_dir: Path) -> tuple[list, list, list]:
    """Train on two thirds of the labels and return predictions for the held-out junk, toxic and clean documents."""
    jobs.read(spark, data_dir).write.parquet(f"{tmp_dir}/documents.parquet")
    jobs.read(spark, data_dir, "labels").filter(col("doc_id") % 3 != 0).write.parquet(
        f"{tmp_dir}/labels.parquet"
    )
    predictions = {
        row.doc_id: row for row in jobs.quality_grades(spark, str(tmp_dir)).collect()
    }
    assert len(predictions) == len(stored_rows(data_dir))
    junk, toxic, clean = [], [], []
    for row in stored_rows(data_dir, "labels"):
        if row["doc_id"] % 3 == 0:
            (junk if not row["quality"] else toxic if row["toxic"] else clean).append(
                predictions[row["doc_id"]]
            )
    return junk, toxic, clean


def test_drops_held_out_junk_and_keeps_clean_documents(spark, medium, tmp_path):
    junk, _, clean = predict_holdout(spark, medium, tmp_path)
    assert (
        np.mean([row.kept for row in clean]) > 0.99
        and np.mean([row.kept for row in junk]) < 0.02
    )
    assert (
        np.mean([row.expected_grade for row in junk])
        < 0.5
        < 1.5
        < np.mean([row.expected_grade for row in clean])
    )


def test_drops_held_out_toxic_documents_with_larger_training_set(
    spark, medium, tmp_path
):
    predictions = predict_holdout(spark, str(Path(medium).with_name("sf0.1")), tmp_path)
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = (
        np.mean([row.kept for row in rows]) for rows in predictions
    )
    assert junk_keep_rate < 0.02 and toxic_keep_rate < 0.08 and clean_keep_rate > 0.99


def test_grades_match_per_passage_reference_scoring(spark):
    rng = Random(0)
    texts = [
        "",
        *(
            " ".join(rng.choices([*words(60, 1), "A!", "abcd", "abce"], k=9 * i))
            for i in range(1, 40)
        ),
    ]
    weights = {
        feature: rng.gauss(0, 0.2)
        for feature in text_features(" ".join(texts)).tolist()[::2]
    }
    model = OrdinalModel(
        *map(np.array, ([0, 1, 4], [-1.0, 0.0], [*weights], [*weights.values()]))
    )
    expected = []
    for doc_id, text in enumerate(texts):
        tokens, num_passages = text.split(), len(text.split()) // 50
        passages = (
            tokens[
                len(tokens) * i // num_passages : len(tokens) * (i + 1) // num_passages
            ]
            for i in range(num_passages)
        )
        parts = [text, *map(" ".join, passages)]
        score = min(
            sum(weights.get(feature, 0) for feature in text_features(part).tolist())
            for part in parts
        )
        p_at_least_1, p_at_least_4 = (
            1 / (1 + math.exp(threshold - score)) for threshold in (-1, 0)
        )
        expected.append(
            (doc_id, p_at_least_1 + 3 * p_at_least_4, p_at_least_4, p_at_least_4 >= 0.5)
        )
    assert expected[0][2:] == (0.5, True), "a text exactly on the threshold stays"
    assert_same_rows(
        grade_documents(
            make_numbered_docs(spark, texts), model, min_grade=4, passage_words=50
        ),
        expected,
    )


def test_detects_held_out_toxic_text_diluted_with_clean_texts(spark, medium):
    data_dir = str(Path(medium).with_name("sf0.1"))
    rng = Random(1)
    model = jobs.fit_quality_model(
        spark, jobs.read(spark, data_dir).filter(col("doc_id") % 3 != 1), data_dir
    )
    texts = {row["doc_id"]: row["text"] for row in stored_rows(data_dir)}
    held_out = [
        row
        for row in stored_rows(data_dir, "labels")
        if row["doc_id"] % 3 == 1 and row["quality"]
    ]
    clean, toxic = (
        [texts[row["doc_id"]] for row in held_out if row["toxic"] == flag]
        for flag in (0, 1)
    )
    diluted = [
        "\n".join(rng.sample([text, *rng.sample(clean, 5)], 6)) for text in toxic
    ]
    kept = [
        row.kept
        for row in sorted(
            grade_documents(
                make_numbered_docs(spark, diluted + clean), model, min_grade=2
            ).collect()
        )
    ]
    assert np.mean(kept[: len(diluted)]) < 0.1 and np.mean(kept[len(diluted) :]) > 0.99


def test_long_text_is_not_truncated_and_sampling_is_deterministic(spark):
    # "grumph" is a placeholder for an insult.
    texts = [generate_text(30, i) + " grumph" * (i % 2) for i in range(300)] + [
        generate_text(50_000, 999) + " grumph"
    ]
    docs = make_numbered_docs(spark, texts)
    ratings = make_ratings_df(spark, [(i, 1 - i % 2) for i in range(200)])
    model = train_quality_model(docs, ratings, TrainingConfig(max_documents=150))
    kept_ids = {
        row.doc_id
        for row in grade_documents(docs, model, min_grade=1).collect()
        if row.kept
    }
    assert kept_ids == set(range(0, 300, 2))
    retrained_model = train_quality_model(
        docs.repartition(2), ratings, TrainingConfig(max_documents=150)
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_edge_case_rows(spark, odd_docs):
    ratings = make_ratings_df(
        spark, [(1, 0), (1, 5), (2, 0), (4, 1), (5, None), (None, 7), (99, 9)]
    )
    model = train_quality_model(odd_docs, ratings)
    predictions = grade_documents(odd_docs, model, min_grade=1).collect()
    assert list(model.grades) == [0, 1] and len(predictions) == 9
    assert all(
        0 <= row.keep_probability == pytest.approx(row.expected_grade)
        for row in predictions
    )


def test_keeps_all_documents_without_training_data(spark, no_docs):
    model = train_quality_model(no_docs, make_ratings_df(spark, [(1, 1)]))
    assert collect_rows(grade_documents(no_docs, model, min_grade=1)) == []
    assert collect_rows(
        grade_documents(make_numbered_docs(spark, ["a"]), model, min_grade=1)
    ) == [(0, None, None, True)]


def test_fit_peak_memory_is_below_twice_the_sample_size():
    samples = [np.arange(i % 7, 1000, dtype=np.int32) for i in range(2000)]
    tracemalloc.start()
    fit_ordinal(samples, np.arange(2000) % 2)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * sum(sample.nbytes for sample in samples)
