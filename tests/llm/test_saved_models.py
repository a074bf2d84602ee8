"""Test model persistence: exact save/load round trips and inference on an unlabeled corpus."""

from dataclasses import astuple

import numpy as np
import pytest

from dockcast.llm import jobs
from dockcast.llm.language import LanguageProfiles
from dockcast.llm.ordinal import OrdinalModel, fit_ordinal
from dockcast.llm.saved_models import load_model, load_or_fit, save_model
from tests.support import assert_same_rows

PROFILES = LanguageProfiles(
    ("de", "日本語"),
    np.array([97, 2**62 + 1]),
    np.array([[0, -1], [1, 0]], np.int32),
    2,
)
EMPTY_PROFILES = LanguageProfiles(
    (), np.empty(0, np.int64), np.empty((0, 0), np.int32), 2
)
ORDINAL_MODEL = OrdinalModel(
    np.array([0, 2]),
    np.array([1 / 3]),
    np.array([5, 9], np.int32),
    np.array([-1e-300, np.pi]),
)
EMPTY_ORDINAL_MODEL = fit_ordinal([], np.empty(0, np.int32))


@pytest.mark.parametrize(
    "model", [PROFILES, EMPTY_PROFILES, ORDINAL_MODEL, EMPTY_ORDINAL_MODEL]
)
def test_latest_model_round_trips_exactly(spark, tmp_path, model):
    for version in (ORDINAL_MODEL, model):
        save_model(spark, version, str(tmp_path))
    for loaded, saved in zip(
        astuple(load_model(spark, type(model), str(tmp_path))),
        astuple(model),
        strict=True,
    ):
        assert type(loaded) is type(saved)
        np.testing.assert_array_equal(loaded, saved, strict=True)


def test_load_rejects_wrong_model_type(spark, tmp_path):
    save_model(spark, PROFILES, str(tmp_path))
    with pytest.raises(ValueError, match="holds no OrdinalModel"):
        load_model(spark, OrdinalModel, str(tmp_path))


def test_empty_model_is_not_persisted(spark, tmp_path):
    assert (
        load_or_fit(spark, OrdinalModel, str(tmp_path), lambda: EMPTY_ORDINAL_MODEL)
        is EMPTY_ORDINAL_MODEL
    )
    assert (
        load_or_fit(spark, OrdinalModel, str(tmp_path), lambda: ORDINAL_MODEL)
        is ORDINAL_MODEL
    )
    assert not load_or_fit(
        spark, OrdinalModel, str(tmp_path), lambda: EMPTY_ORDINAL_MODEL
    ).is_blank


@pytest.mark.parametrize("report", [jobs.language_id, jobs.quality_grades])
def test_saved_model_gives_same_predictions_on_unlabeled_corpus(
    spark, small, tmp_path, report
):
    jobs.read(spark, small).select("doc_id", "text").write.parquet(
        f"{tmp_path}/crawl/documents.parquet"
    )
    expected = report(spark, small, model_dir=f"{tmp_path}/model")
    assert_same_rows(
        report(spark, f"{tmp_path}/crawl", model_dir=f"{tmp_path}/model"), expected
    )
