"""Row-wise Python functions in Spark tasks: batch sizes are bounded and no rows are dropped."""

import numpy as np
import pytest
from pyspark.sql.functions import length

from dockcast.llm.tasks import map_rows, iter_batches
from tests.support import assert_same_rows


def test_small_rows_are_batched_by_row_count():
    rows = [(i, None, "short") for i in range(1100)]
    batches = list(iter_batches(rows))
    assert list(map(len, batches)) == [512, 512, 76] and sum(batches, []) == rows
    assert list(iter_batches([])) == []


@pytest.mark.parametrize("of_length", [bytes, np.zeros, "x".__mul__])
def test_large_values_flush_batch_early(of_length):
    assert list(map(len, iter_batches([(1, of_length(1_500_000))] * 5))) == [2, 2, 1]


def test_map_rows_returns_large_results_intact(spark):
    result_df = map_rows(
        spark.range(7).coalesce(1),
        lambda i: [(i, bytes(i * 700_000))],
        "at long, data binary",
    )
    assert_same_rows(
        result_df.select("at", length("data")), [(i, i * 700_000) for i in range(7)]
    )
