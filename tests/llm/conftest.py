"""Edge-case corpus fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return documents with nulls, empty and very long texts, duplicate rows and ids, and column name collisions."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
