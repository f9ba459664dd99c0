import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def sample_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def awkward(spark):
    """Return edge-case documents: nulls, duplicates, very long text, and columns that collide with operator columns."""
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [], clashing=True)


@pytest.fixture
def no_broadcasts(monkeypatch, settings) -> None:
    """Disable broadcast joins by reporting every measured table as too large, as it would be in a large corpus."""
    monkeypatch.setattr("barhouse.operators.lookup.measured_bytes", lambda df: 1 << 60)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
