"""Fixtures that provide directories of corpus tables."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.llm import corpus
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def sample_corpus(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), corpus.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Tables in which every column except the ID is null."""
    null_column_counts = {
        name: len(schema) - 1 for name, schema in corpus.SCHEMAS.items()
    }
    tables = {
        name: [(row_id, *[None] * count) for row_id in range(3)]
        for name, count in null_column_counts.items()
    }
    return corpus.write_tables(tmp_path_factory.mktemp("null_corpus"), tables)


@pytest.fixture(params=["sample", "odd", "null", "empty"])
def corpus_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """The directory of each test corpus. The edge-case corpus ("odd") exercises the large-table code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_corpus")
