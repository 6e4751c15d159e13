from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def larger_dir(sf_dir) -> str:
    """Return the path to the sf0.1 sample tables, which have enough documents to evaluate a model."""
    return str(Path(sf_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def sample_texts(spark, sf_dir) -> dict[int, str | None]:
    return dict(
        spark.read.parquet(f"{sf_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a DataFrame from a dict of texts keyed by document ID."""
    return lambda texts: table("doc_id bigint, text string", *texts.items())


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    return table(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(EDGE_CASE_SCHEMA)
