import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableaudit.operators.frames import create_local_dataframe
from tableaudit.operators.lookup import ROWS_PER_SALT_SETTING
from tableaudit.schemas import SCHEMAS
from tableaudit.session import build_session, settings
from tableaudit.sources.stores import FileStore

# Test queries are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that takes a schema or metadata table name, and rows as tuples or partial dicts."""

    def create_df(schema: str, *rows: tuple | dict) -> DataFrame:
        struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
        return create_local_dataframe(
            spark,
            [
                row if isinstance(row, dict) else dict(zip(struct.names, row))
                for row in rows
            ],
            struct,
        )

    return create_df


@pytest.fixture
def store(spark, tmp_path) -> FileStore:
    return FileStore(spark, tmp_path / "store")


@pytest.fixture
def salted(spark) -> Iterator[None]:
    """Force salted joins on small tables by disabling broadcasts and treating keys with three or more rows as hot."""
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_SALT_SETTING: "2"},
    ):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request) -> None:
    if request.param == "salted":
        request.getfixturevalue("salted")
