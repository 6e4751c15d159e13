"""Intermediate results materialized as Parquet in the shared directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame

from tableaudit.operators.frames import with_sql_columns, unique_column_name
from tableaudit.session import new_scratch_path, settings
from tableaudit.sources.folders import resolve_hadoop_path

# Shuffle files are unused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ACTIVE_SCRATCH: ContextVar["Scratch | None"] = ContextVar("owner", default=None)


class Scratch:
    """Manages temporary tables. Any remaining tables are deleted when the `with` block or the job exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` to a new scratch directory and read it back."""
        spark = df.sparkSession
        folder = new_scratch_path(spark, "table")
        with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.partitionBy(*partition_by).parquet(folder)
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
        table = spark.read.schema(df.schema).parquet(folder)
        self._folders[table] = folder
        return table

    def split(self, df: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows matching `condition` and all remaining rows, using a single partitioned write."""
        flag_col = unique_column_name("part", df)
        table = self.store(
            with_sql_columns(df, **{flag_col: f"int(({condition}) IS TRUE)"}), flag_col
        )
        return table.filter(f"{flag_col} = 1").drop(flag_col), table.filter(
            f"{flag_col} = 0"
        ).drop(flag_col)

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`."""
        for table in tables:
            file_system, hadoop_path = resolve_hadoop_path(
                table.sparkSession, self._folders.pop(table)
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` like `Scratch.store`, keeping it available to lazy results. See `temporary_results`."""
    return (_ACTIVE_SCRATCH.get() or Scratch()).store(df)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete tables this thread created with `stored` in the block. Write dependent results before exiting."""
    with Scratch() as scratch:
        token = _ACTIVE_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _ACTIVE_SCRATCH.reset(token)
