"""Table stores: a common interface for reading and writing tables by name."""

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tableaudit.functions.sql import literal, quote
from tableaudit.operators.frames import with_sql_columns, create_local_dataframe
from tableaudit.schemas import SCHEMAS
from tableaudit.session import map_concurrently, new_scratch_path
from tableaudit.sources.folders import exists

FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")

# Spark percent-escapes these in partition directory names; commas and braces would also be parsed as a glob.
_UNSAFE_IN_PATH = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{}\[\]^,]""")


class TableStore(ABC):
    """Base class for storage backends. The caller passes connection details, including credentials, as `options`."""

    def __init__(
        self, spark: SparkSession, format: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.format = format
        self.options = dict(options or {})

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the full table. Raises an error if it doesn't exist."""

    @abstractmethod
    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Write `df` to the table using the given Spark save mode."""

    def lacks(self, table: str) -> bool:
        """Return True if the table is known to be missing. Not every connector can check this without failing."""
        return False

    def ensure_table(self, table: str, schema: str) -> None:
        """Create an empty table for `read_part` and `append_part` if it doesn't exist."""
        self.write(create_local_dataframe(self.spark, [], schema), table, mode="ignore")

    def read_part(
        self, table: str, schema: str, column: str, value: str | None = None
    ) -> DataFrame:
        """Read a table written by `append_part`, filtered to `column` = `value` if a value is given."""
        df = self.read(table).to(create_local_dataframe(self.spark, [], schema).schema)
        return df if value is None else df.filter(f"{quote(column)} = {literal(value)}")

    def append_part(self, df: DataFrame, table: str, column: str, value: str) -> None:
        """Append rows that all have `column` = `value`. Jobs with different values can append concurrently."""
        self.write(df, table)

    def write_tables(
        self, tables: Mapping[str, DataFrame], overwrite: bool = False
    ) -> None:
        """Write several tables concurrently. Fails if a table already exists, unless `overwrite` is set."""
        mode = "overwrite" if overwrite else "errorifexists"
        map_concurrently(
            self.spark, lambda table: self.write(tables[table], table, mode), tables
        )

    def copy_from(self, source: "TableStore", *tables: str) -> Self:
        """Copy tables from `source`. They must not already exist in this store."""
        self.write_tables({table: source.read(table) for table in tables})
        return self


class FileStore(TableStore):
    """Stores tables as files or directories at `<folder>/<table>.<format>`, on any file system Spark supports."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, format, options)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.format}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(
            self.path(table), self.format, SCHEMAS.get(table), **self.options
        )

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        self._writer(df).save(self.path(table), mode=mode)

    def lacks(self, table: str) -> bool:
        return not exists(self.spark, self.path(table))

    def ensure_table(self, table: str, schema: str) -> None:
        """No-op: a missing directory is read as an empty table."""

    def read_part(
        self, table: str, schema: str, column: str, value: str | None = None
    ) -> DataFrame:
        if value is None:
            return self.read_or_empty(table, schema)
        df = self._load_or_empty(self._part_path(table, column, value), schema)
        return with_sql_columns(df, **{column: literal(value)})

    def append_part(self, df: DataFrame, table: str, column: str, value: str) -> None:
        # Jobs writing to the same path share a staging directory, so write directly to the partition path.
        self._writer(df.drop(column)).save(
            self._part_path(table, column, value), mode="append"
        )

    def replace_part(
        self,
        df: DataFrame,
        table: str,
        column: str,
        value: str,
        subpartition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite partition `column` = `value` with `df`, even if empty, subpartitioned by `subpartition_by`."""
        writer = self._writer(df.drop(column)).partitionBy(*subpartition_by)
        writer.save(self._part_path(table, column, value), mode="overwrite")

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the table with the given schema, or return an empty DataFrame if it doesn't exist yet."""
        return self._load_or_empty(self.path(table), schema)

    def replace_partitions(self, df: DataFrame, table: str, column: str) -> None:
        """Overwrite only the `column` partitions present in `df` (dynamic partition overwrite)."""
        writer = (
            self._writer(df)
            .partitionBy(column)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.save(self.path(table), mode="overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options)

    def _part_path(self, table: str, column: str, value: str) -> str:
        escaped = _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match[0]):02X}", value)
        return f"{self.path(table)}/{column}={escaped}"

    def _load_or_empty(self, path: str, schema: str) -> DataFrame:
        if not exists(self.spark, path):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.load(path, self.format, schema, **self.options)


class DatabaseStore(TableStore):
    """Accesses tables through JDBC, or any Spark connector that takes the table name as its `dbtable` option.

    By default, JDBC reads a table in a single task. To read large tables in parallel, set partitionColumn,
    lowerBound, upperBound and numPartitions in `table_options`.
    """

    def __init__(
        self,
        spark: SparkSession,
        format: str,
        options: Mapping[str, str] | None = None,
        table_options: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        super().__init__(spark, format, options)
        self.table_options = dict(table_options or {})

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self.options_for(table))
            .load()
        )

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        df.write.format(self.format).options(**self.options_for(table)).save(mode=mode)

    def options_for(self, table: str) -> dict[str, str]:
        defaults = (
            {"batchsize": "10000", "fetchsize": "10000"}
            if self.format == "jdbc"
            else {}
        )
        return {
            **defaults,
            **self.options,
            **self.table_options.get(table, {}),
            "dbtable": table,
        }


class CatalogStore(TableStore):
    """Stores tables in a namespace of the session catalog."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, spark.conf.get("spark.sql.sources.default"), options)
        self.namespace = namespace
        self._appending = threading.Lock()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.options(**self.options).table(self._qualified(table))

    def lacks(self, table: str) -> bool:
        return not self.spark.catalog.tableExists(self._qualified(table))

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        df.write.options(**self.options).saveAsTable(
            self._qualified(table), self.format, mode
        )

    def append_part(self, df: DataFrame, table: str, column: str, value: str) -> None:
        # Appends to a file-based table share a staging directory, so serialize them with a lock.
        with self._appending:
            super().append_part(df, table, column, value)

    def _qualified(self, table: str) -> str:
        return f"{self.namespace}.{quote(table)}"


def open_store(
    spark: SparkSession,
    format: str = "parquet",
    location: str | None = None,
    options: Mapping[str, str] | None = None,
    table_options: Mapping[str, Mapping[str, str]] | None = None,
) -> TableStore:
    """Return the store for `format`. `location` is the directory for file formats, or the namespace for 'catalog'."""
    if format not in (*FILE_FORMATS, "catalog"):
        return DatabaseStore(spark, format, options, table_options)
    if not location:
        raise ValueError(f"A {format} store needs a location.")
    return (
        CatalogStore(spark, location, options)
        if format == "catalog"
        else FileStore(spark, location, format, options)
    )


def create_scratch_store(spark: SparkSession, label: str) -> FileStore:
    """Create an empty store in the shared scratch directory."""
    return FileStore(spark, new_scratch_path(spark, label))
