"""Helpers for reading streams, starting queries and writing micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableaudit.operators.ordering import first_per_group
from tableaudit.session import settings
from tableaudit.sources.stores import FileStore

# Keyword arguments for `DataStreamWriter.trigger`. The default processes all available data and then stops.
type Trigger = Mapping[str, object] | None

# Without a watermark, state eventually outgrows the heap. RocksDB keeps it on disk and checkpoints only the changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using an explicit schema."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    store: FileStore,
    name: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query.

    The checkpoint is stored next to the output tables, since neither is usable without the other.
    ROCKSDB_STATE_SETTINGS supplies defaults for any settings the session hasn't configured.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(handle_batch).trigger(
        **(trigger or {"availableNow": True})
    )
    with settings(
        spark,
        {
            key: spark.conf.get(key, default)
            for key, default in ROCKSDB_STATE_SETTINGS.items()
        },
    ):
        return writer.start(
            outputMode=output_mode, checkpointLocation=f"{store.folder}/{name}.progress"
        )


@dataclass(frozen=True)
class MicroBatchTable:
    """A streaming sink table, partitioned by micro-batch and then by any `partition_by` columns.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition, so no rows are lost or
    duplicated, and the cost of a batch doesn't grow with the table. To update a row, write it again in a later batch.
    """

    store: FileStore
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.store.replace_part(
            df, self.name, "batch_id", str(batch_id), self.partition_by
        )

    def read(self) -> DataFrame:
        """Read all rows, including their `batch_id`."""
        return self.store.read_or_empty(self.name, f"{self.schema}, batch_id bigint")

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without scanning other partitions."""
        return self.store.read_part(
            self.name, self.schema, "batch_id", str(batch_id)
        ).drop("batch_id")

    def current(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key."""
        return first_per_group(self.read(), key_columns, "batch_id DESC").drop(
            "batch_id"
        )
