"""A file-backed table that supports upserts by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableaudit.functions.sql import is_in, quote
from tableaudit.operators.lookup import Lookup
from tableaudit.session import materialize_measuring
from tableaudit.sources.stores import FileStore


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table whose upserts rewrite only the affected partitions.

    Each `key` value must always map to the same non-null value in the `partition` column. File writes are not
    transactional, so concurrent writers are not supported.
    """

    store: FileStore
    name: str
    schema: str
    key: str
    partition: str

    def read(self) -> DataFrame:
        return self.store.read_or_empty(self.name, self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Upsert `rows`, replacing all existing rows with matching keys. Empty input leaves the table untouched."""
        upsert_df, metrics = materialize_measuring(
            rows, partitions=f"collect_set({quote(self.partition)})"
        )
        if not metrics["partitions"]:
            return
        if not self.store.lacks(self.name):
            existing_df = self.read().filter(
                is_in(quote(self.partition), metrics["partitions"])
            )
            upsert_keys = Lookup(
                upsert_df.select(quote(self.key)).distinct(), [self.key]
            )
            upsert_df = upsert_keys.join(existing_df, "left_anti").unionByName(
                upsert_df
            )
        self.store.replace_partitions(
            upsert_df.hint("rebalance", self.partition), self.name, self.partition
        )
