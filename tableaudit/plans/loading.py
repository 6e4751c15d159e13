"""Jobs that ingest landing files into typed tables, load daily batches, and quarantine invalid rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableaudit.operators.batches import filter_batch, with_day
from tableaudit.operators.offenders import ViolationFinder
from tableaudit.session import map_concurrently
from tableaudit.sources.registry import Dataset, Registry
from tableaudit.sources.scratch import Scratch
from tableaudit.sources.stores import FileStore, TableStore
from tableaudit.sources.text_files import RAW_RECORD, read_csv_permissive


def load_landing_files(
    landing_dir: str,
    stages: Sequence[Mapping[str, StructType]],
    target: TableStore,
    replace: bool = False,
    line_end: str = "\n",
) -> None:
    """Create each table from the CSV files in `<landing_dir>/<table>`, using its declared schema.

    Stages are loaded sequentially, so list dimensions before the facts that reference them. Records with a value
    that doesn't match its column type are written as raw text to the table `<table>_rejected`.
    """

    def load_table(table_spec: tuple[str, StructType]) -> None:
        table, schema = table_spec
        parsed_df = read_csv_permissive(
            target.spark, f"{landing_dir}/{table}", schema, line_end
        )
        with Scratch() as scratch:
            valid_df, rejected_df = scratch.split(parsed_df, f"{RAW_RECORD} IS NULL")
            tables = {
                table: valid_df.drop(RAW_RECORD),
                f"{table}_rejected": rejected_df.select(RAW_RECORD),
            }
            target.write_tables(tables, replace)

    for stage in stages:
        map_concurrently(target.spark, load_table, stage.items())


@dataclass(frozen=True)
class DailyLoadTable:
    """A table loaded in daily batches. A batch consists of all rows with the same UTC date in `load_column`.

    The table is partitioned by load day, not event date. Reloading a batch, even after an interrupted run,
    overwrites its partition, so loads are idempotent and no other batch is read or written.
    """

    store: FileStore
    name: str
    load_column: str

    def load_day(self, source_df: DataFrame, day: date) -> None:
        self._store(
            with_day(
                filter_batch(source_df, self.load_column, day),
                self.load_column,
                "load_day",
            )
        )

    def load_all(self, batches_df: DataFrame) -> None:
        """Load any number of complete daily batches at once."""
        self._store(
            with_day(batches_df, self.load_column, "load_day").hint(
                "rebalance", "load_day"
            )
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows using the source `schema` plus the `load_day` column."""
        return self.store.read_or_empty(self.name, f"{schema.toDDL()}, load_day date")

    def _store(self, df: DataFrame) -> None:
        self.store.replace_partitions(df, self.name, "load_day")


def quarantine(
    registry: Registry,
    dataset: Dataset,
    target: TableStore,
    levels: Sequence[str] = ("ERROR",),
    replace: bool = False,
) -> tuple[str, str]:
    """Split a dataset using its active rules at the given severity levels, and return the two output table names.

    Each row is written to either `<dataset>_clean` or `<dataset>_quarantine`. Quarantined rows include `rule_ids`.
    """
    df = registry.read(dataset)
    rules = [rule for rule in registry.rules_in_force(dataset) if rule.level in levels]
    table_names = f"{dataset.name.lower()}_clean", f"{dataset.name.lower()}_quarantine"
    with Scratch() as scratch:
        target.write_tables(
            dict(
                zip(
                    table_names,
                    ViolationFinder(df, registry.bind(df, rules)).split(scratch),
                )
            ),
            replace,
        )
    return table_names
