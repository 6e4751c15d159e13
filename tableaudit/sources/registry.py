"""Resolves a dataset's name to its table and its rules."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableaudit.functions.sql import is_in, literal
from tableaudit.operators.catalog import get_effective_rulesets
from tableaudit.operators.checks import Check, bind_rules
from tableaudit.rules import Rule
from tableaudit.schemas import DATASETS, RULES, RULESETS
from tableaudit.session import map_concurrently
from tableaudit.sources.stores import TableStore


class DatasetUnavailableError(LookupError):
    """Raised when a dataset is not registered, or its table or connection doesn't exist."""


@dataclass(frozen=True)
class Dataset:
    name: str
    connection: str | None
    table: str | None
    key_column: str | None
    batch_column: str | None


class Registry:
    """Looks up datasets and rules in the catalog. `connections` maps connection names to stores.

    Only the metadata a job needs is collected to the driver: its dataset entries and one ruleset at a time.
    """

    def __init__(
        self, catalog: TableStore, connections: Mapping[str, TableStore]
    ) -> None:
        self.spark = catalog.spark
        self.catalog = catalog
        self.connections = dict(connections)

    def find(self, names: Iterable[str]) -> list[Dataset]:
        """Return the registered datasets matching `names` (case-insensitive)."""
        return self._datasets(
            is_in("upper(dataset_name)", [name.upper() for name in names])
        )

    def get(self, name: str) -> Dataset:
        for dataset in self.find([name]):
            return dataset
        raise DatasetUnavailableError(f"Dataset {name} is not registered.")

    def active(self) -> list[Dataset]:
        """Return the active datasets on the configured connections."""
        return self._datasets(
            f"is_active AND {is_in('connection_name', list(self.connections))}"
        )

    def read(self, dataset: Dataset) -> DataFrame:
        store = self.connections.get(dataset.connection)
        if store is None or not dataset.table:
            raise DatasetUnavailableError(
                f"{dataset.name} names no table on a known connection."
            )
        if store.lacks(dataset.table):
            raise DatasetUnavailableError(
                f"Table {dataset.table} of {dataset.name} does not exist."
            )
        return store.read(dataset.table)

    def available(self, datasets: Iterable[Dataset]) -> dict[str, DataFrame]:
        """Return DataFrames keyed by dataset name, skipping unavailable datasets."""

        def try_read(dataset: Dataset) -> tuple[str, DataFrame] | None:
            with suppress(DatasetUnavailableError):
                return dataset.name, self.read(dataset)

        return dict(filter(None, map_concurrently(self.spark, try_read, datasets)))

    def ruleset_in_force(self, dataset: Dataset) -> str | None:
        effective_ruleset = get_effective_rulesets(
            self._rows_of(RULESETS, dataset)
        ).first()
        return effective_ruleset and effective_ruleset.ruleset_id

    def rules(self, dataset: Dataset, ruleset_id: str | None) -> list[Rule]:
        rows = (
            self._rows_of(RULES, dataset)
            .filter(f"ruleset_id = {literal(ruleset_id)}")
            .collect()
        )
        return sorted(map(Rule.from_stored, rows), key=lambda rule: rule.rule_id)

    def rules_in_force(self, dataset: Dataset) -> list[Rule]:
        return self.rules(dataset, self.ruleset_in_force(dataset))

    def bind(self, df: DataFrame, rules: Sequence[Rule]) -> list[Check]:
        """Bind rules to `df` using registered parent tables. A missing parent fails only the rules referencing it."""
        parent_names = {
            rule.referenced_table for rule in rules if rule.rule_type == "FOREIGN_KEY"
        } - {None}
        return bind_rules(
            df, rules, self.available(self.find(parent_names)) if parent_names else {}
        )

    def _rows_of(self, table: str, dataset: Dataset) -> DataFrame:
        return self.catalog.read(table).filter(
            f"dataset_name = {literal(dataset.name)}"
        )

    def _datasets(self, condition: str) -> list[Dataset]:
        entries = self.catalog.read(DATASETS).filter(condition)
        columns = [
            "dataset_name",
            "connection_name",
            "object_name",
            "primary_key_column",
            "batch_column",
        ]
        return sorted(
            (Dataset(*row) for row in entries.select(columns).collect()),
            key=lambda dataset: dataset.name,
        )
