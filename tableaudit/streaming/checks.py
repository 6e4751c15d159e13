"""Data quality checks for streaming DataFrames.

These checks use no watermark, because rows must be counted however late they arrive. Their state is stored in
RocksDB and holds only counts and min/max values, never rows.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableaudit.functions.sql import quote
from tableaudit.operators.checks import bind_rules, evaluate_checks
from tableaudit.operators.frames import aggregate_by
from tableaudit.operators.offenders import ViolationFinder
from tableaudit.rules import Rule
from tableaudit.session import run_concurrently
from tableaudit.sources.scratch import Scratch
from tableaudit.sources.stores import FileStore
from tableaudit.streaming.io import MicroBatchTable, Trigger, start_stream


class StreamingRuleEvaluator:
    """Evaluates row-level rules for each `by` group, such as a day, and updates the verdicts as late rows arrive."""

    def __init__(
        self,
        stream: DataFrame,
        rules: Sequence[Rule],
        by: Sequence[str],
        store: FileStore,
        name: str = "live_verdicts",
    ) -> None:
        if any(rule.rule_type in ("UNIQUENESS", "FOREIGN_KEY") for rule in rules):
            raise ValueError(
                "Check a stream's uniqueness with RepeatedKeys, and its foreign keys with Gate."
            )
        self._verdicts = evaluate_checks(stream, bind_rules(stream, rules), by)
        self._store, self._name = store, name

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        return start_stream(
            self._verdicts, self._replace, self._store, self._name, trigger, "complete"
        )

    def read(self) -> DataFrame:
        return self._store.read_or_empty(self._name, self._verdicts.schema.toDDL())

    def _replace(self, verdicts: DataFrame, _batch_id: int) -> None:
        self._store.write(verdicts, self._name, "overwrite")


class DuplicateKeyDetector:
    """Detects duplicate keys, however far apart they arrive, and reports their first and last `arrival` values."""

    def __init__(
        self,
        stream: DataFrame,
        key: str,
        arrival: str,
        store: FileStore,
        name: str = "repeated_keys",
    ) -> None:
        counts = aggregate_by(
            stream.filter(f"{quote(key)} IS NOT NULL"),
            [key],
            occurrences="count(1)",
            **{
                f"first_{arrival}": f"min({quote(arrival)})",
                f"last_{arrival}": f"max({quote(arrival)})",
            },
        )
        self._key = key
        self._repeated = counts.filter("occurrences > 1")
        self._table = MicroBatchTable(store, name, counts.schema.toDDL())

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        return start_stream(
            self._repeated,
            self._table.write,
            self._table.store,
            self._table.name,
            trigger,
            "update",
        )

    def read(self) -> DataFrame:
        return self._table.current([self._key])


class QuarantineRouter:
    """Routes valid rows to `<name>_accepted`, and invalid rows to `<name>_quarantine` with the violated `rule_ids`.

    Foreign keys are checked against a snapshot of `parents`, taken when a batch first needs them.
    """

    def __init__(
        self,
        stream: DataFrame,
        rules: Sequence[Rule],
        parents: Mapping[str, DataFrame],
        store: FileStore,
        name: str = "gate",
    ) -> None:
        if any(rule.rule_type == "UNIQUENESS" for rule in rules):
            raise ValueError(
                "A row can't be known to be unique when it arrives. Use RepeatedKeys."
            )
        self._stream = stream
        self.checks = bind_rules(stream, rules, parents)
        self._store = store
        self._name = name
        if errors := [check.defect for check in self.checks if check.defect]:
            raise ValueError(" ".join(errors))
        self._accepted = MicroBatchTable(
            store, f"{name}_accepted", stream.schema.toDDL()
        )
        self._quarantine = MicroBatchTable(
            store,
            f"{name}_quarantine",
            f"{stream.schema.toDDL()}, rule_ids array<string>",
        )

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        return start_stream(self._stream, self._route, self._store, self._name, trigger)

    def accepted(self) -> DataFrame:
        return self._accepted.read().drop("batch_id")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read().drop("batch_id")

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            outputs = zip(
                (self._accepted, self._quarantine),
                ViolationFinder(batch_df, self.checks).split(scratch),
            )
            run_concurrently(
                batch_df.sparkSession,
                *(partial(table.write, df, batch_id) for table, df in outputs),
            )
