"""Nightly job that profiles and validates all active datasets."""

from datetime import date

from tableaudit.functions.times import utc_now
from tableaudit.plans.profiling import profile_dataset
from tableaudit.plans.validation import DatasetValidator
from tableaudit.session import map_concurrently
from tableaudit.sources.history import HistoryStore, Run
from tableaudit.sources.registry import Dataset, Registry


def sweep(
    registry: Registry, history: HistoryStore, batch_date: date | None = None
) -> list[Run]:
    """Profile each active dataset, then validate its batch. Errors are isolated per dataset and recorded as FAILED runs."""
    day = batch_date or utc_now().date()

    def profile_and_validate(dataset: Dataset) -> list[Run | None]:
        return [
            profile_dataset(registry, history, dataset),
            DatasetValidator(registry, history, dataset).run(day),
        ]

    return [
        run
        for runs in map_concurrently(
            registry.spark, profile_and_validate, registry.active()
        )
        for run in runs
        if run
    ]
