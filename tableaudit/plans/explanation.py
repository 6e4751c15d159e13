"""Job that identifies the data slices that account for a dataset's rule failures."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tableaudit.operators.batches import filter_batch
from tableaudit.operators.slices import TOP_SLICES, explain_failures
from tableaudit.sources.registry import Registry


def explain_dataset(
    registry: Registry,
    dataset_name: str,
    attributes: Sequence[str] | Mapping[str, str],
    limit: int = TOP_SLICES,
    batch_date: date | None = None,
) -> DataFrame:
    """Run `explain_failures` with a dataset's active rules of all severity levels, on the full table or one batch."""
    dataset = registry.get(dataset_name)
    table_df = registry.read(dataset)
    batch_df = (
        filter_batch(table_df, dataset.batch_column, batch_date)
        if batch_date
        else table_df
    )
    return explain_failures(
        batch_df,
        registry.bind(table_df, registry.rules_in_force(dataset)),
        attributes,
        limit,
    )
