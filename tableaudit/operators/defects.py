"""Injects defects into any table, so that rules and monitors can be tested at full scale.

Whether a row is affected depends only on the seed and its key. Rows with the same key are therefore affected
identically, the result is independent of row order, and no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.draws import KeyedRandom
from tableaudit.functions.fields import require_field, type_to_sql
from tableaudit.functions.sql import literal, quote
from tableaudit.functions.times import midnight
from tableaudit.operators.frames import with_sql_columns, aggregate_by

# Values used to inject type mismatches. None of the words can be parsed as a number or a boolean.
WORDS_FOR_NUMBERS = ("unknown", "pending", "varies", "free", "several")
NUMBER_FOR_TEXT = "9999"


@dataclass(frozen=True)
class Defect:
    """A data defect defined in SQL: a row predicate (`hit`), replacement values, and the sampled value (`detail`)."""

    hit: str
    changes: Mapping[str, str] = field(default_factory=dict)
    detail: str = "NULL"
    turns_into_text: bool = False
    repeats_row: bool = False


class ExtremeSale(NamedTuple):
    """A type of outlier sale, with its rate and inclusive quantity and price ranges."""

    rate: float
    quantity: tuple[int, int]
    price: tuple[float, float]


class VolumeSpike(NamedTuple):
    """A spike that moves a fraction of all rows to `day`, from `first_hour` to the end of `last_hour`."""

    day: date
    rate: float
    first_hour: int = 0
    last_hour: int = 23


def inject(
    df: DataFrame, *defects: Defect, copy_marker: str | None = None
) -> DataFrame:
    """Return all of `df` with `defects` applied in order. `copy_marker` names a column that flags injected duplicates."""
    for defect in defects:
        changes = {}
        for name, value in defect.changes.items():
            target = require_field(df.schema, name)
            sql_type = (
                "string" if defect.turns_into_text else type_to_sql(target.dataType)
            )
            changes[target.name] = (
                f"IF({defect.hit}, CAST({value} AS {sql_type}), CAST({quote(target.name)} AS {sql_type}))"
            )
        df = with_sql_columns(df, **changes)
        if defect.repeats_row:
            duplicate_expr = (
                f"explode(IF({defect.hit}, array(false, true), array(false)))"
            )
            df = (
                with_sql_columns(df, **{copy_marker: duplicate_expr})
                if copy_marker
                else with_sql_columns(df, _copy=duplicate_expr).drop("_copy")
            )
    return df


def nulls(rng: KeyedRandom, column: str, rate: float) -> Defect:
    return Defect(rng.chance(f"nulls/{column}", rate), {column: "NULL"})


def out_of_domain(rng: KeyedRandom, column: str, rate: float, value: str) -> Defect:
    return Defect(rng.chance(f"out of domain/{column}", rate), {column: literal(value)})


def make_negative_value_defect(rng: KeyedRandom, column: str, rate: float) -> Defect:
    value = quote(column)
    return Defect(
        rng.chance(f"negatives/{column}", rate),
        {column: f"IF({value} > 0, -{value}, {value})"},
    )


def make_inconsistent_total_defect(
    rng: KeyedRandom, column: str, rate: float, low: float = 0.5, high: float = 1.5
) -> Defect:
    """Build a defect that scales a derived amount by a factor from `low` to `high`, recorded in `detail`."""
    is_affected = rng.chance(f"totals/{column}", rate)
    factor = rng.uniform(f"totals/{column}/factor", low, high)
    return Defect(
        is_affected,
        {column: f"round({quote(column)} * {factor}, 2)"},
        f"IF({is_affected}, {factor}, NULL)",
    )


def duplicates(rng: KeyedRandom, rate: float) -> Defect:
    return Defect(rng.chance("duplicates", rate), repeats_row=True)


def orphans(
    rng: KeyedRandom,
    orphan_key_ranges: Mapping[str, range],
    rate: float,
    all_keys: bool = True,
) -> Defect:
    """Build a defect that sets foreign keys from `orphan_key_ranges`: all columns if `all_keys`, otherwise one per row."""
    changes = {}
    for index, (column, keys) in enumerate(orphan_key_ranges.items()):
        is_selected = (
            "true"
            if all_keys
            else f"{rng.integer('orphans/which', 0, len(orphan_key_ranges) - 1)} = {index}"
        )
        changes[column] = (
            f"IF({is_selected}, {rng.integer(f'orphans/{column}', keys[0], keys[-1])}, {quote(column)})"
        )
    return Defect(rng.chance("orphans", rate), changes)


def get_next_keys(df: DataFrame, key: str, count: int) -> range:
    """Return the next `count` integers after the maximum key in `df`."""
    max_key = aggregate_by(df, greatest=f"max({quote(key)})").first().greatest or 0
    return range(max_key + 1, max_key + 1 + count)


def outliers(
    rng: KeyedRandom,
    quantity_col: str,
    price_col: str,
    total_col: str,
    specs: Mapping[str, ExtremeSale],
) -> Defect:
    """Build a defect that gives sales an extreme quantity and price and a matching total. `detail` is the outlier type."""
    outlier_type = rng.weighted(
        f"outliers/{total_col}", {name: spec.rate for name, spec in specs.items()}
    )
    quantity_expr = _case_sql(
        outlier_type,
        {
            name: rng.integer("outliers/quantity", *spec.quantity)
            for name, spec in specs.items()
        },
    )
    price_expr = _case_sql(
        outlier_type,
        {
            name: rng.amount("outliers/price", *spec.price)
            for name, spec in specs.items()
        },
    )
    changes = {
        quantity_col: quantity_expr,
        price_col: price_expr,
        total_col: f"round({quantity_expr} * {price_expr}, 2)",
    }
    return Defect(f"({outlier_type} IS NOT NULL)", changes, outlier_type)


def make_extreme_amount_defect(
    rng: KeyedRandom, column: str, rate: float, low: float, high: float
) -> Defect:
    """Build a defect that replaces a standalone amount, one with no associated quantity and price."""
    return Defect(
        rng.chance(f"extremes/{column}", rate),
        {column: rng.amount(f"extremes/{column}/to", low, high)},
    )


def make_volume_spike_defect(
    rng: KeyedRandom, column: str, spikes: Sequence[VolumeSpike]
) -> Defect:
    """Build a defect that moves timestamps to a whole second on one of the spike days, recorded in `detail`."""
    day = rng.weighted(f"spikes/{column}", {spike.day: spike.rate for spike in spikes})
    timestamps = {
        spike.day: rng.second(
            f"spikes/{column}/second",
            midnight(spike.day) + timedelta(hours=spike.first_hour),
            midnight(spike.day) + timedelta(hours=spike.last_hour + 1),
        )
        for spike in spikes
    }
    return Defect(f"({day} IS NOT NULL)", {column: _case_sql(day, timestamps)}, day)


def make_future_date_defect(
    rng: KeyedRandom, column: str, rate: float, now: datetime, max_days: int = 365
) -> Defect:
    """Build a defect that sets timestamps to a whole number of days after `now`."""
    future_timestamp = f"timestampadd(DAY, {rng.integer(f'future/{column}/days', 1, max_days)}, {literal(now)})"
    return Defect(rng.chance(f"future/{column}", rate), {column: future_timestamp})


def make_non_numeric_defect(rng: KeyedRandom, column: str, rate: float) -> Defect:
    """Build a defect that writes words to a numeric column, which requires casting the column to string."""
    word = rng.choice(f"words/{column}/word", WORDS_FOR_NUMBERS)
    return Defect(
        rng.chance(f"words/{column}", rate), {column: word}, turns_into_text=True
    )


def make_numeric_text_defect(rng: KeyedRandom, column: str, rate: float) -> Defect:
    return Defect(
        rng.chance(f"numbers/{column}", rate), {column: literal(NUMBER_FOR_TEXT)}
    )


def _case_sql(selector: str, branches: Mapping[object, str]) -> str:
    return f"CASE {selector} {' '.join(f'WHEN {literal(case)} THEN {sql}' for case, sql in branches.items())} END"
