"""Deterministic pseudorandom values derived from a seed, a label and a row key.

Unlike `rand`, they don't depend on partitioning or row order, and task retries produce the same values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from tableaudit.functions.sql import literal, quote


@dataclass(frozen=True)
class KeyedRandom:
    """Generates random values by hashing the `key` column(s). Different labels give independent samples."""

    key: str | Sequence[str]
    seed: int

    def bits(self, label: str) -> str:
        columns = [self.key] if isinstance(self.key, str) else self.key
        return f"xxhash64({literal(f'{self.seed}/{label}')}, {', '.join(map(quote, columns))})"

    def unit(self, label: str) -> str:
        """Sample uniformly from [0, 1)."""
        return f"(shiftrightunsigned({self.bits(label)}, 11) / {2**53}D)"

    def chance(self, label: str, probability: float) -> str:
        """Sample a boolean that is true with the given probability."""
        _validate_rates([probability])
        return f"({self.unit(label)} < {literal(probability)})"

    def uniform(self, label: str, low: float, high: float) -> str:
        return f"({literal(low)} + {self.unit(label)} * {literal(high - low)})"

    def integer(self, label: str, low: int, high: int) -> str:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return f"({literal(low)} + pmod({self.bits(label)}, {high - low + 1}))"

    def amount(self, label: str, low: float, high: float) -> str:
        """Sample an amount with two decimal places uniformly from `low` to `high`, inclusive."""
        return f"({self.integer(label, round(low * 100), round(high * 100))} / 100D)"

    def normal(self, label: str, mean: float, stddev: float) -> str:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = f"sqrt(-2 * ln(1 - {self.unit(f'{label}/radius')}))"
        return f"({literal(mean)} + {literal(stddev)} * {radius} * cos(2 * pi() * {self.unit(label)}))"

    def second(self, label: str, start: datetime, end: datetime) -> str:
        """Sample a timestamp in [`start`, `end`) at a whole-second offset from `start`."""
        offset = self.integer(label, 0, int((end - start).total_seconds()) - 1)
        return f"timestampadd(SECOND, {offset}, {literal(start)})"

    def choice(self, label: str, options: Sequence) -> str:
        """Sample uniformly from `options`."""
        return (
            f"{literal(list(options))}[int({self.integer(label, 0, len(options) - 1)})]"
        )

    def weighted(self, label: str, probabilities: Mapping[object, float]) -> str:
        """Sample an option using the given probabilities. If they sum to less than 1, the remainder yields null."""
        _validate_rates(list(probabilities.values()))
        thresholds = (
            round(float(threshold), 12)
            for threshold in accumulate(probabilities.values())
        )
        cases = (
            f"WHEN {self.unit(label)} < {literal(threshold)} THEN {literal(option)}"
            for option, threshold in zip(probabilities, thresholds)
        )
        return f"CASE {' '.join(cases)} END"


def _validate_rates(rates: list[float]) -> None:
    if not (all(rate >= 0 for rate in rates) and round(sum(rates), 12) <= 1):
        raise ValueError(
            f"Rates must not be negative or add up to more than 1: {rates}"
        )
