"""Infers a regular expression that matches the typical format of a text column and excludes its outliers.

Spark reduces each value to a shape (a sequence of character class runs) and counts the shapes. They are then merged,
most frequent first, by minimum description length (Raman and Hellerstein, 2001): a shape generalizes an alternative,
becomes a new one or remains an outlier, whichever minimizes the encoding cost of the pattern and its values.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.fields import is_text
from tableaudit.functions.sql import literal, quote
from tableaudit.operators.checks import check_table
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.rules import Rule
from tableaudit.session import materialize

MIN_COVERAGE = 0.9
MAX_PATTERN_LENGTH = 300

# Maps each symbol to its regex character class and the approximate size of that class. Other printable ASCII
# characters represent themselves, except in a coarse shape, where '§' represents any punctuation.
_CHARACTER_CLASSES = {
    "A": ("A-Z", 26),
    "a": ("a-z", 26),
    "9": ("0-9", 10),
    "é": (r"\p{L}\p{M}", 100),
    "¤": (r"\P{Print}", 100),
    "§": (r"\p{Punct}", 32),
}
# A shape that is too rare or has too many runs is coarsened to its first symbol and the set of classes that follow.
# This caps a column at about 2,000 shapes while still covering all its values.
_RARE_FRACTION = 0.001
_MAX_RUNS = 24
# A run is fixed-length if at least this fraction of its shape's values have the same run length.
_FIXED_LENGTH_MIN_FRACTION = 0.97
# Pattern cost is amortized over this many values. Otherwise, every recurring defect in a large table would
# become an alternative.
_EFFECTIVE_SAMPLE_SIZE = 100
_BITS_PER_CHARACTER = 8
_BITS_PER_LENGTH = 4
# Cap the savings per value so that a few very long values can't justify an alternative.
_MAX_BITS_SAVED = 64


class _CharacterRun(NamedTuple):
    """A run of the character classes in `kinds`. `length` is None if variable; `characters` is the total over all values."""

    kinds: frozenset[str]
    length: int | None
    optional: bool
    characters: int

    @property
    def pattern(self) -> str:
        members = "".join(
            (
                _CHARACTER_CLASSES[kind][0]
                if kind in _CHARACTER_CLASSES
                else re.escape(kind)
            )
            for kind in sorted(self.kinds)
        )
        atom = (
            f"[{members}]"
            if len(self.kinds) > 1 or self.kinds & _CHARACTER_CLASSES.keys()
            else members
        )
        return atom + (
            "*"
            if self.optional
            else {None: "+", 1: ""}.get(self.length, f"{{{self.length}}}")
        )


class _Shape(NamedTuple):
    """A sequence of `runs` and its count of `values`, of which at least `fitting` also match the fixed run lengths."""

    runs: tuple[_CharacterRun, ...]
    values: int
    fitting: int

    @property
    def bits(self) -> float:
        """The number of bits needed to encode the values, given the shape."""
        alphabet_sizes = (
            sum(
                _CHARACTER_CLASSES[kind][1] if kind in _CHARACTER_CLASSES else 1
                for kind in run.kinds
            )
            for run in self.runs
        )
        length_bits = sum(
            _BITS_PER_LENGTH * (run.length is None) + run.optional for run in self.runs
        )
        return (
            sum(
                run.characters * math.log2(size)
                for run, size in zip(self.runs, alphabet_sizes)
            )
            + length_bits * self.values
        )


def learn_patterns(df: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Return `column_name`, `value_count`, `pattern` and exact `matching_rows` for each text column with non-null values.

    The pattern is an anchored Java regex of at most MAX_PATTERN_LENGTH characters that matches at least `min_coverage`
    of the values. Values are used as is, including empty strings. Column names and row order don't affect the pattern.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1.")
    pattern_rows = [
        dict(
            column_name=name,
            value_count=sum(shape.values for shape in shapes),
            pattern=_induce_pattern(shapes, min_coverage),
        )
        for name, shapes in _collect_shapes(df).items()
    ]
    rules = [
        Rule(row["column_name"], "PATTERN", row["column_name"], pattern=row["pattern"])
        for row in pattern_rows
    ]
    match_counts_df = check_table(df, rules).selectExpr(
        "column_name", "total_rows - offending_rows AS matching_rows"
    )
    patterns_df = create_local_dataframe(
        df.sparkSession,
        pattern_rows,
        "column_name string, value_count bigint, pattern string",
    )
    return materialize(patterns_df.join(match_counts_df, "column_name"))


def build_pattern_rules(patterns_df: DataFrame) -> dict[str, list[Rule]]:
    """Convert learned patterns to rules by `table_name`. Severity is WARNING, since some values are known not to match."""
    rulesets = defaultdict(list)
    for table, column, pattern in sorted(
        patterns_df.select("table_name", "column_name", "pattern").collect()
    ):
        rulesets[table].append(
            Rule(
                f"{table}.{column}/shape", "PATTERN", column, "WARNING", pattern=pattern
            )
        )
    return dict(rulesets)


def _collect_shapes(df: DataFrame) -> dict[str, list[_Shape]]:
    """Collect the shapes of each text column, most frequent first."""
    stack_args = [
        f"{literal(field.name)}, string({quote(field.name)})"
        for field in df.schema
        if is_text(field)
    ]
    if not stack_args:
        return {}
    symbol_by_regex = {
        r"[^\p{Print}\p{L}\p{M}]": "¤",
        r"[^\p{Print}¤]": "é",
        "[A-Z]": "A",
        "[a-z]": "a",
        "[0-9]": "9",
    }
    symbols_sql = reduce(
        lambda sql, regex: f"regexp_replace({sql}, {literal(regex)}, '{symbol_by_regex[regex]}')",
        symbol_by_regex,
        "value",
    )
    values_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (name, value)"
    ).filter("value IS NOT NULL")
    symbol_counts_df = aggregate_by(
        with_sql_columns(values_df, symbols=symbols_sql),
        ["name", "symbols"],
        size="count(1)",
    )
    runs_df = with_sql_columns(
        symbol_counts_df, runs=r"regexp_extract_all(symbols, r'(.)\1*+', 0)"
    )
    runs_df = materialize(
        with_sql_columns(
            runs_df,
            kinds="transform(runs, run -> left(run, 1))",
            runs="transform(runs, r -> length(r))",
        )
    )
    totals = dict(aggregate_by(runs_df, ["name"], size="sum(size)").collect())
    if not totals:
        return {}

    shape_counts_df = aggregate_by(
        runs_df.filter(f"size(kinds) <= {_MAX_RUNS}"),
        ["name", "kinds"],
        size="sum(size)",
    )
    frequent_df = shape_counts_df.filter(
        f"size >= {literal(totals)}[name] * {_RARE_FRACTION}D OR size(kinds) < 2"
    ).drop("size")
    normalized_df = with_sql_columns(
        runs_df, symbols=r"regexp_replace(symbols, r'\p{Punct}', '§')"
    )
    suffix_classes_sql = f"array_join(filter({literal([' ', *_CHARACTER_CLASSES])}, kind -> contains(substr(symbols, 2), kind)), '')"
    coarsened_df = with_sql_columns(
        Lookup(frequent_df, ["name", "kinds"]).join(
            normalized_df, "left", flag="is_sharp"
        ),
        kinds=f"IF(is_sharp, kinds, array(left(symbols, 1), {suffix_classes_sql}))",
        runs="IF(is_sharp, runs, array(1, length(symbols) - 1))",
    )
    lengths_df = coarsened_df.selectExpr(
        "name", "kinds", "size", "posexplode_outer(runs) AS (place, length)"
    )
    run_stats_df = aggregate_by(
        aggregate_by(
            lengths_df, ["name", "kinds", "place", "length"], size="sum(size)"
        ),
        ["name", "kinds", "place"],
        total="sum(size)",
        usual="max(struct(size, length))",
        characters="sum(size * length)",
    )
    stats_by_shape = defaultdict(list)
    shapes = defaultdict(list)
    for run in sorted(
        run_stats_df.collect(), key=lambda run: (-run.total, run.kinds, run.place or 0)
    ):
        stats_by_shape[run.name, tuple(run.kinds)].append(run)
    for (name, kinds), run_stats in stats_by_shape.items():
        total = run_stats[0].total
        fixed_flags = [
            run.usual.size >= _FIXED_LENGTH_MIN_FRACTION * total for run in run_stats
        ]
        shape_runs = (
            _CharacterRun(
                frozenset(kind),
                run.usual.length if is_fixed else None,
                False,
                run.characters,
            )
            for kind, run, is_fixed in zip(kinds, run_stats, fixed_flags)
        )
        length_mismatches = sum(
            total - run.usual.size
            for run, is_fixed in zip(run_stats, fixed_flags)
            if is_fixed
        )
        shapes[name].append(_Shape(tuple(shape_runs), total, total - length_mismatches))
    return shapes


def _induce_pattern(shapes: Sequence[_Shape], min_coverage: float) -> str:
    total = sum(shape.values for shape in shapes)
    if sum(shape.fitting for shape in shapes) < min_coverage * total:
        shapes = [
            _Shape(tuple(run._replace(length=None) for run in runs), count, count)
            for runs, count, _ in shapes
        ]

    def description_length(alternatives: list[_Shape]) -> float:
        pattern_bits = (
            len(_pattern(alternatives))
            * _BITS_PER_CHARACTER
            * total
            / _EFFECTIVE_SAMPLE_SIZE
        )
        return pattern_bits + sum(
            alt.bits + alt.values * math.log2(total / alt.values)
            for alt in alternatives
        )

    selected: list[_Shape] = []
    for shape in shapes:
        candidates = (
            candidate
            for candidate in _iter_generalizations(selected, shape)
            if len(_pattern(candidate)) <= MAX_PATTERN_LENGTH
        )
        best = min(candidates, key=description_length)
        raw_bits = _BITS_PER_CHARACTER * (
            shape.values + sum(run.characters for run in shape.runs)
        )
        outlier_bits = min(raw_bits, shape.bits + _MAX_BITS_SAVED * shape.values)
        if (
            sum(alt.fitting for alt in selected) < min_coverage * total
            or description_length(best) < description_length(selected) + outlier_bits
        ):
            selected = best
    return _pattern(selected)


def _iter_generalizations(
    selected: list[_Shape], shape: _Shape
) -> Iterator[list[_Shape]]:
    """Yield candidates that cover `shape`: append it, merge it into an alternative, or collapse all into one run.

    The single-run candidate ensures that a short pattern is always available.
    """
    all_shapes = [*selected, shape]
    yield all_shapes
    yield from (
        [*selected[:index], _merge_shapes(alt, shape), *selected[index + 1 :]]
        for index, alt in enumerate(selected)
    )
    runs, value_counts, match_counts = zip(*all_shapes)
    yield [_Shape(_merge_runs(*runs), sum(value_counts), sum(match_counts))]


def _merge_shapes(first: _Shape, second: _Shape) -> _Shape:
    """Merge runs pairwise from both ends while the classes of `first` contain those of `second`, then collapse the rest."""

    def merge_prefix(
        left_runs: Sequence[_CharacterRun], right_runs: Sequence[_CharacterRun]
    ) -> list[_CharacterRun]:
        pairs = takewhile(
            lambda pair: pair[0].kinds >= pair[1].kinds, zip(left_runs, right_runs)
        )
        return [run for left, right in pairs for run in _merge_runs([left], [right])]

    prefix = merge_prefix(first.runs, second.runs)
    remainders = [shape.runs[len(prefix) :] for shape in (first, second)]
    suffix = merge_prefix(*(remainder[::-1] for remainder in remainders))
    middle = _merge_runs(
        *(remainder[: len(remainder) - len(suffix)] for remainder in remainders)
    )
    return _Shape(
        (*prefix, *middle, *suffix[::-1]),
        first.values + second.values,
        first.fitting + second.fitting,
    )


def _merge_runs(*sequences: Sequence[_CharacterRun]) -> tuple[_CharacterRun, ...]:
    """Return a single run that covers all the run `sequences`, or an empty tuple if they are all empty."""
    runs = [run for sequence in sequences for run in sequence]
    if not runs:
        return ()
    lengths = {sum(run.length or 0 for run in sequence) for sequence in sequences}
    length = (
        lengths.pop() if len(lengths) == 1 and all(run.length for run in runs) else None
    )
    optional = any(all(run.optional for run in sequence) for sequence in sequences)
    kinds = frozenset().union(*(run.kinds for run in runs))
    return (
        _CharacterRun(kinds, length, optional, sum(run.characters for run in runs)),
    )


def _pattern(alternatives: Sequence[_Shape]) -> str:
    body = "|".join(
        "".join(run.pattern for run in shape.runs) for shape in alternatives
    )
    return f"^(?:{body})$" if len(alternatives) > 1 else f"^{body}$"
