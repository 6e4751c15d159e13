"""Fuzzy-matches misspelled column names to the known columns of their dataset.

Similarity is 1 minus the edit distance between the lowercased names divided by the longer length. Pairwise
comparison is avoided: if two names are at most k edits apart and one is split into k + 1 segments, at least one
segment appears unchanged in the other, near its original position. An equi-join on the segments therefore finds
every match (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5(3), 2011).
"""

from pyspark.sql import DataFrame

from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import first_per_group

# Expressed as a percentage, so that a similarity of exactly 0.6 is evaluated with integer arithmetic.
MIN_SIMILARITY = 60

_COLUMN_KEYS = ["dataset_name", "column_key"]
_MAX_SEGMENT_LENGTH = -(-100 // (100 - MIN_SIMILARITY))


class ColumnIndex:
    """A lookup index of the known columns of all datasets, as returned by `metric_history.get_known_columns`."""

    def __init__(self, known_columns: DataFrame) -> None:
        self._known = Lookup(
            known_columns, _COLUMN_KEYS, longest="coalesce(max(length(column_key)), 0)"
        )

    def find(self, df: DataFrame) -> DataFrame:
        """Add `known_column`: the case-insensitive match for `column_name` within `dataset_name`, or null."""
        return self._known.join(
            with_sql_columns(df, column_key="lower(column_name)"), "left"
        )

    def resolve(self, df: DataFrame, fuzzy_match: bool = True) -> DataFrame:
        """Look up names like `find`. With `fuzzy_match`, unknown names fall back to the most similar column.

        `is_misspelled` is true for a name that is neither null, empty nor known. `resolved_column` is the known
        or most similar column in its stored spelling, with ties broken by ascending name, and `similarity` is
        the match's score. Both are null if no column meets the similarity threshold.
        """
        flagged_df = with_sql_columns(
            self.find(df),
            is_misspelled="coalesce(column_key != '', false) AND known_column IS NULL",
        )
        length_filter = f"length(column_key) <= {self._known.measured['longest'] * 100 // MIN_SIMILARITY}"
        names_df = (
            flagged_df.filter(f"is_misspelled AND {length_filter}")
            .select(_COLUMN_KEYS)
            .distinct()
        )
        if fuzzy_match and (misspelled := Lookup(names_df, _COLUMN_KEYS)).row_count:
            matched_df = Lookup(
                _find_closest_columns(misspelled.table, self._known.table), _COLUMN_KEYS
            ).join(flagged_df, "left")
        else:
            matched_df = with_sql_columns(
                flagged_df, closest_column="string(NULL)", similarity="double(NULL)"
            )
        return with_sql_columns(
            matched_df,
            resolved_column="coalesce(known_column, closest_column)",
            similarity="IF(known_column IS NULL, similarity, 1D)",
        ).drop("column_key", "known_column", "closest_column")


def _find_closest_columns(misspelled_df: DataFrame, known_df: DataFrame) -> DataFrame:
    typos_df = with_sql_columns(misspelled_df, typo_length="length(column_key)")
    substrings_df = (
        typos_df.selectExpr("*", "explode(sequence(0, typo_length - 1)) AS found_at")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_MAX_SEGMENT_LENGTH}, typo_length - found_at))) AS width",
        )
        .selectExpr(
            "* EXCEPT (width)", "substring(column_key, found_at + 1, width) AS piece"
        )
    )
    # At least one unchanged segment is preceded by no more edits than segments, and the same holds after it.
    position_filter = """abs(found_at - starts_at) <= piece_no
        AND abs(found_at - starts_at - (typo_length - known_length)) <= max_edits - piece_no"""
    scored_df = (
        substrings_df.join(
            _pieces(known_df, typos_df), ["dataset_name", "typo_length", "piece"]
        )
        .filter(position_filter)
        .selectExpr("*", "levenshtein(column_key, known_key, max_edits) AS edits")
        .filter("edits >= 0")
        .selectExpr(
            *_COLUMN_KEYS,
            "known_column AS closest_column",
            "1 - edits / greatest(typo_length, known_length) AS similarity",
        )
    )
    return first_per_group(scored_df, _COLUMN_KEYS, "similarity DESC, closest_column")


def _pieces(known_df: DataFrame, typos_df: DataFrame) -> DataFrame:
    """Split each known name into segments, once for each length in `typos_df` that could match it."""
    min_length = f"int((known_length * {MIN_SIMILARITY} + 99) DIV 100)"
    max_length = f"int(known_length * 100 DIV {MIN_SIMILARITY})"
    join_keys = ["dataset_name", "typo_length"]
    return (
        known_df.selectExpr(
            "dataset_name",
            "known_column",
            "column_key AS known_key",
            "length(column_key) AS known_length",
        )
        .selectExpr(
            "*", f"explode(sequence({min_length}, {max_length})) AS typo_length"
        )
        .join(typos_df.select(join_keys).distinct(), join_keys, "left_semi")
        .selectExpr(
            "*",
            f"int(greatest(known_length, typo_length) * {100 - MIN_SIMILARITY} DIV 100) AS max_edits",
        )
        .selectExpr("*", "explode(sequence(0, max_edits)) AS piece_no")
        .selectExpr(
            "*",
            "int(piece_no * known_length DIV (max_edits + 1)) AS starts_at",
            "int((piece_no + 1) * known_length DIV (max_edits + 1)) AS ends_at",
        )
        .selectExpr(
            "*", "substring(known_key, starts_at + 1, ends_at - starts_at) AS piece"
        )
    )
