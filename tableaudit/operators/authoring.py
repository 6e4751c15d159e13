"""Generate validated rules in bulk from a DataFrame of natural-language requests."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from tableaudit.functions import phrasebook
from tableaudit.functions.numbers import finite_or_null
from tableaudit.functions.sql import literal
from tableaudit.operators.catalog import review_rules
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.metric_history import (
    SERIES_KEYS,
    get_latest_profiles,
    pivot_profiles,
)
from tableaudit.operators.rule_documents import get_latest_entries, extract_log_rules
from tableaudit.session import run_concurrently, materialize, materialize_measuring

MAX_REFINEMENTS = 2
EXAMPLES_PER_DATASET = 3
NOT_BLANK_PATTERN = r"\S"

RULE_COLUMNS = [
    "rule_type",
    "column_name",
    "level",
    "threshold",
    "min_value",
    "max_value",
    "allowed_values",
]

# An author takes requests (doc_id, dataset_name, prompt, and `feedback` on the previous draft) and the refinement
# number. It returns drafts with doc_id, position, dataset_name and RULE_COLUMNS in canonical form. Optional columns are
# `pattern`, `params` and `doubt`, an error message that marks the draft as invalid.
type Author = Callable[[DataFrame, int], DataFrame]


def author_rules(
    requests: DataFrame,
    author: Author,
    columns: ColumnIndex,
    max_refinements: int = MAX_REFINEMENTS,
) -> DataFrame:
    """Draft and validate rules for each request, retrying failed requests with validation feedback.

    Returns one row per rule in each request's final draft, with the number of `refinements` used, a `message`, and
    the request's `outcome`: 'accepted' if all its rules are valid, otherwise 'rejected'. A request that produced no
    rules gets a single row with null rule fields.
    """
    pending_df = with_sql_columns(requests, feedback="string(NULL)")
    results = []
    for refinement in range(max_refinements + 1):
        reviewed_df = review_rules(
            materialize(author(pending_df, refinement)), columns, must_be_complete=True
        )
        if "doubt" in reviewed_df.columns:
            flagged_df = with_sql_columns(
                reviewed_df,
                is_invalid="is_invalid OR doubt IS NOT NULL",
                message="coalesce(doubt, message)",
            )
            reviewed_df = flagged_df.drop("doubt")
        drafts = aggregate_by(
            reviewed_df.drop("dataset_name", "is_healed").selectExpr(
                "doc_id", "is_invalid", "struct(* EXCEPT (doc_id, is_invalid)) AS rule"
            ),
            ["doc_id"],
            is_valid="NOT bool_or(is_invalid)",
            rules="array_sort(collect_list(rule), (a, b) -> a.position - b.position)",
        )
        validated_df, counts = materialize_measuring(
            pending_df.join(drafts, "doc_id", "left").fillna({"is_valid": False}),
            failed="count_if(NOT is_valid)",
        )
        is_last = refinement == max_refinements or not counts["failed"]
        results.append(
            with_sql_columns(
                validated_df if is_last else validated_df.filter("is_valid"),
                refinements=str(refinement),
            )
        )
        if is_last:
            break
        pending_df = validated_df.filter("NOT is_valid").selectExpr(
            *requests.columns, "coalesce(to_json(rules), '[]') AS feedback"
        )
    return union_all(results).selectExpr(
        "doc_id",
        "dataset_name",
        "inline_outer(rules)",
        "refinements",
        "IF(is_valid, 'accepted', 'rejected') AS outcome",
    )


def get_recent_examples(
    entries: DataFrame, limit: int = EXAMPLES_PER_DATASET
) -> DataFrame:
    """Return each dataset's latest approved log entries that contain rules."""
    return get_latest_entries(
        with_sql_columns(
            entries.filter("approved AND size(rules) > 0"), dataset="upper(dataset)"
        ),
        limit,
    )


class TemplateRuleAuthor:
    """Template-based rule author that needs no language model and rejects requests it cannot fully parse.

    Each clause that matches a `phrasebook` template produces one rule. In every draft, references to earlier rules
    are resolved against the dataset's three latest examples in the log `entries`. Missing bounds are filled from those
    examples, falling back to the profile. A request is never used as its own example. The first draft uses column
    names as written. Refinements also fuzzy-match column names, including parent columns that the feedback reports
    as invalid.

    Completeness checks accept blank strings, so a clause that forbids blanks in a text column also adds a pattern rule
    after the request's other rules. Text columns are identified by `types` (dataset_name, column_name, is_text) if
    given. Otherwise, any profiled column that is neither numeric nor boolean is treated as text.
    """

    def __init__(
        self,
        entries: DataFrame,
        metrics: DataFrame,
        columns: ColumnIndex,
        types: DataFrame | None = None,
    ) -> None:
        # Fetch one extra example, in case the request itself is among the latest and gets excluded.
        examples = get_recent_examples(entries, EXAMPLES_PER_DATASET + 1)
        rules = extract_log_rules(examples).join(
            examples.select("doc_id", "recency", "prompt"), "doc_id"
        )
        examples_sql = f"sort_array(collect_list(struct(recency, position, prompt, {', '.join(RULE_COLUMNS)})))"
        is_text = (
            "coalesce(minimum, maximum) IS NULL AND (n_boolean > n_string) IS NOT TRUE"
        )
        profiles = with_sql_columns(
            pivot_profiles(get_latest_profiles(metrics)), is_text=is_text
        )
        if types is not None:
            profiles = types.join(profiles.drop("is_text"), SERIES_KEYS, "left")
        self._columns = columns
        self._examples, self._profiles = run_concurrently(
            entries.sparkSession,
            lambda: Lookup(
                aggregate_by(rules, ["dataset_name"], examples=examples_sql),
                ["dataset_name"],
            ),
            lambda: Lookup(
                profiles.select(*SERIES_KEYS, "minimum", "maximum", "is_text"),
                SERIES_KEYS,
            ),
        )

    def __call__(self, requests: DataFrame, refinement: int) -> DataFrame:
        parsed_df = materialize(_parse_clauses(requests))
        resolved_df = self._columns.resolve(
            self._with_healed_parents(parsed_df) if refinement else parsed_df,
            refinement > 0,
        )
        # Don't treat extra words, as in 'average total_amount', as a misspelled column name.
        normalized_names = (
            f"translate(lower({name}), ' _.', '')"
            for name in ("column_name", "resolved_column")
        )
        is_plausible_match = f"(NOT contains(column_name, ' ') OR levenshtein({', '.join(normalized_names)}) <= 1)"
        error_sql = f"""CASE
            WHEN rule_type IS NULL THEN format_string('The wording "%s" is not understood.', clause)
            WHEN is_misspelled AND (resolved_column IS NULL OR NOT {is_plausible_match})
                THEN format_string('Column %s does not exist.', column_name) END"""
        drafts = with_sql_columns(
            resolved_df,
            doubt=error_sql,
            column_name="coalesce(resolved_column, column_name)",
        )
        enriched_df = _with_not_blank_patterns(
            self._with_open_bounds(self._with_earlier_rules(drafts))
        )
        return enriched_df.select(
            "doc_id",
            "position",
            "dataset_name",
            *RULE_COLUMNS,
            "pattern",
            "params",
            "doubt",
        )

    def _with_healed_parents(self, drafts: DataFrame) -> DataFrame:
        feedback_sql = (
            "from_json(feedback, 'array<struct<position: int, message: string>>')"
        )
        has_parent_error = f"exists({feedback_sql}, rule -> rule.position = position AND contains(rule.message, 'The parent '))"
        parents_df = drafts.selectExpr(
            "struct(*) AS draft",
            "upper(params['referenced_table']) AS dataset_name",
            f"IF({has_parent_error}, params['referenced_column'], NULL) AS column_name",
        )
        corrected_params = "transform_values(params, (key, value) -> IF(key = 'referenced_column', nvl(found, value), value))"
        resolved_df = self._columns.resolve(parents_df).selectExpr(
            "draft.*", "resolved_column AS found"
        )
        return with_sql_columns(resolved_df, params=corrected_params).drop("found")

    def _with_earlier_rules(self, drafts: DataFrame) -> DataFrame:
        """Filter `examples` to the draft's column and resolve references to earlier rules using the latest match."""
        other_examples = "filter(examples, e -> NOT e.prompt <=> prompt)"
        latest_ranks = f"slice(array_distinct({other_examples}.recency), 1, {EXAMPLES_PER_DATASET})"
        is_relevant = f"array_contains({latest_ranks}, e.recency) AND lower(e.column_name) = lower(column_name)"
        enriched_df = with_sql_columns(
            self._examples.join(drafts, "left"),
            examples=f"filter({other_examples}, e -> {is_relevant})",
        )
        is_reference = f"rule_type = {literal(phrasebook.LIKE_EARLIER)}"
        inherited_columns = [
            name for name in RULE_COLUMNS if name not in ("column_name", "level")
        ]
        return with_sql_columns(
            enriched_df,
            **{
                name: f"IF({is_reference}, get(examples, 0).{name}, {name})"
                for name in inherited_columns
            },
            doubt=f"nvl(doubt, IF({is_reference} AND get(examples, 0) IS NULL, 'The column has no recent rule.', NULL))",
        )

    def _with_open_bounds(self, drafts: DataFrame) -> DataFrame:
        def build_bound_sql(name: str, profile_column: str) -> str:
            rule_type = literal(name.upper())
            example_bound = (
                f"get(filter(examples, e -> e.rule_type = {rule_type}), 0).{name}"
            )
            return f"IF(rule_type = {rule_type}, coalesce({name}, {example_bound}, {finite_or_null(profile_column)}), {name})"

        profiled_df = self._profiles.join(drafts, "left")
        return with_sql_columns(
            profiled_df,
            min_value=build_bound_sql("min_value", "minimum"),
            max_value=build_bound_sql("max_value", "maximum"),
        )


def _with_not_blank_patterns(drafts: DataFrame) -> DataFrame:
    """Add not-blank pattern rules. Patterns apply to every row, so requests that allow some blanks are invalid."""
    needs_pattern = f"rule_type = 'COMPLETENESS' AND is_text AND {phrasebook.forbids_blanks('clause')}"
    exploded_df = with_sql_columns(
        drafts,
        is_added=f"explode(IF({needs_pattern}, array(false, true), array(false)))",
    )
    return with_sql_columns(
        exploded_df,
        position="IF(is_added, position + clause_count, position)",
        rule_type="IF(is_added, 'PATTERN', rule_type)",
        threshold="IF(is_added, NULL, threshold)",
        pattern=f"IF(is_added, {literal(NOT_BLANK_PATTERN)}, NULL)",
        doubt="coalesce(doubt, IF(is_added AND threshold < 1, 'No rule allows a share of blank texts.', NULL))",
    )


def _parse_clauses(requests: DataFrame) -> DataFrame:
    """Return one row per clause with its explicitly stated rule fields. `rule_type` is null if parsing fails."""
    split_df = with_sql_columns(requests, clauses=phrasebook.split_clauses("prompt"))
    clauses_df = split_df.selectExpr(
        "*",
        "size(clauses) AS clause_count",
        "posexplode(clauses) AS (position, clause)",
    )
    # Parse inside a generator (explode) so the expression is evaluated once instead of once per field.
    parse_sql = f"transform(array({phrasebook.normalize_clause('clause')}), core -> {phrasebook.parse_clause('core')})"
    parent_params = """map(
        'referenced_table', split_part(said.parent, '.', 1),
        'referenced_column', coalesce(nullif(split_part(said.parent, '.', 2), ''), said.column))"""
    percent = "coalesce(said.percent, string(100 - try_cast(said.missing_percent AS decimal(15, 6))))"
    fraction = f"try_cast(concat({percent}, 'e-2') AS double)"
    return with_sql_columns(
        clauses_df.selectExpr("*", f"explode({parse_sql}) AS said"),
        rule_type="said.rule_type",
        column_name="said.column",
        level=phrasebook.parse_level("clause"),
        threshold=f"coalesce({phrasebook.parse_slot_number('said.threshold')}, {fraction})",
        min_value=f"IF(said.positive != '', {literal(math.ulp(0))}, {phrasebook.parse_slot_number('said.low')})",
        max_value=phrasebook.parse_slot_number("said.high"),
        allowed_values=phrasebook.parse_slot_values(
            "coalesce(said.values, said.codes)"
        ),
        params=f"IF(said.parent IS NULL, NULL, {parent_params})",
    ).drop("said")
