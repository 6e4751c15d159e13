"""Idempotent jobs that ingest rule documents into the catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from tableaudit.functions.rule_fields import default_ruleset_id
from tableaudit.functions.sql import is_in
from tableaudit.functions.times import utc_now
from tableaudit.operators.catalog import (
    NEW_RULE_ID_SQL,
    to_stored_rules,
    build_missing_default_rulesets,
    filter_new_rules,
    review_rules,
    rule_identity_sql,
)
from tableaudit.operators.checks import check_tables
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.rule_documents import (
    extract_config_constraints,
    parse_log_entries,
    extract_log_rules,
    parse_configs,
    parse_replies,
    extract_reply_rules,
)
from tableaudit.rules import Rule
from tableaudit.schemas import RULES, RULESETS, SCHEMAS
from tableaudit.session import run_concurrently, materialize, materialize_measuring
from tableaudit.sources.stores import TableStore
from tableaudit.sources.text_files import write_json_lines

_CANDIDATE_SCHEMA = """
    doc_id string, position int, dataset_name string, rule_type string, column_name string, level string,
    threshold double, min_value double, max_value double, allowed_values array<string>, pattern string,
    params map<string, string>"""


class IntakeResult(NamedTuple):
    """Rules from accepted documents, plus the doc_id and reason for each rejected document."""

    rules: DataFrame
    rejected: DataFrame


class ReviewResult(NamedTuple):
    """The outcome of each request, plus a message for each auto-corrected or invalid rule."""

    outcomes: DataFrame
    messages: DataFrame


@dataclass(frozen=True)
class RuleCatalog:
    """An append-only catalog of rules and rulesets. New rows are attributed to `author`."""

    store: TableStore
    author: str = "tableaudit"

    @classmethod
    def create(cls, store: TableStore) -> Self:
        """Create an empty catalog in a store that doesn't have one yet."""
        store.write_tables(
            {
                table: create_local_dataframe(store.spark, [], SCHEMAS[table])
                for table in (RULES, RULESETS)
            }
        )
        return cls(store)

    def ensure_default_rulesets(self, datasets: DataFrame) -> DataFrame:
        """Create a default ruleset for each `dataset_name` that lacks one, and return the new rulesets."""
        new_rulesets = build_missing_default_rulesets(
            datasets, self.store.read(RULESETS), self.author, utc_now()
        )
        new_rulesets, stats = materialize_measuring(new_rulesets, rows="count(1)")
        if stats["rows"]:
            self.store.write(new_rulesets, RULESETS)
        return new_rulesets

    def add(self, candidates: DataFrame) -> DataFrame:
        """Append and return the candidate rules that aren't already in their dataset's default ruleset."""
        (new_rules, stats), _ = run_concurrently(
            self.store.spark,
            lambda: materialize_measuring(
                filter_new_rules(candidates, self.store.read(RULES)), rows="count(1)"
            ),
            lambda: self.ensure_default_rulesets(candidates),
        )
        if stats["rows"]:
            self.store.write(to_stored_rules(new_rules, self.author, utc_now()), RULES)
        return new_rules

    def add_rules(self, rules_by_dataset: Mapping[str, Sequence[Rule]]) -> DataFrame:
        """Like `add`, but takes rules keyed by dataset name. The catalog assigns its own rule ids."""
        candidates = (
            {
                **asdict(rule),
                "doc_id": rule.rule_id,
                "position": position,
                "dataset_name": dataset.upper(),
                "column_name": rule.column,
                "params": {
                    "referenced_table": rule.referenced_table,
                    "referenced_column": rule.referenced_column,
                },
            }
            for dataset, rules in rules_by_dataset.items()
            for position, rule in enumerate(rules)
        )
        return self.add(
            create_local_dataframe(self.store.spark, candidates, _CANDIDATE_SCHEMA)
        )

    def adopt(self, proposals: DataFrame) -> DataFrame:
        """Add `approved` proposals that aren't in the catalog yet. If that column is missing, all count as approved.

        Proposals are rules in canonical form with a `source` and a `proposal_id`. Each is returned with its identity
        fields and an `outcome`: declined, present or added. Added proposals also get a `ruleset_id` and `rule_id`.
        """
        approved_sql = "approved IS TRUE" if "approved" in proposals.columns else "true"
        candidates = materialize(
            with_sql_columns(
                proposals,
                approved=approved_sql,
                doc_id="proposal_id",
                position="source",
            )
        )
        new_rules = self.add(candidates.filter("approved")).selectExpr(
            "source",
            "proposal_id",
            f"{default_ruleset_id('dataset_name')} AS ruleset_id",
            f"{NEW_RULE_ID_SQL} AS rule_id",
        )
        outcomes = with_sql_columns(
            candidates.join(new_rules, ["source", "proposal_id"], "left"),
            identity=rule_identity_sql(candidates),
            outcome="CASE WHEN NOT approved THEN 'declined' WHEN rule_id IS NULL THEN 'present' ELSE 'added' END",
        )
        return outcomes.select(
            "source", "proposal_id", "identity.*", "outcome", "ruleset_id", "rule_id"
        ).drop("parent")

    def try_out(
        self, selected_rules: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Evaluate the stored rule for each `rule_id` on its dataset's full table, and add the result as `status`.

        The status is null if the rule's dataset isn't in `tables`. Table names are case-insensitive.
        """
        tables = {name.upper(): df for name, df in tables.items()}
        stored_rules = self.store.read(RULES).filter(
            is_in("upper(dataset_name)", list(tables))
        )
        rules_by_dataset = {name: [] for name in tables}
        for row in stored_rules.join(selected_rules, "rule_id", "left_semi").collect():
            rules_by_dataset[row.dataset_name.upper()].append(Rule.from_stored(row))
        status_sql = "IF(bool_and(status = 'Success'), 'Success', 'Failure')"
        statuses = aggregate_by(
            check_tables(tables, rules_by_dataset), ["rule_id"], status=status_sql
        )
        return Lookup(statuses, ["rule_id"]).join(selected_rules, "left")

    def merge_log(self, documents: DataFrame) -> DataFrame:
        """Add rules that have a rule type from approved log entries, unmodified, and return the new rules' identities."""
        candidates = extract_log_rules(
            parse_log_entries(documents.filter("approved"))
        ).filter("rule_type IS NOT NULL")
        return self.add(materialize(candidates)).select(
            "doc_id", "position", "identity.*"
        )

    def save_replies(self, documents: DataFrame) -> IntakeResult:
        """Add the rules from approved assistant replies. Each reply is accepted or rejected as a whole."""
        replies = materialize(
            parse_replies(documents.filter("kind = 'reply' AND approved"))
        )
        rules = extract_reply_rules(replies)
        self.add(rules)
        return IntakeResult(rules, _select_rejections(replies))

    def apply_log(
        self, documents: DataFrame, column_index: ColumnIndex, dry_run: bool = False
    ) -> ReviewResult:
        """Auto-correct column names in approved log entries, and add the rules from entries with no invalid rules."""
        entries = materialize(
            parse_log_entries(documents.filter("approved")).select(
                "doc_id", "dataset", "rules"
            )
        )
        rules = materialize(review_rules(extract_log_rules(entries), column_index))
        counts = aggregate_by(
            rules,
            ["doc_id"],
            healed_rules="int(count_if(is_healed))",
            invalid_rules="int(count_if(is_invalid))",
        )
        requests = entries.selectExpr(
            "doc_id", "upper(dataset) AS dataset_name", "size(rules) AS rule_count"
        )
        outcomes = with_sql_columns(
            requests.join(counts, "doc_id", "left").fillna(0),
            outcome="IF(rule_count = 0, 'no_rules', IF(invalid_rules > 0, 'rejected', 'accepted'))",
        )
        if not dry_run:
            self.add(
                rules.join(counts.filter("invalid_rules > 0"), "doc_id", "left_anti")
            )
        messages = rules.filter("is_healed OR is_invalid").select(
            "doc_id", "position", "dataset_name", "message"
        )
        return ReviewResult(outcomes, messages)


def export_configs(documents: DataFrame, output_dir: str) -> IntakeResult:
    """Write the constraints from all valid configs as JSON Lines, overwriting any previous export."""
    configs = materialize(parse_configs(documents.filter("kind = 'config'")))
    constraints = extract_config_constraints(configs)
    records = constraints.selectExpr(
        "table_name AS table",
        "rule_id",
        "severity",
        "constraint_type",
        "column_name AS column",
        "struct(threshold, allowed_values, referenced_table, referenced_column) AS params",
    )
    write_json_lines(records, output_dir, keep_nulls=False)
    return IntakeResult(constraints, _select_rejections(configs))


def _select_rejections(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("rejection IS NOT NULL").selectExpr(
        "doc_id", "rejection AS reason"
    )
