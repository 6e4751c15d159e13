"""All log lines, assistant replies and configurations here, including the corrupt ones, are synthetic test data."""

import json
from pathlib import Path

import pytest

from tableaudit.operators.catalog import audit_rules
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.rule_documents import get_latest_entries, parse_log_entries
from tableaudit.operators.suggestions import suggest_rules, suggestions_to_proposals
from tableaudit.plans.rule_intake import RuleCatalog, export_configs
from tableaudit.rules import Rule, rules_from_config
from tableaudit.schemas import DATASETS, RULE_DOCUMENTS, RULES, RULESETS
from tests.helpers import assert_rows, march_datetime

STORED_RULE = {
    "rule_id": "stored",
    "ruleset_id": "A__V1",
    "dataset_name": "A",
    "rule_type": "is_unique",
    "column_name": "ID",
}


@pytest.fixture
def catalog(table, store) -> RuleCatalog:
    store.write(table(RULES, STORED_RULE), RULES)
    store.write(
        table(RULESETS, ("A__V1", "A", 1, True), ("B__DEFAULT", "B", 1, False)),
        RULESETS,
    )
    return RuleCatalog(store, "tester")


@pytest.fixture
def documents(table):
    def make_documents(kind: str, *bodies: dict | str | None):
        texts = [
            json.dumps(body) if isinstance(body, dict) else body for body in bodies
        ]
        return table(
            RULE_DOCUMENTS,
            *(
                (doc_id, kind, "a", True, text, march_datetime(1))
                for doc_id, text in enumerate(texts)
            ),
        )

    return make_documents


@pytest.fixture
def columns(table) -> ColumnIndex:
    known_columns = [("A", name.lower(), name) for name in ("id", "Amount")]
    return ColumnIndex(
        table(
            "dataset_name string, column_key string, known_column string",
            *known_columns,
        )
    )


def entry(*rules: dict) -> dict:
    return {"dataset": "a", "rules": list(rules)}


def read_added_rules(catalog: RuleCatalog):
    return catalog.store.read(RULES).filter("rule_id != 'stored'")


def test_missing_default_rulesets_are_detected_by_id_only(table, catalog):
    datasets_df = table(DATASETS, ("a",), ("A",), ("B",))
    assert_rows(
        catalog.ensure_default_rulesets(datasets_df),
        "ruleset_id, description",
        ("A__DEFAULT", "Default ruleset for A"),
    )
    assert catalog.ensure_default_rulesets(datasets_df).count() == 0
    assert_rows(
        catalog.store.read(RULESETS),
        "ruleset_id, is_active",
        ("A__V1", True),
        ("A__DEFAULT", True),
        ("B__DEFAULT", False),
    )


def test_corrupt_log_lines_are_skipped(documents):
    line = json.dumps(entry({"type": "unique"}))
    log_df = documents(
        "log",
        line,
        line[:-3],
        line + " trailing",
        f"[{line}]",
        "timed out",
        "",
        None,
        {"prompt": "x"},
        {"dataset": "a"},
    )
    assert_rows(
        get_latest_entries(parse_log_entries(log_df)).selectExpr(
            "doc_id", "recency", "rules.type"
        ),
        "doc_id, recency, type",
        (8, 1, []),
        (0, 2, ["unique"]),
    )


def test_merge_log_keeps_first_occurrence_of_each_new_rule_and_is_idempotent(
    catalog, documents
):
    log_df = documents(
        "log",
        entry(
            {"type": "unique", "column": "id", "level": "error", "allowed_values": []},
            {"type": "unique", "column": "id", "allowed_values": ["1"]},
            {"type": "completeness", "column": "id"},
            {"type": "completeness_threshold", "column": "id", "threshold": 1},
            {
                "type": "domain",
                "column": "x",
                "level": "WARN",
                "allowed_values": ["b", "a"],
            },
            {"column": "untyped"},
        ),
        entry(
            {
                "type": "DOMAIN",
                "column": "X",
                "level": "warning",
                "allowed_values": ["a", "b"],
            }
        ),
    )
    assert_rows(
        catalog.merge_log(log_df),
        "doc_id, position, allowed_values",
        (0, 1, ["1"]),
        (0, 2, None),
        (0, 3, None),
        (0, 4, ["a", "b"]),
    )
    assert catalog.merge_log(log_df).count() == 0
    assert (
        catalog.store.read(RULES).select("rule_id").distinct().count()
        == catalog.store.read(RULES).count()
        == 5
    )


def test_save_replies_stores_normalised_runnable_rules_idempotently(catalog, documents):
    rules = [
        {
            "ruleType": "",
            "RULE_TYPE": "range",
            "type": "x",
            "COLUMN_NAME": "Amount",
            "minValue": 0,
            "min": 5,
            "max": "9.5",
        },
        {
            "type": "regex",
            "column": "id",
            "LEVEL": "warn",
            "pattern": r"^\d{2}$",
            "explanation": "Two {digits}.",
        },
        {
            "type": "regex",
            "column": "id",
            "LEVEL": "warn",
            "pattern": "x",
            "threshold": "NaN",
            "minValue": "high",
            "min": 1,
        },
        {
            "rule_type": "domain",
            "column": "id",
            "allowedValues": [],
            "ALLOWED_VALUES": ["b", "a"],
        },
    ]
    replies_df = documents(
        "reply", f"Here you are:\n```json\n{json.dumps({'rules': rules})}\n```"
    )
    for _ in range(2):
        assert catalog.save_replies(replies_df).rules.count() == 4
    stored_rules = read_added_rules(catalog).collect()
    assert {
        Rule.from_stored(row.asDict() | {"rule_id": ""}) for row in stored_rules
    } == {
        Rule("", "RANGE", "Amount", min_value=0.0, max_value=9.5),
        Rule("", "PATTERN", "id", "WARNING", pattern=r"^\d{2}$"),
        Rule("", "PATTERN", "id", "WARNING", pattern="x"),
        Rule("", "DOMAIN", "id", allowed_values=("b", "a")),
    }
    assert [row.ruleset_id for row in stored_rules] == ["A__DEFAULT"] * 4
    assert {
        "pattern": r"^\d{2}$",
        "explanation": "Two {digits}.",
        "created_by": "tester",
    } in [json.loads(row.params_json) for row in stored_rules]
    assert catalog.store.read(RULESETS).filter("ruleset_id = 'A__DEFAULT'").count() == 1


def test_invalid_reply_is_rejected_entirely_with_a_reason(catalog, documents):
    valid_rule = {"type": "unique", "column": "x"}
    replies_df = documents(
        "reply",
        {"rules": [valid_rule, {"type": ""}]},
        {"checks": [valid_rule]},
        {"rules": "none"},
        '{"rules": []} or {so}',
        None,
        {"rules": []},
    )
    assert_rows(
        catalog.save_replies(replies_df).rejected,
        "doc_id, reason",
        (0, "a rule has no type"),
        *((doc_id, "the reply has no list of rules") for doc_id in (1, 2)),
        *((doc_id, "the reply holds no complete JSON object") for doc_id in (3, 4)),
    )
    assert read_added_rules(catalog).count() == 0


def test_request_is_applied_only_if_all_rules_are_valid(catalog, documents, columns):
    log_df = documents(
        "log",
        entry(
            {"type": "non_negative", "column": "amout"},
            {"type": "size_greater_than", "column": "", "threshold": 5},
        ),
        entry(
            {"type": "completeness", "column": "id"},
            {"type": "sorted", "column": "id"},
            {"type": "unique", "column": "zzz"},
        ),
        entry(),
    )
    review = catalog.apply_log(log_df, columns, dry_run=True)
    assert_rows(
        review.outcomes,
        "rule_count, healed_rules, invalid_rules, outcome",
        (2, 1, 0, "accepted"),
        (3, 0, 2, "rejected"),
        (0, 0, 0, "no_rules"),
    )
    messages = [
        "Column amout was read as Amount.",
        "Rule type SORTED is not supported.",
        "Column zzz does not exist.",
    ]
    assert_rows(review.messages, "message", *zip(messages))
    assert (
        read_added_rules(catalog).count(),
        catalog.store.read(RULESETS).count(),
    ) == (0, 2)

    for _ in range(2):
        catalog.apply_log(log_df, columns)
    assert_rows(
        read_added_rules(catalog),
        "rule_type, column_name",
        ("NON_NEGATIVE", "Amount"),
        ("SIZE_GREATER_THAN", None),
    )


def test_audit_reports_all_problems_per_rule(table, columns):
    def make_rule(
        rule_id: str, rule_type: str, column: str | None, **params: object
    ) -> dict:
        return {
            "rule_id": rule_id,
            "dataset_name": "A",
            "rule_type": rule_type,
            "column_name": column,
            **params,
        }

    rules_df = table(
        RULES,
        make_rule("sound", "range", "AMOUNT", min_value=0.0),
        make_rule("size", "SIZE_GREATER_THAN", None, threshold=0.0),
        make_rule("both", "weird", "id "),
        make_rule("list", "DOMAIN", "id", allowed_values='{"a": 1}'),
        make_rule(
            "parent", "FOREIGN_KEY", "id", params_json='{"referenced_table": "B"}'
        ),
    )
    assert_rows(
        audit_rules(rules_df, columns),
        "rule_id, problem",
        *[
            ("both", "unsupported_type"),
            ("both", "unknown_column"),
            ("list", "missing_parameter"),
            ("parent", "missing_parameter"),
        ],
    )


def test_only_fully_valid_configs_are_exported(documents, tmp_path):
    max_rule = {
        "id": "r",
        "column": "x",
        "check": "less_or_equal",
        "threshold": 0,
        "allowed_values": ["unused"],
    }
    fk_rule = {
        "id": "k",
        "local_column": "x",
        "referenced_table": "p",
        "referenced_column": "y",
    }

    def make_config(*rules: dict | None, **table: object) -> dict:
        return {
            "default_severity": "info",
            "tables": [{"name": "t", "rules": [max_rule, *rules], **table}],
        }

    invalid_configs = [
        make_config(max_rule | {"threshold": None}),
        make_config(max_rule | {"check": "in_set", "allowed_values": []}),
        make_config(max_rule | {"check": "sorted"}),
        make_config(max_rule | {"severity": "ERROR"}),
        make_config(None),
        make_config(name=None),
        make_config(foreign_keys=[fk_rule | {"referenced_column": None}]),
        make_config(foreign_keys="none"),
        make_config() | {"default_severity": "fatal"},
        {"version": 1},
        "{",
    ]
    output_dir = tmp_path / "constraints"
    result = export_configs(
        documents(
            "config",
            make_config(foreign_keys=[fk_rule]),
            {"tables": []},
            *invalid_configs,
        ),
        str(output_dir),
    )
    assert_rows(result.rejected, "doc_id", *zip(range(2, 2 + len(invalid_configs))))
    exported_records = [
        json.loads(line)
        for file in Path(output_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [record.pop("params") for record in exported_records] == [
        {"threshold": 0},
        {"referenced_table": "p", "referenced_column": "y"},
    ]
    assert exported_records == [
        {
            "table": "t",
            "rule_id": "r",
            "severity": "info",
            "constraint_type": "isLessThanOrEqualTo",
            "column": "x",
        },
        {
            "table": "t",
            "rule_id": "k",
            "severity": "error",
            "constraint_type": "foreignKey",
            "column": "x",
        },
    ]


def test_extra_params_round_trip_and_are_used_in_validation(table, catalog, documents):
    def make_fk_params(table_name: str) -> dict:
        return {"referenced_table": table_name, "referenced_column": "id"}

    rules = [
        {
            "type": "foreign_key",
            "column": "id",
            "params_json": {},
            "params": make_fk_params("b") | {"owner": "sales"},
        },
        {
            "type": "foreign_key",
            "column": "id",
            "params_json": json.dumps(make_fk_params("c")),
        },
        {"type": "foreign_key", "column": "ID", **make_fk_params("C")},
        {"type": "regex", "column": "code", "params": {"pattern": "^x"}},
    ]
    for _ in range(2):
        catalog.save_replies(documents("reply", {"rules": rules}))
    tables = {
        "a": table("id int, code string", (1, "y")),
        "b": table("id int", (1,)),
        "c": table("id int", (2,)),
    }
    check_results = (
        catalog.try_out(read_added_rules(catalog), tables)
        .orderBy("params_json")
        .collect()
    )
    assert [(json.loads(row.params_json), row.status) for row in check_results] == [
        ({"created_by": "tester", "owner": "sales", **make_fk_params("b")}, "Success"),
        ({"created_by": "tester", **make_fk_params("c")}, "Failure"),
        ({"created_by": "tester", "pattern": "^x"}, "Failure"),
    ]


def test_approved_suggestions_are_saved_once_and_pass(table, catalog):
    df = table("id string", ("1",), ("2",))
    proposals_df = suggestions_to_proposals(
        suggest_rules(df).selectExpr("*", "'a' AS table_name")
    )
    assert_rows(
        catalog.try_out(
            catalog.adopt(
                proposals_df.selectExpr("*", "rule_type != 'DOMAIN' AS approved")
            ),
            {"a": df},
        ),
        "proposal_id, outcome, ruleset_id, status",
        ("a.id.COMPLETENESS", "added", "A__DEFAULT", "Success"),
        ("a.id.PATTERN", "added", "A__DEFAULT", "Success"),
        ("a.id.UNIQUENESS", "present", None, None),
        ("a.id.DOMAIN", "declined", None, None),
    )
    assert_rows(
        catalog.adopt(proposals_df).filter("outcome = 'added'"),
        "rule_type",
        ("DOMAIN",),
    )
    assert (
        read_added_rules(catalog)
        .filter("params_json LIKE '%explanation%tester%'")
        .count()
        == 3
    )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"severity": "fatal"}, "severity fatal"),
        ({"id": "first"}, "twice"),
        ({}, "field 'id'"),
    ],
)
def test_invalid_config_raises_descriptive_error(change, reason):
    base_rule = {"column": "x", "check": "unique"}
    invalid_rule = base_rule | ({"id": "second"} if change else {}) | change
    with pytest.raises(ValueError, match=reason):
        rules_from_config(
            {
                "tables": [
                    {"name": "t", "rules": [base_rule | {"id": "first"}, invalid_rule]}
                ]
            }
        )
