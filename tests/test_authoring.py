"""Tests for rule authoring. All requests and language model responses here are synthetic."""

import json

from tableaudit.operators.authoring import (
    NOT_BLANK_PATTERN,
    RULE_COLUMNS,
    TemplateRuleAuthor,
    author_rules,
)
from tableaudit.operators.catalog import review_rules
from tableaudit.operators.checks import check_table
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.language_model import (
    LanguageModel,
    ModelRuleAuthor,
    ModelCallCache,
    suggest_by_model,
)
from tableaudit.operators.metric_history import get_known_columns
from tableaudit.operators.rule_documents import parse_log_entries, extract_log_rules
from tableaudit.operators.rule_types import RuleTypeClassifier
from tableaudit.queries.catalog import author_rules_from_text
from tableaudit.queries.insights import predict_rule_type
from tableaudit.queries.retail import read
from tableaudit.rules import RULE_TYPES, Rule
from tableaudit.schemas import METRICS, MODEL_REPLIES, RULE_DOCUMENTS
from tests.helpers import assert_rows, march_datetime

REQUESTS_SCHEMA = "doc_id bigint, dataset_name string, prompt string"


def metrics(table):
    return table(
        METRICS,
        ("A", "net amount", "Completeness", 1.0, march_datetime(1)),
        ("A", "net amount", "Completeness", 0.5, march_datetime(2)),
        ("A", "net amount", "Maximum", 75.0, march_datetime(2)),
        ("A", "stage", "Completeness", 1.0, march_datetime(2)),
    )


def make_log_entries(table):
    examples = {
        "cap price at 10": {"type": "max_value", "column": "price", "max": 10},
        "kind is one of X, Y": {
            "type": "domain",
            "column": "kind",
            "allowed_values": ["X", "Y"],
        },
        "keep note filled 90 percent of the time": {
            "type": "completeness_threshold",
            "column": "note",
            "threshold": 0.9,
        },
        "flag repeats of stage": {"type": "unique", "column": "stage"},
    }
    lines = [
        json.dumps({"dataset": "a", "prompt": prompt, "rules": [rule]})
        for prompt, rule in examples.items()
    ]
    return parse_log_entries(
        table(
            RULE_DOCUMENTS,
            *(
                (n, "log", None, True, line, march_datetime(n))
                for n, line in enumerate(lines, 1)
            ),
        )
    )


def test_classifier_ignores_case_and_handles_few_labels(table):
    training_df = table(
        "text string, label string",
        ("no duplicate größe", "unique"),
        ("never leave it blank", "complete"),
    )
    requests_df = table("text string", ("GRÖSSE",), ("größe",), ("BLANK",))
    for num_examples, expected in (
        (2, ["unique", "unique", "complete"]),
        (1, ["unique"] * 3),
        (0, [None] * 3),
    ):
        predictions_df = RuleTypeClassifier.fit(
            training_df.limit(num_examples), "text", "label"
        ).predict(requests_df, "text", "guess")
        assert [row.guess for row in predictions_df.collect()] == expected


def test_classifier_predicts_every_label_in_large_label_set(table, either_join):
    training_df = table(
        "text string, label string", *((f"please w{i}", f"type{i}") for i in range(120))
    )
    predictions_df = RuleTypeClassifier.fit(training_df, "text", "label").predict(
        training_df, "text", "guess"
    )
    assert predictions_df.filter("guess = label").count() == 120


def test_classifier_meets_minimum_accuracy_on_later_requests(spark, sf_dir):
    assert (
        predict_rule_type(spark, sf_dir)
        .selectExpr("avg(int(actual_type = predicted_type))")
        .first()[0]
        >= 0.85
    )


def run_authoring(table, *prompts: str):
    column_index = ColumnIndex(
        get_known_columns(
            metrics(table).union(
                table(METRICS, ("PRICES", "amount", "", 1.0, march_datetime(1)))
            )
        )
    )
    requests_df = table(
        REQUESTS_SCHEMA,
        *((doc_id, "A", prompt) for doc_id, prompt in enumerate(prompts)),
    )
    author = TemplateRuleAuthor(make_log_entries(table), metrics(table), column_index)
    return author_rules(requests_df, author, column_index, max_refinements=1)


def test_first_draft_uses_profile_and_examples_and_refinement_fixes_typos(table):
    rules_df = run_authoring(
        table,
        "Please: STAGE is one of NEW, DONE (just warn) and keep net amount filled 95 percent of the time",
        "flag repeats of stagge",
        "cap net amount at what it is now",
        "check stage like last time",
        "flag repeats of zzzzzz",
        " ",
    )
    assert_rows(
        rules_df,
        "doc_id, rule_type, column_name, level, threshold, max_value, allowed_values, refinements, outcome",
        (0, "DOMAIN", "stage", "WARNING", None, None, ["NEW", "DONE"], 0, "accepted"),
        (0, "COMPLETENESS", "net amount", "ERROR", 0.95, None, None, 0, "accepted"),
        (1, "UNIQUENESS", "stage", "ERROR", None, None, None, 1, "accepted"),
        (2, "MAX_VALUE", "net amount", "ERROR", None, 75.0, None, 0, "accepted"),
        (3, "UNIQUENESS", "stage", "ERROR", None, None, None, 0, "accepted"),
        (4, "UNIQUENESS", "zzzzzz", "ERROR", None, None, None, 1, "rejected"),
        (5, None, None, None, None, None, None, 1, "rejected"),
    )


def test_unseen_phrasing_yields_correct_rule_or_rejection_message(table):
    accepted_cases = {
        "cap net amount at 50,000": ("MAX_VALUE", None, None, 50_000.0),
        "net_amount must not exceed 50,000.": ("MAX_VALUE", None, None, 50_000.0),
        "net amount must not be null": ("COMPLETENESS", None, None, None),
        "net amount must be between -1 and 10.5": ("RANGE", None, -1.0, 10.5),
        "Make sure the net amount can't go below 3": ("MIN_VALUE", None, 3.0, None),
        "net amount should be at least 99.9% complete": (
            "COMPLETENESS",
            0.999,
            None,
            None,
        ),
        "there should be no duplicates in net amount": ("UNIQUENESS", None, None, None),
        "net amount cannot be negative": ("NON_NEGATIVE", None, None, None),
        "net amount must be positive": ("MIN_VALUE", None, 5e-324, None),
        "net amount >= 1": ("MIN_VALUE", None, 1.0, None),
        "at most 5% of net amount may be null": ("COMPLETENESS", 0.95, None, None),
        "net amount must not be blank": ("COMPLETENESS", None, None, None),
        "net amount must exist in prices.amount": ("FOREIGN_KEY", None, None, None),
        "net amount refers to prices.amout": ("FOREIGN_KEY", None, None, None),
    }
    rejected_prompts = [
        "for 2025 cap net amount at 200",
        "cap net amount at 200 if stage is NEW",
        "cap net amount at 1,5",
        "cap net amount at 5 million",
        "cap net_amount 2k",
        "net amount must exceed 10",
        "net amount must be null",
        "net amount must not be unique",
        "net amount must not be between 1 and 10",
        "net amount must be between 10 and 1",
        "avg net amount must not exceed 10",
        "check net amount like last time",
        "net amount must exist in nowhere",
        "net amount must exist in prices.nothing",
        "stage must be empty or short",
        "stage must be NULL or NEW",
    ]
    rules = {
        row.doc_id: row
        for row in run_authoring(table, *accepted_cases, *rejected_prompts).collect()
    }
    for doc_id, expected in enumerate(accepted_cases.values()):
        rule = rules.pop(doc_id)
        assert (rule.outcome, rule.column_name) == ("accepted", "net amount"), rule
        assert (
            rule.rule_type,
            rule.threshold,
            rule.min_value,
            rule.max_value,
        ) == expected
    assert rule.params == {"referenced_table": "prices", "referenced_column": "amount"}
    assert [(rule.outcome, bool(rule.message)) for rule in rules.values()] == [
        ("rejected", True)
    ] * len(rejected_prompts)


def test_single_sentence_can_produce_two_rules(table):
    prompts = (
        "stage must be NEW, 'open' or DONE",
        "stage must be unique and not null (just warn)",
    )
    rules_df = run_authoring(
        table, *prompts, "stage must not be blank", "at most 5% of stage may be blank"
    )
    assert_rows(
        rules_df.filter("outcome = 'accepted'"),
        "doc_id, position, rule_type, level, allowed_values, pattern",
        (0, 0, "DOMAIN", "ERROR", ["NEW", "open", "DONE"], None),
        (1, 0, "UNIQUENESS", "WARNING", None, None),
        (1, 1, "COMPLETENESS", "WARNING", None, None),
        (2, 0, "COMPLETENESS", "ERROR", None, None),
        (2, 1, "PATTERN", "ERROR", None, NOT_BLANK_PATTERN),
    )
    stages_df = table("stage string", ("NEW",), ("",), (" \t",))
    assert_rows(
        check_table(
            stages_df, [Rule("filled", "PATTERN", "stage", pattern=NOT_BLANK_PATTERN)]
        ),
        "offending_rows",
        (2,),
    )


def test_every_request_has_a_result_and_accepted_rules_match_logged_rules(
    spark, sf_dir
):
    entries_df = parse_log_entries(read(spark, sf_dir, RULE_DOCUMENTS))
    reviewed_df = review_rules(
        extract_log_rules(entries_df),
        ColumnIndex(get_known_columns(read(spark, sf_dir, METRICS))),
    )
    logged_rules = {(row.doc_id, row.position): row for row in reviewed_df.collect()}
    drafts = author_rules_from_text(spark, sf_dir).collect()
    assert (
        len({row.doc_id for row in drafts})
        == entries_df.filter("prompt IS NOT NULL").count()
    )

    def normalize_rule(rule) -> list:
        return [
            rule[name] if rule[name] not in ("", []) else None for name in RULE_COLUMNS
        ]

    # The log has no patterns, so exclude the not-blank pattern rules that supplement completeness rules.
    drafts = [row for row in drafts if row.pattern != NOT_BLANK_PATTERN]
    # Some logged rules have an unsupported type, so they cannot serve as ground truth for a valid rule.
    pairs = [
        (row, logged_rules[row.doc_id, row.position])
        for row in drafts
        if row.outcome == "accepted"
    ]
    matches = [
        normalize_rule(row) == normalize_rule(expected)
        for row, expected in pairs
        if expected.rule_type in RULE_TYPES
    ]
    assert len(pairs) >= 0.8 * len(drafts) and sum(matches) >= 0.99 * len(matches)


def test_model_receives_context_and_is_limited_to_two_refinements(table):
    def fake_provider(prompt: str) -> str:
        assert (
            "flag repeats of stage" in prompt
            and "cap price" not in prompt
            and "dropped from 1.000" in prompt
        )
        should_correct = (
            "Column nope does not exist." in prompt and "stubborn" not in prompt
        )
        return json.dumps(
            {
                "rules": [
                    {
                        "ruleType": "PATTERN",
                        "column": "stage" if should_correct else "nope",
                        "pattern": "^N",
                    }
                ]
            }
        )

    author = ModelRuleAuthor(
        LanguageModel([fake_provider], tasks=2), make_log_entries(table), metrics(table)
    )
    requests_df = table(REQUESTS_SCHEMA, (1, "A", "willing"), (2, "A", "stubborn"))
    assert_rows(
        author_rules(
            requests_df, author, ColumnIndex(get_known_columns(metrics(table)))
        ),
        "doc_id, column_name, pattern, refinements, outcome",
        *[(1, "stage", "^N", 1, "accepted"), (2, "nope", "^N", 2, "rejected")],
    )


def test_suggestions_fall_back_to_next_provider_and_are_validated(table):
    def unreachable_provider(prompt: str) -> str:
        raise ConnectionError("down")

    def fallback_provider(prompt: str) -> str:
        if prompt.count('"metric_value":0.5') != 30:
            raise TimeoutError("slow")
        rules = [
            {"type": "non_negative", "column": "net_amount"},
            {"type": "range", "column": "stage"},
        ]
        return f"Sure! {json.dumps({'rules': [*rules, {'type': 'unique', 'column': 'STAGE'}, {}]})}"

    profiles_df = metrics(table).union(
        table(METRICS, ("B", "id", "Completeness", 1.0, march_datetime(1)))
    )
    failures_df = table(
        "dataset_name string, rule_type string, column_name string, metric_name string, metric_value double",
        *(("A", "COMPLETENESS", f"column {i}", "Completeness", 0.5) for i in range(40)),
    )
    assert_rows(
        suggest_by_model(
            profiles_df,
            failures_df,
            LanguageModel([unreachable_provider, fallback_provider], tasks=2),
        ),
        "dataset_name, failed_checks, rule_type, problems, reason",
        ("A", 40, "NON_NEGATIVE", ["unknown_column"], None),
        ("A", 40, "RANGE", ["missing_parameter"], None),
        ("A", 40, "UNIQUENESS", [], None),
        ("A", 40, None, ["unknown_column", "unsupported_type"], None),
        ("B", 0, None, None, "TimeoutError('slow')"),
    )


def test_model_is_called_only_for_profiles_without_valid_cached_reply(table):
    def make_reply(pattern: str) -> str:
        return json.dumps(
            {
                "rules": [
                    {"type": "regex", "column": "id", "params": {"pattern": pattern}}
                ]
            }
        )

    profiles_df = table(
        METRICS,
        *(
            (name, "id", "Completeness", 1.0, march_datetime(day))
            for name in "ABCD"
            for day in (1, 2)
        ),
    )
    calls_df = table(
        MODEL_REPLIES,
        (1, "A", march_datetime(2), "primary", None, make_reply("primary")),
        (2, "A", march_datetime(2), "fallback", None, make_reply("unused")),
        (3, "B", march_datetime(2), "fallback", None, make_reply("fallback")),
        (4, "B", march_datetime(2), "primary", None, "Sorry, no."),
        (5, "C", march_datetime(2), "primary", "", make_reply("failed")),
        (6, "D", march_datetime(1), "primary", None, make_reply("stale")),
        (7, "d", march_datetime(2), "primary", None, make_reply("of another dataset")),
        *(
            (8 + n, "A", march_datetime(2), "primary", None, f'{{"rules": [{r}]}}')
            for n, r in enumerate(("", "1", "null"))
        ),
    )
    failures_df = table(
        "dataset_name string, rule_type string, column_name string, metric_name string, metric_value int"
    )
    cached_rows = [("A", 1, "primary", None), ("B", 3, "fallback", None)]
    assert_rows(
        suggest_by_model(profiles_df, failures_df, ModelCallCache(calls_df)),
        "dataset_name, reply_id, pattern, reason",
        *[
            *cached_rows,
            ("C", None, None, "the call failed"),
            ("D", None, None, "no call was recorded"),
        ],
    )
    assert_rows(
        suggest_by_model(
            profiles_df,
            failures_df,
            ModelCallCache(
                calls_df, LanguageModel([lambda _: make_reply("live")], tasks=1)
            ),
        ),
        "dataset_name, reply_id, pattern, reason",
        *[*cached_rows, ("C", None, "live", None), ("D", None, "live", None)],
    )
