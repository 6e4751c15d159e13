"""Suggest and author rules for many datasets at once using a language model.

Spark builds the prompts, distributes the calls across tasks and validates the responses. The caller supplies the
model as any picklable function that takes a prompt and returns a response.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.sql import literal
from tableaudit.operators.authoring import RULE_COLUMNS, get_recent_examples
from tableaudit.operators.catalog import with_problems
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.metric_history import (
    get_known_columns,
    detect_latest_drops,
    get_latest_profiles,
    build_profile_documents,
)
from tableaudit.operators.ordering import first_per_group, top_per_group
from tableaudit.operators.rule_documents import (
    parse_calls,
    parse_replies,
    extract_reply_rules,
    with_rule_fields,
)
from tableaudit.rules import RULE_TYPES
from tableaudit.session import materialize

FAILURES_PER_PROMPT = 30

_FAILURE_PROMPT_FIELDS = "rule_type, column_name, metric_name, metric_value"
_SUGGESTION_COLUMNS = (
    "dataset_name",
    "profile_ts",
    "failed_checks",
    "reply_id",
    "position",
)
_PARENT_FIELDS = ("referenced_table", "referenced_column")
_REPLY_FORMAT = (
    'Answer with one JSON object, {"rules": [...]}, and nothing else. A rule has the fields ruleType, column, level'
    " (ERROR or WARNING) and explanation, and where they apply threshold, minValue, maxValue, allowedValues and"
    f" pattern. ruleType is one of {', '.join(name for name in RULE_TYPES if name != 'FOREIGN_KEY')}."
)


@dataclass(frozen=True)
class LanguageModel:
    """Model client that tries `providers` in order for each prompt. `tasks` limits the number of concurrent calls."""

    providers: Sequence[Callable[[str], str]]
    tasks: int | None = None

    def answer(self, prompts_df: DataFrame) -> DataFrame:
        """Replace `prompt` with the response `body`, or with the last provider's `error` if all providers fail.

        Responses are materialized so that downstream actions never call the model again.
        """
        providers = tuple(self.providers)

        def call_with_fallback(prompt: str) -> tuple[str | None, str | None]:
            last_error = None
            for provider in providers:
                try:
                    return provider(prompt), None
                except Exception as exc:
                    last_error = repr(exc)
            return None, last_error

        @F.pandas_udf("body string, error string")
        def call_model_udf(batch: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                map(call_with_fallback, batch), columns=["body", "error"]
            )

        repartitioned_df = prompts_df.repartition(
            self.tasks or prompts_df.sparkSession.sparkContext.defaultParallelism,
            "doc_id",
        )
        responses_df = repartitioned_df.withColumn(
            "reply", call_model_udf.asNondeterministic()("prompt")
        )
        return materialize(
            responses_df.selectExpr("* EXCEPT (prompt, reply)", "reply.*")
        )

    def propose(self, prompts_df: DataFrame) -> DataFrame:
        """Replace `prompt` with the `rules` parsed from the response, or with a failure `reason` if there are none."""
        return with_sql_columns(
            parse_calls(self.answer(prompts_df)), reply_id="bigint(NULL)"
        )


@dataclass(frozen=True)
class ModelCallCache:
    """Response cache backed by a log of previous `calls`, which avoids paying twice for the same profile snapshot.

    `calls` has the columns reply_id, dataset_name, profile_ts, model, error and body. Snapshots without a usable
    cached response fall back to the `live` model, if provided.
    """

    calls: DataFrame
    live: LanguageModel | None = None

    def propose(self, prompts_df: DataFrame) -> DataFrame:
        """Like `LanguageModel.propose`, with the cached `reply_id`. Prefer usable calls, then primary, then latest."""
        join_keys = ["dataset_name", "profile_ts"]
        calls_df = parse_calls(self.calls.join(prompts_df, join_keys, "left_semi"))
        best_calls_df = first_per_group(
            calls_df,
            join_keys,
            "reason IS NULL DESC, model <=> 'primary' DESC, reply_id DESC",
        )
        joined_df = with_sql_columns(
            prompts_df.join(
                best_calls_df.select(*join_keys, "reply_id", "reason", "rules"),
                join_keys,
                "left",
            ),
            reply_id="IF(reason IS NULL, reply_id, NULL)",
            reason="IF(reply_id IS NULL, 'no call was recorded', reason)",
        )
        if self.live is None:
            return joined_df.drop("prompt")
        joined_df = materialize(joined_df)
        live_responses_df = self.live.propose(
            joined_df.where("reply_id IS NULL").select(prompts_df.columns)
        )
        return (
            joined_df.where("reply_id IS NOT NULL")
            .drop("prompt")
            .unionByName(live_responses_df)
        )


def suggest_by_model(
    metrics: DataFrame, failures_df: DataFrame, model: LanguageModel | ModelCallCache
) -> DataFrame:
    """Suggest rules for every profiled dataset based on its latest profile and latest failed checks.

    Returns one row per rule as generated by the model, with any `problems` that would prevent it from running. A
    dataset without a usable response gets a single row with the failure `reason`. Suggestions are not saved.
    """
    profiles_df = materialize(get_latest_profiles(metrics))
    failures_df = materialize(
        failures_df.selectExpr(
            "dataset_name", f"struct({_FAILURE_PROMPT_FIELDS}) AS failure"
        )
    )
    top_failures_df = top_per_group(
        failures_df.distinct(), ["dataset_name"], "failure", FAILURES_PER_PROMPT, "rank"
    )
    failures_json_df = aggregate_by(
        top_failures_df,
        ["dataset_name"],
        failures="to_json(sort_array(collect_list(failure)))",
    )
    failure_summary_df = aggregate_by(
        failures_df, ["dataset_name"], failed_checks="count(1)"
    ).join(failures_json_df, "dataset_name")
    prompt_expr = _prompt_sql(
        "Propose data-quality rules that this dataset should meet. Where a rule keeps failing, propose a better one.",
        Profile="document",
        Failures="failures",
    )
    metadata_exprs = (
        "dataset_name",
        "run_ts AS profile_ts",
        "coalesce(failed_checks, 0) AS failed_checks",
    )
    datasets_df = build_profile_documents(profiles_df).join(
        failure_summary_df, "dataset_name", "left"
    )
    responses_df = model.propose(
        materialize(
            datasets_df.selectExpr(
                "dataset_name AS doc_id", *metadata_exprs, f"{prompt_expr} AS prompt"
            )
        )
    )
    rules_df = with_rule_fields(
        responses_df.selectExpr(
            "* EXCEPT (rules)", "posexplode_outer(rules) AS (position, rule)"
        )
    )
    return with_sql_columns(
        with_problems(rules_df, ColumnIndex(get_known_columns(profiles_df))),
        pattern="coalesce(pattern, params['pattern'])",
        **{name: f"params['{name}']" for name in _PARENT_FIELDS},
        **{name: f"IF(reason IS NULL, {name}, NULL)" for name in ("level", "problems")},
    ).select(
        *_SUGGESTION_COLUMNS,
        *RULE_COLUMNS,
        "pattern",
        *_PARENT_FIELDS,
        "problems",
        "explanation",
        "reason",
    )


class ModelRuleAuthor:
    """Rule author for `author_rules` that prompts the model with a dataset's profile, anomalies and recent examples."""

    def __init__(
        self, model: LanguageModel, entries_df: DataFrame, metrics: DataFrame
    ) -> None:
        examples_df = aggregate_by(
            with_sql_columns(get_recent_examples(entries_df), dataset_name="dataset"),
            ["dataset_name"],
            examples="to_json(sort_array(collect_list(struct(recency, prompt, rules))))",
        )
        anomalies_df = aggregate_by(
            detect_latest_drops(metrics),
            ["dataset_name"],
            anomalies="to_json(sort_array(collect_list(message)))",
        )
        profiles_df = build_profile_documents(metrics).select(
            "dataset_name", "document"
        )
        context_df = profiles_df.join(anomalies_df, "dataset_name", "left").join(
            examples_df, "dataset_name", "full"
        )
        self._model = model
        self._context = Lookup(context_df, ["dataset_name"])

    def __call__(self, requests_df: DataFrame, refinement: int) -> DataFrame:
        instruction = (
            "Correct your rejected draft."
            if refinement
            else "State the request as data-quality rules."
        )
        prompt_expr = _prompt_sql(
            instruction,
            Request="prompt",
            Profile="document",
            Anomalies="anomalies",
            Examples="examples",
            Draft="feedback",
        )
        prompts_df = self._context.join(requests_df, "left").selectExpr(
            "doc_id", "dataset_name", f"{prompt_expr} AS prompt"
        )
        drafts_df = extract_reply_rules(parse_replies(self._model.answer(prompts_df)))
        return drafts_df.select(
            "doc_id", "position", "dataset_name", *RULE_COLUMNS, "pattern", "params"
        )


def _prompt_sql(instruction: str, **sections: str) -> str:
    """Return SQL that builds a prompt with one line per non-null section."""
    lines = [
        f"concat({literal(f'{title}: ')}, {text_expr})"
        for title, text_expr in sections.items()
    ]
    return f"concat_ws({literal('\n')}, {literal(instruction)}, {', '.join(lines)}, {literal(_REPLY_FORMAT)})"
