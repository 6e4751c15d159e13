"""Uses fault injection to verify that rules detect known defects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableaudit.functions.sql import literal, quote
from tableaudit.operators.checks import Check, bind_rules, evaluate_checks
from tableaudit.operators.defects import Defect, inject
from tableaudit.operators.frames import aggregate_by, union_all
from tableaudit.operators.offenders import ViolationFinder
from tableaudit.rules import Rule
from tableaudit.session import map_concurrently


def run_fault_injection(
    df: DataFrame,
    key: str,
    defects_by_rule: Mapping[Rule, Defect],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Inject each rule's defect into a separate copy of `df`, and evaluate it as a validation run would.

    Returns one row per rule: offenders_before and offenders_after (violation counts before and after injection),
    hit_ids (number of affected keys), missed_rows (affected rows that the rule didn't flag) and status_after
    (Failure if violations caused the rule to fail).
    """

    def run_trial(check: Check) -> DataFrame:
        defect = defects_by_rule[check.rule]
        corrupted_df = inject(df, defect)
        detection_df = aggregate_by(
            ViolationFinder(corrupted_df, [check]).marked(
                "_offended", where=defect.hit
            ),
            rule_id=literal(check.rule.rule_id),
            hit_ids=f"count(DISTINCT {quote(key)})",
            missed_rows="count_if(size(_offended) = 0)",
        )
        after_df = evaluate_checks(corrupted_df, [check]).selectExpr(
            "rule_id", "offending_rows AS after", "status"
        )
        return detection_df.unionByName(after_df, allowMissingColumns=True)

    checks = bind_rules(df, defects_by_rule, parents)
    before_df = evaluate_checks(df, checks).selectExpr(
        "rule_id", "offending_rows AS before"
    )
    return aggregate_by(
        union_all(map_concurrently(df.sparkSession, run_trial, checks)).unionByName(
            before_df, allowMissingColumns=True
        ),
        ["rule_id"],
        offenders_before="sum(before)",
        hit_ids="max(hit_ids)",
        offenders_after="sum(after)",
        missed_rows="max(missed_rows)",
        status_after="IF(bool_or(status = 'Failure' AND after IS DISTINCT FROM 0), 'Failure', 'Success')",
    )
