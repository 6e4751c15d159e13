"""Trace dataset lineage through foreign key rules."""

from pyspark.sql import DataFrame

from tableaudit.functions.json_text import json_fields
from tableaudit.operators.catalog import get_effective_rules
from tableaudit.operators.frames import with_sql_columns, union_all
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.run_history import get_latest_per_dataset, get_run_states
from tableaudit.session import materialize

_PATH_KEYS = ["dataset_name", "upstream_dataset", "upstream_run_id"]


def get_dependencies(rules_df: DataFrame, rulesets_df: DataFrame) -> DataFrame:
    """Return the distinct (`child`, `parent`) dataset pairs defined by the effective foreign key rules."""
    foreign_keys_df = get_effective_rules(rules_df, rulesets_df).filter(
        "rule_type = 'FOREIGN_KEY'"
    )
    parent_expr = f"upper({json_fields('params_json')}['referenced_table'])"
    return (
        foreign_keys_df.selectExpr("dataset_name AS child", f"{parent_expr} AS parent")
        .filter("parent IS NOT NULL")
        .distinct()
    )


def find_failing_datasets(runs_df: DataFrame) -> DataFrame:
    """Return each dataset's latest finished validation run if that run failed or completed with errors."""
    finished_df = get_run_states(runs_df).filter(
        "run_type = 'VALIDATION' AND finished_at IS NOT NULL"
    )
    return get_latest_per_dataset(finished_df).filter(
        "upper(status) IN ('COMPLETED_WITH_ERRORS', 'FAILED')"
    )


def find_upstream_failures(edges_df: DataFrame, failing_df: DataFrame) -> DataFrame:
    """Return each dataset's failing upstream datasets, excluding itself, with the shortest distance in `hops`.

    Runs a multi-source breadth-first search downstream from the failing datasets, so it only tracks pairs that
    belong in the result. The search stops when an iteration finds no new pairs, so it handles cycles and any depth.
    The children of a parent with high fan-out are distributed across tasks to avoid skew.
    """
    sources_df = failing_df.selectExpr(
        "dataset_name", "dataset_name AS upstream_dataset", "run_id AS upstream_run_id"
    )
    edges_df = materialize(edges_df.withColumnRenamed("parent", "dataset_name"))
    frontier = Lookup(sources_df, ["dataset_name"])
    levels = []
    while frontier.row_count or not levels:
        levels.append(with_sql_columns(frontier.table, hops=str(len(levels))))
        children_df = (
            frontier.join(edges_df)
            .selectExpr("child AS dataset_name", *_PATH_KEYS[1:])
            .distinct()
        )
        frontier = Lookup(
            children_df.join(union_all(levels), _PATH_KEYS, "left_anti"),
            ["dataset_name"],
        )
    return (
        union_all(levels)
        .filter("hops > 0")
        .select("dataset_name", "upstream_dataset", "hops", "upstream_run_id")
    )
