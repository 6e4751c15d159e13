"""Command-line interface: `python -m tableaudit --stores stores.yaml <job> ...`, directly or via `spark-submit`."""

import argparse
import json
import logging
import os
import re
import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any, Self

import yaml
from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import literal
from tableaudit.functions.times import midnight, utc_now
from tableaudit.operators.authoring import TemplateRuleAuthor, author_rules
from tableaudit.operators.checks import check_tables
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.conditional_rules import (
    MIN_ROWS,
    MIN_SUPPORT,
    discover_conditional_rules,
    exceptions,
)
from tableaudit.operators.dependencies import (
    MAX_COLUMNS,
    MAX_VIOLATION_SHARE,
    Dependency,
    check_dependencies,
    discover_dependencies,
)
from tableaudit.operators.distributions import BASELINE_DAYS
from tableaudit.operators.frames import with_sql_columns, create_local_dataframe
from tableaudit.operators.inclusions import (
    find_composite_inclusions,
    find_inclusions,
    build_foreign_key_rules,
)
from tableaudit.operators.metric_history import get_known_columns
from tableaudit.operators.patterns import learn_patterns, build_pattern_rules
from tableaudit.operators.reconciliation import reconcile
from tableaudit.operators.record_linkage import link_records
from tableaudit.operators.repairs import MAJORITY_THRESHOLD, repair_by_majority
from tableaudit.operators.rule_documents import parse_log_entries
from tableaudit.operators.run_history import find_overlapping_runs
from tableaudit.operators.slices import TOP_SLICES
from tableaudit.operators.suggestions import suggest_rules, suggestions_to_proposals
from tableaudit.plans import generation
from tableaudit.plans.adhoc import QueryError, run_query
from tableaudit.plans.drift import DriftMonitor
from tableaudit.plans.explanation import explain_dataset
from tableaudit.plans.loading import quarantine
from tableaudit.plans.profiling import profile_datasets
from tableaudit.plans.reporting import ReportStore
from tableaudit.plans.rule_files import read_rule_file, run_rule_files
from tableaudit.plans.rule_intake import RuleCatalog, export_configs
from tableaudit.plans.seeding import UuidWarehouse
from tableaudit.plans.sweep import sweep
from tableaudit.plans.validation import DatasetValidator, validate_datasets
from tableaudit.plans.vetting import LiveSchemas
from tableaudit.rules import rules_from_constraints
from tableaudit.schemas import (
    BAD_ROWS,
    DATASETS,
    METRICS,
    RULE_DOCUMENTS,
    RULES,
    RULESETS,
    RUNS,
    VERDICTS,
)
from tableaudit.session import build_session
from tableaudit.sources.history import HistoryStore, Run
from tableaudit.sources.registry import Registry, DatasetUnavailableError
from tableaudit.sources.stores import FileStore, TableStore, open_store

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class StoreRegistry:
    """Stores configured in the settings file: `catalog`, `history`, `connections`, and an `output` folder."""

    registry: Registry
    history: HistoryStore
    output: FileStore

    @classmethod
    def open(cls, spark: SparkSession, settings: Mapping[str, Any]) -> Self:
        def build_store(spec: Mapping[str, Any]) -> TableStore:
            # Expand `$NAME` environment variables in options so credentials stay out of the settings file.
            options = {
                name: os.path.expandvars(str(value))
                for name, value in spec.get("options", {}).items()
            }
            return open_store(spark, **{**spec, "options": options})

        connections = {
            name: build_store(spec) for name, spec in settings["connections"].items()
        }
        registry = Registry(build_store(settings["catalog"]), connections)
        return cls(
            registry,
            HistoryStore(build_store(settings["history"])),
            FileStore(spark, settings["output"]),
        )

    def table(self, dataset: str) -> DataFrame:
        return self.registry.read(self.registry.get(dataset))

    def tables(self, datasets: Sequence[str]) -> dict[str, DataFrame]:
        """Read the given datasets, defaulting to all readable active datasets."""
        return {name: self.table(name) for name in datasets} or self.registry.available(
            self.registry.active()
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return 1 on an execution error. Failed data-quality checks do not count as errors."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    stores = StoreRegistry.open(build_session(), _read_yaml(options.stores))
    try:
        result = options.job(stores, options)
    except (QueryError, DatasetUnavailableError, yaml.YAMLError) as error:
        print(error, file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        return _print_runs(result)
    if options.save_as:
        stores.output.write(result, options.save_as, "errorifexists")
    else:
        result.show(PREVIEW_ROWS, truncate=False)
    return 0


def _profile(stores: StoreRegistry, options: argparse.Namespace) -> list[Run]:
    """Profile every column of the given datasets (default: all active datasets)."""
    return profile_datasets(stores.registry, stores.history, options.datasets or None)


def _validate(stores: StoreRegistry, options: argparse.Namespace) -> list[Run]:
    """Validate one batch of the given datasets against their rules (default: all active datasets)."""
    return validate_datasets(
        stores.registry, stores.history, options.datasets or None, options.batch_date
    )


def _resume(stores: StoreRegistry, options: argparse.Namespace) -> list[Run]:
    """Validate a batch under the given run id, resuming the run if it was interrupted."""
    validator = DatasetValidator(
        stores.registry, stores.history, stores.registry.get(options.dataset)
    )
    run = validator.run(options.batch_date, options.run_id)
    return [run] if run else []


def _backfill(stores: StoreRegistry, options: argparse.Namespace) -> Iterable[Run]:
    """Backfill validation for each day in a date range that has no completed run."""
    validator = DatasetValidator(
        stores.registry, stores.history, stores.registry.get(options.dataset)
    )
    return validator.backfill(options.first_day, options.last_day).values()


def _profile_and_validate(
    stores: StoreRegistry, options: argparse.Namespace
) -> list[Run]:
    """Profile and then validate every active dataset."""
    return sweep(stores.registry, stores.history, options.batch_date)


def _report(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Publish the latest report for one or all datasets as a table and as HTML files under pages/."""
    report_store = ReportStore(stores.output)
    report_store.publish(
        stores.history.read(RUNS), stores.history.read(VERDICTS), options.dataset
    )
    report_store.store_pages(f"{stores.output.folder}/pages", options.dataset)
    return report_store.overview(options.dataset)


def _quarantine(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Split a dataset into clean rows and quarantined rows that violate an error-level rule."""
    dataset = stores.registry.get(options.dataset)
    _, quarantine_table = quarantine(
        stores.registry, dataset, stores.output, replace=options.replace
    )
    return stores.output.read(quarantine_table)


def _suggest_rules(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Suggest rules based on a dataset's current contents."""
    df = stores.table(options.dataset)
    if not options.apply:
        return suggest_rules(df)
    catalog = RuleCatalog(stores.registry.catalog, options.author)
    proposals = suggestions_to_proposals(
        with_sql_columns(suggest_rules(df), table_name=literal(options.dataset))
    )
    return catalog.try_out(catalog.adopt(proposals), {options.dataset: df})


def _find_keys(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """List a dataset's minimal keys and functional dependencies, with their violations."""
    return discover_dependencies(
        stores.table(options.dataset), options.violations, options.max_columns
    )


def _check_key(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Check that the given columns form a unique key, or functionally determine a dependent column."""
    dependencies = [Dependency(options.columns, options.dependent)]
    return check_dependencies(
        stores.table(options.dataset), dependencies, options.tolerate
    )


def _repair(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """List dependent-column values that differ from their group's majority, and optionally save a repaired copy."""
    repair = repair_by_majority(
        stores.table(options.dataset),
        options.columns,
        options.dependent,
        options.majority,
    )
    if options.save_as:
        stores.output.write(repair.rows, f"{options.save_as}_rows", "errorifexists")
    return repair.changes


def _find_conditional_dependencies(
    stores: StoreRegistry, options: argparse.Namespace
) -> DataFrame:
    """List a dataset's conditional functional dependencies, or the rows that violate them."""
    df = stores.table(options.dataset)
    rules = discover_conditional_rules(
        df, options.support, options.violations, min_rows=options.min_rows
    )
    return exceptions(df, rules) if options.exceptions else rules


def _find_references(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Infer foreign keys among the given datasets from their values alone (default: all active datasets)."""
    inclusions = find_inclusions(stores.tables(options.datasets))
    if options.apply:
        RuleCatalog(stores.registry.catalog, options.author).add_rules(
            build_foreign_key_rules(inclusions)
        )
    return inclusions.filter("proposed")


def _find_composite_references(
    stores: StoreRegistry, options: argparse.Namespace
) -> DataFrame:
    """List candidate composite foreign keys among the given datasets (default: all active datasets)."""
    return find_composite_inclusions(
        stores.tables(options.datasets), max_columns=options.max_columns
    )


def _find_patterns(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Infer the dominant format pattern of each string column in a dataset."""
    patterns = with_sql_columns(
        learn_patterns(stores.table(options.dataset)),
        table_name=literal(options.dataset),
    )
    if options.apply:
        RuleCatalog(stores.registry.catalog, options.author).add_rules(
            build_pattern_rules(patterns)
        )
    return patterns


def _find_duplicates(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Cluster duplicate records by fuzzy matching on the given columns, tolerating typos and missing values."""
    return link_records(stores.table(options.dataset), options.columns).records


def _drift(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Summarise one load date of a dataset, or all new ones, and report column drift against the previous week."""
    monitor = DriftMonitor(
        stores.output,
        f"{options.dataset.lower()}_drift",
        options.load_column,
        options.columns,
    )
    monitor.take_in(stores.table(options.dataset), options.day)
    return monitor.report(options.day)


def _quantiles(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Compute quantiles of numeric columns from the drift job's summaries, without reading the dataset."""
    monitor = DriftMonitor(
        stores.output, f"{options.dataset.lower()}_drift", load_column="", columns=()
    )
    return monitor.quantiles(options.ranks, options.days, options.day)


def _explain_violations(
    stores: StoreRegistry, options: argparse.Namespace
) -> DataFrame:
    """Slice a dataset by the given columns and find where each rule's violations are concentrated."""
    return explain_dataset(
        stores.registry, options.dataset, options.columns, options.top, options.day
    )


def _reconcile(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Reconcile a dataset with its replica on the given key columns and list the keys whose rows differ."""
    differences = reconcile(
        stores.table(options.dataset), stores.table(options.replica), options.columns
    )
    if options.save_as:
        stores.output.write(
            differences.rows, f"{options.save_as}_rows", "errorifexists"
        )
    return differences.keys


def _find_overlapping_runs(
    stores: StoreRegistry, options: argparse.Namespace
) -> DataFrame:
    """List runs that overlapped in time with another run on the same dataset."""
    return find_overlapping_runs(stores.history.read(RUNS)).filter("overlap_count > 0")


def _find_incompatible_rules(
    stores: StoreRegistry, options: argparse.Namespace
) -> DataFrame:
    """List catalog rules that are incompatible with their table's current schema."""
    rules = stores.registry.catalog.read(RULES).select(
        "rule_id", "dataset_name", "rule_type", "column_name"
    )
    return (
        LiveSchemas(stores.registry)
        .vet(rules, heal=not options.no_healing)
        .filter("finding != 'ok'")
    )


def _check(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Evaluate the rules in a YAML or JSON file against full datasets, without recording a run."""
    document = _read_yaml(options.rules)
    if not (
        isinstance(document, dict) and {"dataset", "constraints"} <= document.keys()
    ):
        return run_rule_files(
            stores.registry, read_rule_file(stores.registry.spark, options.rules)
        )
    rulesets = rules_from_constraints(document)
    return check_tables({name: stores.table(name) for name in rulesets}, rulesets)


def _apply_authoring_log(
    stores: StoreRegistry, options: argparse.Namespace
) -> DataFrame:
    """Correct column names in approved authoring log entries, then validate and merge the entries."""
    catalog = stores.registry.catalog
    column_index = ColumnIndex(get_known_columns(stores.history.read(METRICS)))
    return (
        RuleCatalog(catalog)
        .apply_log(catalog.read(RULE_DOCUMENTS), column_index, options.dry_run)
        .outcomes
    )


def _save_replies(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Save the rules from approved assistant replies and list the rejected replies."""
    catalog = stores.registry.catalog
    return (
        RuleCatalog(catalog, options.author)
        .save_replies(catalog.read(RULE_DOCUMENTS))
        .rejected
    )


def _author_rules(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Convert a natural-language request into rules for the dataset's current schema, or report rejection reasons."""
    catalog = stores.registry.catalog
    metrics = stores.history.read(METRICS, options.dataset.upper())
    referenced_datasets = stores.registry.find(re.findall(r"[\w-]+", options.request))
    schemas = LiveSchemas(
        stores.registry, [stores.registry.get(options.dataset), *referenced_datasets]
    )
    request = {
        "doc_id": 0,
        "dataset_name": options.dataset.upper(),
        "prompt": options.request,
    }
    rules = author_rules(
        create_local_dataframe(
            catalog.spark,
            [request],
            "doc_id bigint, dataset_name string, prompt string",
        ),
        TemplateRuleAuthor(
            parse_log_entries(catalog.read(RULE_DOCUMENTS)),
            metrics,
            schemas.columns,
            schemas.types,
        ),
        schemas.columns,
        max_refinements=1,
    )
    if options.apply:
        RuleCatalog(catalog, options.author).add(rules.filter("outcome = 'accepted'"))
    return rules


def _export_configs(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Export constraints from valid configurations as JSON and list the rejected configurations."""
    return export_configs(
        stores.registry.catalog.read(RULE_DOCUMENTS),
        f"{stores.output.folder}/constraints",
    ).rejected


def _generate(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Create a retail star schema with a year of sales in the output folder."""
    output, today = stores.output, utc_now().date()
    generation.write_dimensions(
        output, options.sales, today, options.seed, options.dirty
    )
    generation.write_sales(
        output, output, options.sales, midnight(today), options.seed, options.dirty
    )
    return output.read(generation.FACT_TABLE)


def _seed(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Create a star schema with UUID keys and injected data-quality defects in the output folder."""
    today = midnight(utc_now().date())
    UuidWarehouse(
        options.sales, max(100, options.sales // 100), today, options.seed
    ).write(stores.output)
    return stores.output.read(generation.FACT_TABLE)


def _generate_day(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Append one day of data to the star schema in the output folder."""
    batch_date = options.batch_date or utc_now().date()
    id_ranges = generation.append_daily_increment(
        stores.output, batch_date, options.seed, options.scale, options.dirty
    )
    return stores.output.read(generation.FACT_TABLE).filter(
        f"sale_id >= {id_ranges[generation.FACT_TABLE].start}"
    )


def _sql(stores: StoreRegistry, options: argparse.Namespace) -> DataFrame:
    """Run one read-only query over the active datasets and the metadata tables."""
    registry = stores.registry
    loaders = {
        dataset.name: partial(registry.read, dataset) for dataset in registry.active()
    }
    loaders |= {
        name: partial(registry.catalog.read, name)
        for name in (DATASETS, RULESETS, RULES, RULE_DOCUMENTS)
    }
    loaders |= {
        name: partial(stores.history.read, name)
        for name in (RUNS, VERDICTS, BAD_ROWS, METRICS)
    }
    return run_query(
        registry.spark,
        options.statement,
        loaders,
        dict(pair.split("=", 1) for pair in options.parameters),
    )


def _parser() -> argparse.ArgumentParser:
    argument_specs = {
        "dataset": {},
        "datasets": {"nargs": "*"},
        "--dataset": {},
        "run_id": {},
        "first_day": {"type": date.fromisoformat},
        "last_day": {"type": date.fromisoformat},
        "--batch-date": {"type": date.fromisoformat, "help": "today (UTC) by default"},
        "rules": {"type": Path},
        "--dry-run": {"action": "store_true"},
        "--replace": {
            "action": "store_true",
            "help": "replace the tables of an earlier split",
        },
        "--author": {"default": "assistant"},
        "request": {},
        "--apply": {
            "action": "store_true",
            "help": "add the valid rules to the catalog",
        },
        "--no-healing": {
            "action": "store_true",
            "help": "don't match unknown columns to similar ones",
        },
        "columns": {"nargs": "+"},
        "load_column": {},
        "replica": {},
        "--day": {"type": date.fromisoformat, "help": "the whole table by default"},
        "--top": {"type": int, "default": TOP_SLICES},
        "--violations": {
            "type": float,
            "default": MAX_VIOLATION_SHARE,
            "help": "the share of rows that may differ",
        },
        "--max-columns": {"type": int, "default": MAX_COLUMNS},
        "dependent": {},
        "--dependent": {},
        "--tolerate": {
            "type": float,
            "default": 0.0,
            "help": "the share of rows that may differ",
        },
        "--majority": {"type": float, "default": MAJORITY_THRESHOLD},
        "--support": {
            "type": float,
            "default": MIN_SUPPORT,
            "help": "the least share of rows that a rule is about",
        },
        "--min-rows": {"type": int, "default": MIN_ROWS},
        "--exceptions": {"action": "store_true"},
        "ranks": {"nargs": "+", "type": float},
        "--days": {"type": int, "default": BASELINE_DAYS},
        "sales": {"type": int},
        "--scale": {"type": int, "default": 1},
        "--seed": {"type": int, "default": 42},
        "--dirty": {"action": "store_true", "help": "inject the usual defects"},
        "statement": {},
        "parameters": {"nargs": "*", "metavar": "name=value"},
    }
    jobs = {
        "profile": (_profile, "datasets"),
        "validate": (_validate, "datasets", "--batch-date"),
        "resume": (_resume, "dataset", "run_id", "--batch-date"),
        "backfill": (_backfill, "dataset", "first_day", "last_day"),
        "sweep": (_profile_and_validate, "--batch-date"),
        "report": (_report, "--dataset"),
        "quarantine": (_quarantine, "dataset", "--replace"),
        "suggest": (_suggest_rules, "dataset", "--apply", "--author"),
        "find-keys": (_find_keys, "dataset", "--violations", "--max-columns"),
        "check-key": (_check_key, "dataset", "columns", "--dependent", "--tolerate"),
        "repair": (_repair, "dataset", "dependent", "columns", "--majority"),
        "find-conditions": (
            _find_conditional_dependencies,
            "dataset",
            "--support",
            "--violations",
            "--min-rows",
            "--exceptions",
        ),
        "find-references": (_find_references, "datasets", "--apply", "--author"),
        "find-composite-references": (
            _find_composite_references,
            "datasets",
            "--max-columns",
        ),
        "find-patterns": (_find_patterns, "dataset", "--apply", "--author"),
        "find-duplicates": (_find_duplicates, "dataset", "columns"),
        "drift": (_drift, "dataset", "load_column", "columns", "--day"),
        "quantiles": (_quantiles, "dataset", "ranks", "--days", "--day"),
        "explain": (_explain_violations, "dataset", "columns", "--top", "--day"),
        "reconcile": (_reconcile, "dataset", "replica", "columns"),
        "overlaps": (_find_overlapping_runs,),
        "vet": (_find_incompatible_rules, "--no-healing"),
        "check": (_check, "rules"),
        "apply-log": (_apply_authoring_log, "--dry-run"),
        "save-replies": (_save_replies, "--author"),
        "author": (_author_rules, "dataset", "request", "--apply", "--author"),
        "export-configs": (_export_configs,),
        "generate": (_generate, "sales", "--seed", "--dirty"),
        "seed": (_seed, "sales", "--seed"),
        "generate-day": (_generate_day, "--batch-date", "--scale", "--seed", "--dirty"),
        "sql": (_sql, "statement", "parameters"),
    }
    parser = argparse.ArgumentParser(
        prog="tableaudit", description="Data-quality jobs on Apache Spark."
    )
    parser.add_argument(
        "--stores",
        type=Path,
        required=True,
        help="YAML file that says where the tables are",
    )
    parser.add_argument(
        "--save-as",
        metavar="TABLE",
        help="store a tabular result in the output folder, instead of previewing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, *argument_names) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def _print_runs(runs: Iterable[Run]) -> int:
    statuses = set()
    for run in runs:
        print(json.dumps(asdict(run), default=str))
        statuses.add(run.status)
    return int("FAILED" in statuses)


def _read_yaml(path: Path) -> dict[str, Any]:
    return yaml.safe_load(path.read_text("utf-8"))
