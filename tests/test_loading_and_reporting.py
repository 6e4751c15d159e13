from datetime import date
from itertools import permutations
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tableaudit.plans.loading import DailyLoadTable, load_landing_files
from tableaudit.plans.reporting import RunStateTable, ReportStore
from tableaudit.queries.jobs import render_quality_report, store_report_pages
from tableaudit.queries.jobs_sql import PUBLISH_QUALITY_REPORT_SQL
from tableaudit.schemas import RUNS, VERDICTS
from tableaudit.sources.page_folder import PageFolder
from tests.comparison import duckdb_rows
from tests.helpers import assert_rows, assert_same_table, march_datetime, physical_plan

MILLIS_PER_DAY = 86_400_000


def list_part_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_malformed_records_are_quarantined_with_raw_text(spark, store, tmp_path):
    landing_dir = tmp_path / "landing" / "items"
    landing_dir.mkdir(parents=True)
    # Synthetic records, three of them deliberately corrupt.
    (landing_dir / "items.csv").write_text(
        'code,n\n007,1\n"",\n"two\nlines",none\nshort\n,2,extra\nNULL,3\n'
    )
    load_landing_files(
        str(landing_dir.parent),
        [{"items": StructType.fromDDL("code string, n int")}],
        store,
    )
    assert_rows(store.read("items"), "code, n", ("007", 1), ("", None), ("NULL", 3))
    assert {
        row.raw_record.strip() for row in store.read("items_rejected").collect()
    } == {'"two\nlines",none', "short", ",2,extra"}


def test_load_supports_crlf_and_overwrites_only_when_requested(store, tmp_path):
    (tmp_path / "items").mkdir()
    (tmp_path / "items" / "items.csv").write_bytes(b"code,n\r\na,1\r\n")
    stages = [{"items": StructType.fromDDL("code string, n int")}]
    for overwrite in (False, True):
        load_landing_files(str(tmp_path), stages, store, overwrite, line_end="\r\n")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        load_landing_files(str(tmp_path), stages, store, line_end="\r\n")
    assert_rows(store.read("items"), "code, n", ("a", 1))


def test_daily_load_is_idempotent_and_preserves_other_partitions(table, store):
    source_df = table(
        "id int, load_ms bigint",
        (1, MILLIS_PER_DAY - 1),
        *[(1, MILLIS_PER_DAY)] * 2,
        (2, 2 * MILLIS_PER_DAY - 1),
        (3, 2 * MILLIS_PER_DAY),
    )
    target = DailyLoadTable(store, "t", "load_ms")
    target.load_all(source_df.filter(f"load_ms < {MILLIS_PER_DAY}"))
    files_before = list_part_files(store.folder)
    for batch_df in (source_df.filter("id = 2"), source_df, source_df):
        target.load_day(batch_df, date(1970, 1, 2))
    target.load_day(source_df, date(1999, 1, 1))
    assert_same_table(
        target.read(source_df.schema).drop("load_day"), source_df.filter("id < 3")
    )
    assert files_before < list_part_files(store.folder)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_keeps_latest_finished_state_regardless_of_order(table, store, order):
    def make_run(run_id: str, status: str, hour: int | None) -> dict:
        """Build a run record, deliberately varying the start week between records of the same run."""
        started_at = march_datetime(1 + 10 * (hour or 0))
        return {
            "run_id": run_id,
            "status": status,
            "started_at": started_at,
            "finished_at": hour and march_datetime(30, hour),
        }

    updates = [
        table(RUNS, make_run("a", "RUNNING", None), make_run("b", "RUNNING", None)),
        table(RUNS, make_run("a", "FAILED", 1)),
        table(RUNS, *[make_run("a", "success", 2)] * 2),
    ]
    state_table = RunStateTable(store)
    for index in order:
        state_table.merge(updates[index])
    files_before = list_part_files(store.folder)
    state_table.merge(updates[order[0]])
    assert list_part_files(store.folder) == files_before
    assert_rows(
        state_table.read(), "run_id, status", ("a", "success"), ("b", "RUNNING")
    )


def test_publish_overwrites_report_only_for_specified_dataset(table, store):
    def make_runs(day: int):
        return table(
            RUNS,
            *(
                {
                    "run_id": f"{name}{day}",
                    "dataset_name": name,
                    "started_at": march_datetime(day),
                    "total_rows": 5,
                }
                for name in "AB"
            ),
        )

    statuses = {"A1": "Failure", "B1": None, "A2": "Success", "B2": "Success"}
    verdicts_df = table(
        VERDICTS,
        *(
            (run_id, "r", "RANGE", "x", status, "why", "Minimum", -1.0)
            for run_id, status in statuses.items()
        ),
    )
    reports = ReportStore(store, buckets=1)
    reports.publish(make_runs(1), verdicts_df)
    assert_rows(
        reports.failures("a"),
        "run_id, rule_type, column_name, constraint_message, metric_value",
        ("A1", "RANGE", "x", "why", -1.0),
    )

    reports.publish(make_runs(1).union(make_runs(2)), verdicts_df, "a")
    assert_rows(
        reports.overview(),
        "run_id, passed_checks, failed_checks, rows_passed",
        ("A2", 1, 0, 5),
        ("B1", 0, 1, 5),
    )
    assert_rows(reports.failures(), "run_id, constraint_status", ("B1", None))
    assert "PartitionFilters: [isnotnull(bucket" in physical_plan(reports.overview("a"))


def test_page_escapes_html_and_groups_duplicate_failures(table, store):
    runs_df = table(
        RUNS, {"run_id": "1", "dataset_name": "A&B", "started_at": march_datetime(1)}
    )
    verdicts_df = table(
        VERDICTS,
        *[("1", "r", "PATTERN", None, "Failure", "<script>100%s</script>")] * 2,
    )
    reports = ReportStore(store, buckets=1)
    reports.publish(runs_df, verdicts_df)
    page = ElementTree.fromstring(reports.pages("a&b").first().page)
    assert page.findtext("body/h1") == "Data quality of A&B"
    totals, failures = (
        [cell.text for cell in section.iter("td")] for section in page.iter("table")
    )
    assert totals == ["2", "0", "2", "0", "0", "0"]
    assert failures == [
        "PATTERN",
        None,
        "Failure",
        "<script>100%s</script>",
        None,
        None,
        "2",
    ]


def test_page_failure_counts_match_run_totals(spark, sf_dir):
    page_totals = {}
    for row in render_quality_report(spark, sf_dir).collect():
        count_cells = ElementTree.fromstring(row.page).findall(
            "body/table[2]/tr/td[last()]"
        )
        page_totals[row.run_id] = sum(int(cell.text) for cell in count_cells)
    assert page_totals == {
        row["run_id"]: row["failed_checks"]
        for row in duckdb_rows(sf_dir, PUBLISH_QUALITY_REPORT_SQL)
    }


@pytest.mark.parametrize(
    "by_tasks", [True, False], ids=["written by tasks", "through staging"]
)
def test_page_write_overwrites_fully_and_prevents_path_traversal(
    spark, table, tmp_path, monkeypatch, by_tasks
):
    if by_tasks:
        monkeypatch.delattr(PageFolder, "_write_through_staging")
    else:
        monkeypatch.setattr("tableaudit.sources.page_folder._ARROW_SCHEMES", {})
    folder = PageFolder(spark, str(tmp_path / "pages"))
    assert folder.read().count() == 0
    folder.write(
        table(
            "dataset_name string, page string",
            ("_A", "long first é"),
            ("_a", "other"),
            ("../B", "odd"),
        )
    )
    folder.write(table("dataset_name string, page string", ("_A", "second é")))
    assert (tmp_path / "pages" / "_a" / "latest.html").read_text(
        "utf-8"
    ) == "second é\n"
    assert_rows(folder.read(), "page", ("second é\n",), ("other\n",), ("odd\n",))
    assert (
        len(list(tmp_path.iterdir())) == 1
        and len(list((tmp_path / "pages").iterdir())) == 3
    )


def test_stored_pages_list_all_failures_from_latest_runs(spark, sf_dir):
    pages = store_report_pages(spark, sf_dir).collect()
    reports = duckdb_rows(sf_dir, PUBLISH_QUALITY_REPORT_SQL)
    assert {(row.path, row.run_id, row.listed_failures) for row in pages} == {
        (
            f"{row['dataset_name'].lower()}/latest.html",
            row["run_id"],
            row["failed_checks"],
        )
        for row in reports
    }
    assert any(row.replaced_run_id for row in pages)
    for row in pages:
        assert row.run_id in row.page and not (
            row.replaced_run_id and row.replaced_run_id in row.page
        )
        assert (
            len(ElementTree.fromstring(row.page).findall("body/table[2]/tr[td]"))
            == row.listed_failures
        )
        assert ("No failed constraints" in row.page) == (row.listed_failures == 0)
