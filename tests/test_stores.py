import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tableaudit.operators.rule_documents import get_latest_entries, parse_log_entries
from tableaudit.schemas import METRICS
from tableaudit.session import map_concurrently
from tableaudit.sources.history import scan_history
from tableaudit.sources.keyed_table import KeyedTable
from tableaudit.sources.stores import open_store
from tableaudit.sources.text_files import (
    read_authoring_log,
    read_csv,
    write_csv,
    write_json_lines,
)
from tests.helpers import INF, NAN, assert_rows, assert_same_table, march_datetime

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    " padded ",
    'say "hi"',
    '"',
    "a,b",
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "#é😀",
    "nul,\0 inside",
]


@pytest.fixture
def awkward(table):
    return table(
        "text string, id bigint, x double, day date, at timestamp_ntz",
        *(
            (text, 2**62 + 1, NAN, date(1970, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 1))
            for text in EDGE_CASE_STRINGS
        ),
        *[("copy", None, -INF, None, None)] * 2,
    )


@pytest.fixture(params=["parquet", "orc", "catalog"])
def any_store(request, spark, tmp_path):
    if request.param != "catalog":
        return open_store(spark, request.param, str(tmp_path))
    spark.sql(f"CREATE NAMESPACE {tmp_path.name}")
    return open_store(spark, "catalog", tmp_path.name)


def test_store_supports_overwrite_and_appends_by_default(any_store, awkward):
    assert any_store.lacks("t")
    any_store.write(awkward, "t")
    assert not any_store.lacks("t")
    any_store.write(awkward.filter("id IS NULL"), "t", "overwrite")
    any_store.write(awkward.filter("id IS NOT NULL"), "t")
    assert_same_table(any_store.read("t"), awkward)


def test_partitions_with_special_characters_can_be_appended_concurrently(
    spark, table, any_store
):
    schema = "owner string, n int"
    owners = ["007", "a/b=c", "50% *", "{x,y}"]
    any_store.ensure_table("t", schema)
    assert any_store.read_part("t", schema, "owner", "007").count() == 0
    map_concurrently(
        spark,
        lambda owner: any_store.append_part(
            table(schema, (owner, 1)), "t", "owner", owner
        ),
        owners,
    )
    assert_rows(any_store.read_part("t", schema, "owner"), "owner", *zip(owners))
    assert_rows(
        any_store.read_part("t", schema, "owner", "50% *"), "owner, n", ("50% *", 1)
    )


def test_database_store_forwards_caller_options(spark):
    # Placeholder URL; no connection is opened.
    options = {"url": "jdbc:postgresql://db.example/quality", "batchsize": "50"}
    store = open_store(
        spark, "jdbc", options=options, table_options={"sales": {"numPartitions": "64"}}
    )
    assert store.options_for("sales") == options | {
        "fetchsize": "10000",
        "numPartitions": "64",
        "dbtable": "sales",
    }
    assert "numPartitions" not in store.options_for("stores")


def test_database_store_reads_and_writes_through_custom_connector(spark, tmp_path):
    class Connector(DataSource, DataSourceReader, DataSourceWriter):
        """Stub data source that returns its options as a row and logs each write to a file."""

        def schema(self):
            return "dbtable string, folder string"

        def reader(self, schema):
            return self

        def read(self, partition):
            yield self.options["dbtable"], self.options["folder"]

        def writer(self, schema, overwrite):
            self.overwrite = overwrite
            return self

        def write(self, rows):
            with Path(self.options["folder"], self.options["dbtable"]).open(
                "a"
            ) as log_file:
                print(self.overwrite, len(list(rows)), file=log_file)
            return WriterCommitMessage()

    spark.dataSource.register(Connector)
    store = open_store(spark, Connector.name(), options={"folder": str(tmp_path)})
    store.write(spark.range(0, 2, 1, 1), "sales", "overwrite")
    store.write(spark.range(0, 3, 1, 1), "sales")
    assert (tmp_path / "sales").read_text().splitlines() == ["True 2", "False 3"]
    assert_rows(store.read("sales"), "dbtable, folder", ("sales", str(tmp_path)))


def test_csv_round_trips_and_is_readable_by_standard_parser(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "export")
    for _ in range(2):
        write_csv(awkward, output_dir)
    assert_same_table(read_csv(spark, output_dir, awkward.schema), awkward)
    records = []
    for path in Path(output_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += [record for record in csv.DictReader(csv_file) if record["id"]]
    assert sorted(record["text"] for record in records) == sorted(
        text or "" for text in EDGE_CASE_STRINGS
    )
    assert {(record["day"], record["at"]) for record in records} == {
        ("1970-01-01", "2025-03-09T02:30:00.000001")
    }


def test_json_lines_export_preserves_null_fields(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "export")
    for _ in range(2):
        write_json_lines(awkward, output_dir)
    assert_same_table(spark.read.json(output_dir, awkward.schema), awkward)
    assert all(
        list(json.loads(row.value)) == awkward.columns
        for row in spark.read.text(output_dir).collect()
    )


@pytest.mark.parametrize("export", [write_csv, write_json_lines])
def test_export_does_not_overwrite_unrelated_files(awkward, tmp_path, export):
    unrelated_file = tmp_path / "notes.csv"
    unrelated_file.write_text("keep me")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            export(awkward, str(target))
    assert unrelated_file.read_text() == "keep me"


def test_authoring_log_is_read_from_json_lines(spark, tmp_path):
    log_path = tmp_path / "log.jsonl"
    # Synthetic log lines; the second is deliberately truncated.
    log_path.write_text(
        '{"ts": "2025-03-02T00:00:00", "dataset": "A"}\n{"ts": "20\n{"ts": "2025-03-01", "dataset": "A"}\n'
    )
    entries_df = get_latest_entries(
        parse_log_entries(read_authoring_log(spark, str(log_path)))
    )
    assert_rows(
        entries_df,
        "recency, received_at",
        (1, march_datetime(2)),
        (2, march_datetime(1)),
    )


def test_history_is_empty_for_missing_empty_or_incompatible_directory(
    spark, table, store, tmp_path
):
    metrics_df = table(
        METRICS,
        *[("A", "x", "Mean", NAN, march_datetime(1))] * 2,
        ("a", "x", "Mean", 1.0, march_datetime(1)),
    )
    store.write(metrics_df.selectExpr("1 AS extra", "*"), "full")
    store.write(metrics_df.drop("run_ts"), "unfit")
    Path(store.path("empty")).mkdir()
    assert_same_table(
        scan_history(spark, store.path("full"), "A"),
        metrics_df.filter("dataset_name = 'A'"),
    )
    for name in ("unfit", "empty", "missing"):
        assert_same_table(
            scan_history(spark, store.path(name), "A"), metrics_df.limit(0)
        )


def test_keyed_table_upsert_rewrites_only_affected_partition(spark, table, store):
    keyed_table = KeyedTable(
        store, "t", "key string, n bigint, part bigint", "key", "part"
    )
    keyed_table.replace(
        spark.range(40).selectExpr(
            "string(id % 20) AS key", "id AS n", "id % 4 AS part"
        )
    )
    files_before = set(Path(store.folder).rglob("part-*"))
    keyed_table.replace(table(keyed_table.schema, ("3", -1, 3)))
    assert {
        file.parent.name
        for file in files_before ^ set(Path(store.folder).rglob("part-*"))
    } == {"part=3"}
    assert_rows(keyed_table.read().filter("key = '3'"), "n", (-1,))
    assert keyed_table.read().count() == 39
