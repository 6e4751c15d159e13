from pathlib import Path
from types import SimpleNamespace

import pytest

from tableaudit.session import (
    map_concurrently,
    materialize_measuring,
    new_scratch_path,
    get_shared_folder,
)


def make_stub_session(
    master: str, checkpoint_dir: str | None, set_dir_calls: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=set_dir_calls.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    set_dir_calls = []
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared", set_dir_calls))
        == "hdfs:///shared"
    )
    assert set_dir_calls == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None, []))


def test_local_session_does_not_require_checkpoint_config():
    assert Path(get_shared_folder(make_stub_session("local[2]", None, []))).is_dir()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("size", [0, 5])
def test_metrics_are_collected_during_materialization(spark, size):
    df, metrics = materialize_measuring(spark.range(size).distinct(), rows="count(1)")
    assert metrics == {"rows": size}
    assert df.count() == size


def test_failed_job_does_not_cancel_other_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: results.append(1 / n), range(20))
    assert len(results) == 19
