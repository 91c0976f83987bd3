from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from tillstream import workspace


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_is_read_from_session_conf():
    assert (
        workspace.get_shared_dir(
            cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session({}))


def test_materialize_writes_files_to_shared_dir(spark):
    materialized_df = workspace.materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert materialized_df.inputFiles()
    assert all(
        workspace.get_shared_dir(spark) in file for file in materialized_df.inputFiles()
    )


def test_scratch_space_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace.ScratchSpace(spark) as scratch:
        intermediate_df = scratch.keep(spark.range(5).repartition(2), "step")
        files = [Path(urlsplit(file).path) for file in intermediate_df.inputFiles()]
        result_df = scratch.result(intermediate_df.filter("id > 2"), "result")
    assert files and not any(file.exists() for file in files)
    assert result_df.count() == 2


def test_conf_overrides_leave_original_session_unchanged(spark):
    df = workspace.with_session_conf(
        spark.range(3), {workspace.SHUFFLE_PARTITIONS_CONF_KEY: 77}
    )
    assert (
        df.count(),
        df.sparkSession.conf.get(workspace.SHUFFLE_PARTITIONS_CONF_KEY),
    ) == (3, "77")
    assert spark.conf.get(workspace.SHUFFLE_PARTITIONS_CONF_KEY) == "8"


def test_trigger_executor_gc_submits_job_on_cluster(spark, monkeypatch):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    workspace.trigger_executor_gc(spark)
    assert set(get_job_ids()) - job_ids_before


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, lambda: "second"
    ) == [3, "second"]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
