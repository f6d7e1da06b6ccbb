from datetime import datetime
from types import SimpleNamespace

import pytest

from cartilha import scratch, session
from cartilha.run import Run
from tests.support import SimulatedJobFailure, settings, stop


def test_run_timestamp_is_normalized_to_utc():
    run = Run("job", datetime.fromisoformat("2027-01-04T22:30:05-03:00"))
    assert (run.stamp, run.date, run.day) == (
        "20270105_013005",
        "2027-01-05",
        "20270105",
    )
    assert Run("job", datetime(2027, 1, 5, 1, 30, 5)) == run


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dir = conf.get("spark.checkpoint.dir")
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: checkpoint_dir
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_use_cluster_checkpoint_dir():
    cluster_session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(cluster_session, "lake").startswith(
        "hdfs:///shared/lake_"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_cluster_session({}))


def test_default_settings_preserve_session_values_and_are_unset_on_exit(spark):
    with settings(spark, {"test.own": "session"}):
        with session.default_settings(
            spark, {"test.own": "default", "test.unset": "default"}
        ):
            assert spark.conf.get("test.own") == "session"
            assert spark.conf.get("test.unset") == "default"
        assert spark.conf.get("test.own") == "session"
        assert spark.conf.get("test.unset", None) is None


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(SimulatedJobFailure):
        session.run_concurrently(
            spark, [stop, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
