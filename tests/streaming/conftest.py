"""Fixtures for an appendable message log and the job directories shared across restarts."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.messages import stream_messages
from cartilha.streaming.runner import StreamJob
from tests.support import append_to_log


@pytest.fixture
def job(tmp_path: Path) -> StreamJob:
    """Return a streaming job that processes all available data and then stops."""
    return StreamJob(str(tmp_path / "output"), str(tmp_path / "progress"))


@pytest.fixture
def log(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that appends batches to the log and streams it one batch per trigger."""

    def append_and_stream(*batches: list[dict]) -> DataFrame:
        for batch in batches:
            append_to_log(tmp_path / "log", *batch)
        return stream_messages(spark, str(tmp_path / "log"), batch_limit=1)

    return append_and_stream


@pytest.fixture
def lose_last_commit(job: StreamJob) -> Callable[[], None]:
    """Return a function that simulates a crash between a batch's write and checkpoint commit."""

    def delete_last_commit() -> None:
        commits_dir = Path(job.progress_folder, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit
