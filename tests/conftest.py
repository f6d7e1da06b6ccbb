"""Shared SparkSession fixture for the test suite."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartilha.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session, deliberately non-UTC: results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cartilha tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
