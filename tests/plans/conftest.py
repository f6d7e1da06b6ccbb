"""Runs the plans on each dataset. Tests parametrize `plan` and get its result as `outcome`."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.plans import datasets
from tests.support import sample_folder


@pytest.fixture(scope="package", params=["sample", "odd", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the directory of the sample, edge-case or empty dataset."""
    if request.param == "sample":
        return sample_folder("sf0.01")
    write_dataset = (
        datasets.write_odd if request.param == "odd" else datasets.write_empty
    )
    return write_dataset(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="package")
def started_plans(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Run the selected tests' plans concurrently, since one small plan can't use all cores."""
    selected_tests = [
        test for test in request.session.items if "outcome" in test.fixturenames
    ]
    plans = dict.fromkeys(test.callspec.params["plan"] for test in selected_tests)

    def run_plan(plan: Callable) -> pa.Table:
        return plan(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {plan: pool.submit(run_plan, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_plans: dict[Callable, Future], plan: Callable) -> pa.Table:
    """Wait for the test's plan to finish and return its result."""
    return started_plans[plan].result()
