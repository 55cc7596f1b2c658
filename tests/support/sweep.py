"""Run small jobs concurrently, since a single job leaves most cores idle."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from namesift.plans.catalogue import Job

MAX_CONCURRENT_JOBS = 5


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Job, Future[pa.Table]]:
    """Run each ``job`` parameter of the requesting module's selected tests and return its future."""
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.fixturenames
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            job: pool.submit(lambda run_job: run_job(spark, data_dir).toArrow(), job)
            for job in jobs
        }
