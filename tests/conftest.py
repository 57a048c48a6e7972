"""Fixtures shared by all tests."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.helpers import write_tables
from tests.messy_data import generate_messy_tables
from wardflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A zone with daylight saving, so that any use of the session's zone shows up.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "FATAL",
            # Thousands of tiny jobs run fastest with small memory pages and a quick compiler.
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """No rows at all, but for the stored models."""
    weights = generate_messy_tables(seed=0)["model_weights"]
    return write_tables(tmp_path_factory.mktemp("empty"), model_weights=weights)


class JobRun(NamedTuple):
    rows: pa.Table
    output_dir: Path


@pytest.fixture(scope="session")
def run_job(spark, tmp_path_factory, small_dir, medium_dir, messy_dir, empty_dir):
    """Gives the run of a job on one of the four standard data folders.

    On so few rows a job mostly waits for itself, so its first use runs it on all four at once.
    """

    def run(job, data_dir) -> JobRun:
        folder = tmp_path_factory.mktemp(job.__name__)
        writes = "output_dir" in inspect.signature(job).parameters
        options = {"output_dir": str(folder)} if writes else {}
        return JobRun(job(spark, data_dir, **options).toArrow(), folder)

    @cache
    def runs(job):
        data_dirs = (small_dir, medium_dir, messy_dir, empty_dir)
        with ThreadPoolExecutor() as pool:
            return {data_dir: pool.submit(run, job, data_dir) for data_dir in data_dirs}

    return lambda job, data_dir: runs(job)[data_dir].result()


@pytest.fixture(params=["small", "medium", "messy"])
def filled_dir(request) -> str:
    """Each standard data folder that has rows."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["small", "medium", "messy", "empty"])
def any_dir(request) -> str:
    """Each standard data folder."""
    return request.getfixturevalue(f"{request.param}_dir")
