"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry import settings
from tableferry.session import build_local_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.workbench import MigrationHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf_overrides = {
        # Allow one retry per task, as needed after executor loss.
        "spark.master": "local[4,2]",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_local_session(cores=4, settings=conf_overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Lower thresholds so that small inputs exercise the code paths for large, skewed tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.GROUP_ROWS.name, 3)
    configure(settings.GRAPH_EDGES.name, 6)
    configure(settings.ROWS_PER_WRITE.name, 700)


@pytest.fixture
def bench(spark, tmp_path) -> MigrationHarness:
    return MigrationHarness(spark, tmp_path)
