"""Shared fixtures for the Spark session and landing folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runledger.warehouse.store import Warehouse
from tests import odd_tables

GENERATED = "generated"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="Compare the named queries on this data: a folder in TEST_DATA_DIR, 'empty', "
        f"or '{GENERATED}-SEED'. May be repeated.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("data") or [f"{GENERATED}-1", "sf0.001"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a March DST transition to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 4)
        # Compilation dominates small jobs; these two settings let them share the codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.local.dir", str(base_dir / "local"))
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if not (samples_dir := os.environ.get("TEST_DATA_DIR")):
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return Path(samples_dir)


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    kind, _, seed = request.param.partition("-")
    if kind not in (GENERATED, "empty"):
        return str(request.getfixturevalue("samples") / request.param)
    tables = odd_tables.generate_tables(int(seed)) if kind == GENERATED else {}
    return odd_tables.write_landing_tables(tmp_path_factory.mktemp(kind), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
