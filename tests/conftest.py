from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tremorline.catalog import discover_queries
from tremorline.session import build_session
from tremorline.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.expectations")


@pytest.fixture(scope="session")
def spark():
    # The tests run many tiny jobs, which are faster with only the JVM's C1 JIT compiler enabled.
    java_options = "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_session(min(os.cpu_count(), 8), settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def run_queries(spark, request):
    """Return a function that runs the queries named by the ``query`` parameter of the module's selected tests.

    Queries run concurrently to save time. Each name maps to a future of the query's DataFrame and Arrow table,
    so an error fails only the test for that query.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [
        item.callspec.params["query"]
        for item in selected_tests
        if "query" in item.fixturenames
    ]

    def run_query(name: str, sf_dir: str):
        result_df = discover_queries()[name](spark.newSession(), sf_dir)
        return result_df, result_df.toArrow()

    def run_all(sf_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(run_query, name, sf_dir) for name in query_names}

    return run_all


@pytest.fixture
def inputs(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def clean_catalog(spark):
    """Drop the staging views and the raw and mart tables from the catalog after the test."""
    yield
    for schema, object_type in (
        ("staging", "VIEW"),
        ("raw", "TABLE"),
        ("marts", "TABLE"),
    ):
        if spark.catalog.databaseExists(schema):
            for table in (
                spark.sql(f"SHOW TABLES IN {schema}")
                .filter("NOT isTemporary")
                .collect()
            ):
                spark.sql(f"DROP {object_type} {schema}.{table.tableName}")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)
