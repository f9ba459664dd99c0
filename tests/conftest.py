import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from barhouse.lake.table import Lake
from tests.support.build import make_arrow_table
from tests.support.compare import get_physical_plan, records
from tests.support.models import StagedTables
from tests.support.odd_rows import EdgeCaseGenerator

# Thousands of tiny jobs gain nothing from the JVM's optimising compiler.
QUICK_START_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Disable timing checks because load from the Spark JVM makes them unreliable.
hypothesis.settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Use a time zone with DST to expose expressions that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", QUICK_START_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of sample tables with edge-case rows appended. Set ODD_ROWS_SEED to vary those rows."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    output_dir = tmp_path_factory.mktemp("tables")
    for table, rows in (
        EdgeCaseGenerator(int(os.environ.get("ODD_ROWS_SEED", 1))).tables().items()
    ):
        edge_cases = make_arrow_table(table, rows)
        sample = pq.read_table(
            sample_dir / f"{table}.parquet", columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def staged(data_dir) -> StagedTables:
    return StagedTables(data_dir)


@pytest.fixture(scope="module")
def plan_runs(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the plans marked on a module's selected tests concurrently, yielding futures keyed by test node id.

    A run fails if its physical plan contains a cross join or a row-at-a-time Python UDF.
    """

    def run_plan(plan) -> list[dict]:
        df = plan(SparkSession.builder.getOrCreate(), data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
        return records(df)

    marks = {
        item.nodeid: item.get_closest_marker("plan")
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        node_id: pool.submit(run_plan, mark.kwargs["run"])
        for node_id, mark in marks.items()
        if mark
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, plan_runs) -> list[dict]:
    """Return the output rows of the plan specified by the test's ``pytest.mark.plan(run=...)`` marker."""
    return plan_runs[request.node.nodeid].result()


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    overrides = {}

    def apply_overrides(values: dict) -> None:
        overrides.update(values)
        for name, value in values.items():
            spark.conf.set(name, value)

    yield apply_overrides
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def power_cut(monkeypatch):
    """Return a context manager that simulates an application crash in a given method and expects the error."""

    def fail(*_, **__) -> None:
        raise OSError("power cut")

    @contextmanager
    def inject_failure(target, method: str) -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(target, method, fail)
            yield

    return inject_failure


@pytest.fixture
def many_tasks(settings) -> None:
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates losing every executor by discarding all shuffle output and cached blocks."""

    def simulate_executor_loss() -> None:
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)

    return simulate_executor_loss
