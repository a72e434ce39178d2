import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from deedbook.operators.buckets import Buckets
from deedbook.operators.windows import MAX_GROUP_ROWS_CONF
from deedbook.session import build_session
from tests import awkward
from tests.support import session_settings, write_tables

# Each Hypothesis example runs a Spark job, so keep the examples few and deterministic.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Limit the page size and retained job history so that thousands of tiny jobs fit in one heap.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            # DST skips midnight in this zone. Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Havana",
        }
    )


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the mid-sized sample tables."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_folder(awkward_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def written_plans(spark, capsys, monkeypatch):
    """Provide a function that returns the query plans of all DataFrames written since its last call."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )
    return lambda: capsys.readouterr().out


@pytest.fixture
def three_buckets(monkeypatch):
    """Force three buckets regardless of row count, so that small tables are bucketed like large ones."""
    monkeypatch.setattr(
        Buckets, "holding", lambda spark, rows, narrow=False: Buckets(3)
    )


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small data: multiple partitions, no broadcast joins and chunked windows."""
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        MAX_GROUP_ROWS_CONF: "3",
    }
    with session_settings(spark, large_data_conf):
        yield
