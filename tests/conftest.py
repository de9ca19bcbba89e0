import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from isotick.operators.lookup import BROADCAST_SETTING
from isotick.session import session_builder, setting
from tests.building import write_archive
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a small session in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
        # Tiny queries run faster without verbose plan strings and the optimising JIT compiler.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = session_builder("isotick tests").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_archive(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as overrides:
        yield lambda key, value: overrides.enter_context(setting(spark, key, value))


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins so that every join is planned as if all tables were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "-1")
