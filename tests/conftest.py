import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="daybook-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("daybook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from daybook.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root().parent / "odd") if (data_root().parent / "odd").exists() else str(data_root() / "odd")
