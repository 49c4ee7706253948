import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keyflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("keyflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """The sf0.01 tables: large enough for hot keys, small enough for brute force."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="keyflow-case-")
