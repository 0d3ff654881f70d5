import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parlance-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("parlance-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "ckpt"))
        .config("parlance.output.dir", os.path.join(scratch, "tables"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
