import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wakeledger-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Query planning dominates runtime on tiny tables; these three settings reduce its cost.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC so tests catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_folder():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture
def mounted_folder(spark, tmp_path):
    """Mount ``tmp_path`` in ViewFS and return a URI that only Spark's readers can open."""
    mount_table = f"t{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture(params=["plain", "mounted"])
def any_folder(request, tmp_path):
    return (
        str(tmp_path)
        if request.param == "plain"
        else request.getfixturevalue("mounted_folder")
    )
