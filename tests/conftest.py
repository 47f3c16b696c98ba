import os
import tempfile

import pytest
from pyspark.sql import SparkSession

STAR_TABLES = ["farm_data", "regions", "crops", "soils", "crop_yield",
               "region_table", "crop_table", "soil_table", "farm_data_table",
               "farm_records"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("cropstar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cropstar-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cropstar-scratch-")
