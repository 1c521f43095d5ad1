import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import made_up
from tonewright.plans.inputs import read_corpora


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session with one retry per task. Its time zone is far from UTC to expose time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Honolulu")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset, which has about 2,500 training reviews."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the synthetic dataset, with each table written as a directory of three part files."""
    base_dir = tmp_path_factory.mktemp("made-up")
    for table_name, rows in made_up.TABLES.items():
        for part in range(3):
            made_up.append_table_file(base_dir, table_name, rows[part::3])
    return str(base_dir)


@pytest.fixture(params=["made_up_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the synthetic and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def train(spark: SparkSession, made_up_dir: str) -> DataFrame:
    return read_corpora(spark, made_up_dir)[0]


@pytest.fixture(scope="session")
def held_out(spark: SparkSession, made_up_dir: str) -> DataFrame:
    return read_corpora(spark, made_up_dir)[1]
