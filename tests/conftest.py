import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from backbeat.operators import skew
from backbeat.session import build_session
from tests.awkward import EdgeCaseTables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has a half-hour offset and DST, neither of which should affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_path(request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test twice: with default skew settings, then treating every key with more than two rows as hot."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "hot keys":
            patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
            patch.setattr(skew, "ROWS_PER_SLICE", 2)
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(data_dir)
    for name in ("model_trees", "model_files"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def work_dir(tmp_path: Path) -> str:
    return str(tmp_path / "work")
