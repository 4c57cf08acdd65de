import os
from pathlib import Path
from uuid import uuid4

import pytest

from fluebook.session import build_session
from fluebook.sources.warehouse import Warehouse
from tests.awkward import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def no_outside_database():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.delenv("FLUEBOOK_JDBC_URL", raising=False)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of three complete input datasets: sample, edge-case and empty."""
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), f"test_{uuid4().hex}_")
