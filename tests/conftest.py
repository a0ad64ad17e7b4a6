import os
from pathlib import Path

import pytest

from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in an unusual time zone to expose any reliance on UTC settings."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of the sample tables at the medium scale factor."""
    return str(data_root / "sf0.01")
