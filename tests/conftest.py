import os
from pathlib import Path

import pytest

from panelsmith.operators.skew import HOT_KEYS_SETTING, SLICE_ROWS_SETTING
from panelsmith.session import start_session
from tests.support import session_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "panelsmith tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew thresholds so that groups of a few dozen rows are split across tasks."""
    with session_conf(spark, {SLICE_ROWS_SETTING: "8", HOT_KEYS_SETTING: "3"}):
        yield
