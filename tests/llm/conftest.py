import os
from pathlib import Path

import pytest

from panelsmith.operators.skew import HOT_KEYS_SETTING, SLICE_ROWS_SETTING
from tests.support import session_conf


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths by disabling auto-broadcast and lowering skew thresholds."""
    settings = {
        HOT_KEYS_SETTING: "2",
        SLICE_ROWS_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, settings):
        yield
