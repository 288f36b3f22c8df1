"""Tests for refreshing a plain directory of CSV sheets."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from panelsmith.plans.panels import index_cells
from tests.landed import RUN_1, RUN_2, land_tables, statement_line, vendor_error


def write_sheet_folder(path: Path, sheets: dict[str, str]) -> str:
    path.mkdir()
    for name, content in sheets.items():
        (path / name).write_text(content, encoding="utf-8-sig")
    return str(path)


@pytest.mark.parametrize(
    "name, content, flaw",
    [
        ("notes.csv", "Ticker,2024\nA,1\n", "is not named like a sheet"),
        (
            "US_1_EPS_Annual.csv",
            "Made up for the test: this is no sheet.",
            "has no header",
        ),
        ("US_1_EPS_Annual.csv", "Ticker,2024\nA,1,234\n", "has values without a label"),
    ],
)
def test_malformed_sheet_fails_the_job(spark, tmp_path, name, content, flaw):
    sheets_dir = write_sheet_folder(tmp_path / "sheets", {name: content})
    with pytest.raises(PySparkException, match=f"{name} {flaw}"):
        index_cells(spark, str(tmp_path), stored_path=sheets_dir).collect()
