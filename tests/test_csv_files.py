"""Test CSV I/O, using Python's csv reader as the reference. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from panelsmith import files
from panelsmith.operators.skew import SLICE_ROWS_SETTING
from panelsmith.sources.csv_files import (
    WHOLE_FILE_BYTES_SETTING,
    read_records,
    write_records,
)
from panelsmith.sources.sheets import read_sheets
from tests.support import get_executed_plan, collect_sorted_rows, session_conf

SPLIT_READ_CONF = {
    WHOLE_FILE_BYTES_SETTING: "20",
    "spark.sql.files.openCostInBytes": "0",
}
READ_MODES = {
    "whole": {},
    "in splits": SPLIT_READ_CONF | {"spark.sql.files.maxPartitionBytes": "16"},
}


@pytest.fixture(params=READ_MODES)
def reading(request, spark):
    with session_conf(spark, READ_MODES[request.param]):
        yield


def write_csv_folder(path: Path, **texts: str) -> str:
    for name, text in texts.items():
        (path / f"{name}.csv").write_bytes(text.encode())
    return str(path)


def random_csv(rng: random.Random, n_records: int) -> str:
    """Generate CSV with quoted special characters, stray quotes and mixed line endings."""

    def random_field() -> str:
        if rng.random() < 0.5:
            parts = rng.choices(
                ['""', ",", "\n", "\r\n", "\r", "a", "삼"], k=rng.randrange(7)
            )
            return f'"{"".join(parts)}"'
        return rng.choice(["", "1.5", "x y", '5" disk', 'a""', "\\"])

    records = [
        ",".join(random_field() for _ in range(rng.randint(1, 4)))
        for _ in range(n_records)
    ]
    return "".join(
        record + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for record in records
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        SPLIT_READ_CONF
        | {"spark.sql.files.maxPartitionBytes": "256", SLICE_ROWS_SETTING: "24"},
    ],
    ids=["whole", "in splits and slices"],
)
def test_records_match_python_csv_reader(spark, tmp_path, settings):
    rng = random.Random(1)
    texts = {
        f"f{n}": random_csv(rng, n_records)
        for n, n_records in enumerate([1, 2, 9, 150])
    }
    texts["long"] = 'a,"' + "one field over many splits\n" * 60 + '",b\nlast'
    expected = []
    for name, text in sorted(texts.items()):
        records = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ]
        expected += [
            (f"{name}.csv", i == 0, records[0], row) for i, row in enumerate(records)
        ]

    folder = write_csv_folder(
        tmp_path, **{name: f"\ufeff{text}" for name, text in texts.items()}
    )
    with session_conf(spark, settings):
        actual = read_records(spark, folder).orderBy("file", "record_no").collect()
    assert [
        (Path(r.file).name, r.is_header, r.header, r.fields) for r in actual
    ] == expected


def test_embedded_newlines_and_quotes_do_not_corrupt_other_cells(
    spark, tmp_path, reading
):
    text = 'Ticker,"2019\nFY",2020,2021\nA,"see\r\nnote, ""7""",5,6\nB,3" disk,"7",8\n'
    df = read_sheets(spark, write_csv_folder(tmp_path, US_1_EPS_Annual=text))
    assert collect_sorted_rows(df, "ticker", "period_labels", "cell_values") == [
        ("A", ["2019\nFY", "2020", "2021"], [None, 5, 6]),
        ("B", ["2019\nFY", "2020", "2021"], [None, 7, 8]),
    ]


@pytest.mark.parametrize("body", ['"A,5,6\nB,7,8\n', '"A,5,6\n"B",7,8\n', 'A,"5"0,6\n'])
def test_unbalanced_quote_fails_the_job(spark, tmp_path, reading, body):
    folder = write_csv_folder(tmp_path, US_1_EPS_Annual=f"Ticker,2020,2021\n{body}")
    with pytest.raises(PySparkException, match="Annual.csv has an unbalanced quote"):
        read_sheets(spark, folder).collect()


def test_small_sheets_are_read_without_a_shuffle_or_join(spark, tmp_path):
    df = read_sheets(
        spark, write_csv_folder(tmp_path, US_1_EPS_Annual="Ticker,2020\nA,1\n")
    )
    assert "Exchange" not in get_executed_plan(df)


def test_many_small_sheets_are_listed_and_read_in_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_sheets = 20 * max(2, sc.defaultParallelism)
    for index_id in range(n_sheets):
        folder = tmp_path / f"market=US/index_id={index_id}/metric=EPS/freq=Annual"
        folder.mkdir(parents=True)
        write_csv_folder(folder, sheet="Ticker,2020\nA,1\n")
    sc.setLocalProperty("spark.jobGroup.id", "small sheets")
    try:
        with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            assert read_sheets(spark, str(tmp_path)).count() == n_sheets
            assert files.listing(spark, str(tmp_path)).count() == n_sheets
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small sheets"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= n_sheets / 10


def test_local_and_remote_writes_produce_identical_files(spark, tmp_path, monkeypatch):
    names = [
        "plain",
        "",
        "배당 P/E = 1%",
        "".join(map(chr, range(1, 128, 2))),
        '"*:\\^|~',
    ]
    records = [
        (name, n, "key,value", f"{n},삼") for name in names for n in range(7, 0, -1)
    ]
    records.append(("plain", 9, "key,value", '9,"two\r\nlines"'))
    df = spark.createDataFrame(
        records, "name string, n int, header string, record string"
    )

    def write_files(root: Path) -> list[Path]:
        with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
            write_records(df, str(root), ["name"], "n", 2)
        return sorted(root.glob("*/*.csv"))

    def read_contents(paths: list[Path]) -> list[tuple]:
        return [(path.parent.name, path.read_bytes()) for path in paths]

    local_paths = write_files(tmp_path / "a disk")
    assert [path.name for path in local_paths] == ["part-00000.csv"] * len(names)
    with pytest.raises(FileExistsError):
        write_files(tmp_path / "a disk")
    monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    assert read_contents(local_paths) == read_contents(write_files(tmp_path / "remote"))
