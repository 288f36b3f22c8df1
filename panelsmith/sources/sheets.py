"""Read and write CSV sheets: a header of ``Ticker`` and period labels, then one record per ticker.

A sheet directory is either flat, with files named like ``US_7_ROE_Annual.csv``, or partitioned like
``market=US/index_id=7/metric=ROE/freq=Annual``. Writes always use the partitioned layout.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)

from panelsmith import files
from panelsmith.functions.text import plain_number
from panelsmith.operators.skew import salted_join
from panelsmith.sources.csv_files import (
    value_or_raise,
    quoted,
    read_records,
    write_records,
)
from panelsmith.sources.landing import empty_table
from panelsmith.vocabulary import SHEET_KEY, SHEET_SCHEMA

KEY_HEADER = "Ticker"

# Headers that spreadsheets use for the key column.
_ACCEPTED_KEY_HEADERS = [KEY_HEADER, "Code", "Symbol", ""]
_FILE_NAME_PATTERN = r"\A([^_]+)_(-?[0-9]+)_(.+)_([^_]+)\.csv\z"
_ROWS_SCHEMA = (
    f"{SHEET_SCHEMA}, ticker string, period_labels array<string>, cell_values array<double>, "
    "file string, record_no bigint"
)
_CELLS_PER_WRITER = 5_000_000


def write_sheets(df: DataFrame, path: str, n_cells: int, null_text: str = "") -> None:
    """Write one file per sheet, sorted by ticker. The ``n_cells`` estimate sets the task count."""
    numbers = transform(
        "cell_values", lambda v: coalesce(v.cast("string"), lit(null_text))
    )
    records = df.select(
        *SHEET_KEY,
        "ticker",
        concat_ws(",", lit(KEY_HEADER), transform("period_labels", _quote_field)).alias(
            "header"
        ),
        concat_ws(",", _quote_field(col("ticker")), numbers).alias("record"),
    )
    n_writers = max(
        df.sparkSession.sparkContext.defaultParallelism, n_cells // _CELLS_PER_WRITER
    )
    write_records(records, path, SHEET_KEY, "ticker", n_writers)


def holds_sheets(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory of CSV sheets rather than a table."""
    names = files.children(spark, path)
    subdir = next((name for name in names if name.partition("=")[0] in SHEET_KEY), None)
    has_csv = any(name.endswith(".csv") for name in names)
    return has_csv or subdir is not None and holds_sheets(spark, f"{path}/{subdir}")


def empty_sheets(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``read_sheets``."""
    return empty_table(spark, _ROWS_SCHEMA)


def read_sheets(
    spark: SparkSession, path: str, sheet_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row per data record, with its source ``file`` and a ``record_no`` for ordering.

    Keys and labels are kept verbatim as strings, and cells that are not finite numbers become null.
    A missing directory is treated as empty. The job fails if a file has an invalid name or header,
    is malformed CSV, or has values beyond its last label. For directories written by
    ``write_sheets``, ``sheet_keys`` optionally selects the sheets to read.
    """

    def filter_sheets(raw_df: DataFrame) -> DataFrame:
        # Partition paths cannot represent an empty string, so Spark reads it back as null.
        df = raw_df.fillna("", SHEET_KEY)
        return (
            df
            if sheet_keys is None
            else salted_join(df, sheet_keys, SHEET_KEY, "value", "left_semi")
        )

    names = [
        name for name in files.children(spark, path) if not name.startswith(("_", "."))
    ]
    if not names:
        return empty_sheets(spark)
    if any(name.startswith("market=") for name in names):
        records = read_records(spark, path, SHEET_SCHEMA, filter_sheets)
        key_cols = {name: col(name) for name in SHEET_KEY}
    else:
        records = read_records(spark, path)
        name = _extract_file_name()
        key_cols = {
            key: regexp_extract(name, _FILE_NAME_PATTERN, i)
            for i, key in enumerate(SHEET_KEY, 1)
        }
    key_cols["index_id"] = key_cols["index_id"].try_cast("bigint")

    labels = F.slice("header", 2, size("header"))
    labels = value_or_raise(
        labels, get("header", 0).isin(_ACCEPTED_KEY_HEADERS), "has no header"
    )
    labels = value_or_raise(
        labels, key_cols["index_id"].isNotNull(), "is not named like a sheet"
    )
    # Evaluate the labels when dropping header rows, so that header-only files are validated too.
    is_body = when(col("is_header"), size(labels) < 0).otherwise(True)
    body = records.where(is_body).withColumns(
        {
            "ticker": get("fields", 0),
            "period_labels": labels,
            "numbers": transform(F.slice("fields", 2, size("fields")), plain_number),
        }
    )
    unlabeled = F.slice("numbers", size("period_labels") + 1, size("numbers"))
    values = transform("period_labels", lambda _, i: get("numbers", i))
    values = value_or_raise(
        values, size(array_compact(unlabeled)) == 0, "has values without a label"
    )
    return body.withColumns(key_cols).select(
        *SHEET_KEY,
        "ticker",
        "period_labels",
        values.alias("cell_values"),
        "file",
        "record_no",
    )


def _extract_file_name() -> Column:
    """Return the URL-decoded file name from the ``file`` URI, preserving literal plus signs."""
    return url_decode(replace(substring_index("file", "/", -1), lit("+"), lit("%2B")))


def _quote_field(text: Column) -> Column:
    """Quote a CSV field as needed, including if it resembles a header, comment or blank line."""
    return quoted(text, always=text.startswith("#") | text.isin("", KEY_HEADER))
