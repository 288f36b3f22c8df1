"""Read and write standard CSV files with differing columns in a single job.

Spark's CSV source requires the same schema for all files, and cannot split a file with multiline
fields. Here, a small file is parsed into records by the task that reads it, without a shuffle. A
large file is read line by line in splits. A running count of quotes then identifies lines that
start inside a quoted field, and these are merged with the line that opened it, even across splits.

The dialect is RFC 4180. Lines may end in LF, CRLF or CR, and a quote in the middle of an unquoted
field is treated as a literal character.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    ltrim,
    max_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    replace,
    row_number,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from panelsmith import files
from panelsmith.operators.skew import (
    OrderedGroups,
    running_max,
    build_ordered_groups,
    salted_join,
    total,
)
from panelsmith.scratch import materialize

WHOLE_FILE_BYTES_SETTING = "spark.panelsmith.wholeFileBytes"
_DEFAULT_WHOLE_FILE_BYTES = 4 << 20

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_LENIENT_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?)?+[^,\r\n]*+'
_LENIENT_RECORD = rf"(?=[^\r\n]){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"
_STRICT_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!")[^,]*+)'
_VALID_RECORD = rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,\r]*+[,\r])*+{_OPEN_QUOTED_FIELD}\z'
)
_BYTE_ORDER_MARK = "\ufeff"
_UNBALANCED_QUOTE_ERROR = "has an unbalanced quote"

# Spark's naming rules for partition directories.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_FILE_OPTIONS = {
    "maxRecordsPerFile": "0",
    # Disable checksum files on the local file system: they would double the file count and make
    # manually edited files unreadable.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# These options write a preformatted record unchanged, provided it contains no line break.
_VERBATIM_OPTIONS = {
    "sep": "\n",
    "quote": "\r",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_records(
    spark: SparkSession,
    path: str,
    partition_schema: str = "",
    filter_files: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read every CSV record under a path, returning its ``fields`` and its file's ``header``.

    ``record_no`` orders the records within a ``file``, and ``is_header`` flags the first.
    ``partition_schema`` declares the partition columns, as in ``market=US``; ``filter_files`` can
    use them to prune files before the text in ``value`` is parsed. Blank lines are skipped. An
    unterminated quoted field, or text after a closing quote, fails the job.
    """

    def scan_text(**options: object) -> DataFrame:
        reader = spark.read.options(
            ignoreCorruptFiles=False, recursiveFileLookup=not partition_schema
        )
        schema = ", ".join(filter(None, ["value string", partition_schema]))
        with files.few_listing_tasks(spark):
            text_df = reader.schema(schema).text(path, **options)
        return text_df.withColumn("file", col("_metadata.file_path"))

    max_bytes = int(
        spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES))
    )
    is_small = col("_metadata.file_size") <= max_bytes
    whole_files = scan_text(wholetext=True)
    records = _records_from_files(
        filter_files(files.coalesce_small_files(whole_files.where(is_small)))
    )
    # The file size predicate is pushed down to the file listing, so no file is opened here.
    if whole_files.where(~is_small).rdd.getNumPartitions():
        split_offset = col("_metadata.file_block_start")
        line_id = monotonically_increasing_id()
        lines = (
            scan_text(lineSep="\n")
            .where(~is_small)
            .withColumns({"split": split_offset, "id": line_id})
        )
        records = records.unionByName(_records_from_lines(filter_files(lines)))
    return records.withColumn("fields", _fields(col("record"))).drop("record")


def write_records(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order_col: str,
    n_writers: int,
) -> None:
    """Write one file per ``partition_cols`` value: the ``header``, followed by each ``record``.

    Each file is written by a single task, but its records stream through a sort that can spill.
    """
    file_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    is_first = row_number().over(file_window) == 1
    repartitioned = df.repartition(n_writers, *partition_cols)
    with_header = repartitioned.withColumn("header", when(is_first, col("header")))
    if files.mounted_path(df.sparkSession, path):
        _write_to_local_disk(with_header, path, partition_cols, order_col)
    else:
        _write_through_hadoop(with_header, path, partition_cols, order_col)


def _write_to_local_disk(
    df: DataFrame, path: str, partition_cols: Sequence[str], order_col: str
) -> None:
    """Write files directly from the tasks to a file system mounted on all executors.

    On such a file system, Hadoop without its native library spawns a process for every file and
    directory, and the driver then moves them one at a time. Here each file is renamed to its final
    name only once complete, so failed or duplicate task attempts are safe.
    """
    spark = df.sparkSession
    root = files.mounted_path(spark, path)

    def split_at_file_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = {0, *pc.indices_nonzero(batch["is_first"]).to_pylist(), len(batch)}
            yield from (batch[start:stop] for start, stop in pairwise(sorted(bounds)))

    def escape_partition_value(value: str | None) -> str:
        text = value or _DEFAULT_PARTITION_NAME
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    def get_partition_dir(chunk: pa.RecordBatch) -> Path:
        return Path(
            root,
            *[
                f"{name}={escape_partition_value(chunk[name][0].as_py())}"
                for name in partition_cols
            ],
        )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_dir, chunks in groupby(
            split_at_file_boundaries(batches), get_partition_dir
        ):
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("wb") as stream:
                for chunk in chunks:
                    stream.writelines(chunk["text"].to_numpy(zero_copy_only=False))
            temp_path.replace(partition_dir / "part-00000.csv")
        yield from ()

    text_df = df.sortWithinPartitions(*partition_cols, order_col).select(
        *[col(name).cast("string") for name in partition_cols],
        col("header").isNotNull().alias("is_first"),
        concat_ws("\n", "header", "record", lit("")).cast("binary").alias("text"),
    )
    files.create_folder(spark, path)
    text_df.mapInArrow(write_batches, "unused int").collect()
    files.create_marker(spark, f"{path}/_SUCCESS")


def _write_through_hadoop(
    df: DataFrame, path: str, partition_cols: Sequence[str], order_col: str
) -> None:
    file_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    whole_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    text = concat_ws("", "header", "record")
    has_breaks = bool_or(text.contains("\n") | text.contains("\r")).over(
        whole_file_window
    )
    flagged = df.withColumns(
        {"texts": array_compact(array("header", "record")), "has_breaks": has_breaks}
    )

    def build_writer(subset: DataFrame):
        text_df = subset.select(
            *partition_cols, order_col, posexplode("texts").alias("position", "value")
        )
        ordered = text_df.sortWithinPartitions(
            *partition_cols, order_col, "position"
        ).drop(order_col, "position")
        return ordered.write.options(**_FILE_OPTIONS).partitionBy(*partition_cols)

    observation = Observation()
    observed = flagged.observe(
        observation, count_if("has_breaks").alias("n_with_breaks")
    )
    build_writer(observed.where("NOT has_breaks")).options(**_VERBATIM_OPTIONS).csv(
        path
    )
    if observation.get["n_with_breaks"]:
        # The CSV writer would re-quote these records, and the text writer hardcodes its extension.
        build_writer(flagged.where("has_breaks")).mode("append").text(path)
        files.change_suffixes(df.sparkSession, path, ".txt", ".csv")


def quoted(text: Column, always: Column) -> Column:
    """Format text as a CSV field, quoting it when required or when ``always`` is true."""
    quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(always | text.rlike(r'[,"\r\n]'), quoted_text).otherwise(text)


def value_or_raise(value: Column, is_valid: Column, message: str) -> Column:
    """Return the value if valid, otherwise raise an error with the row's ``file`` and a message."""
    return when(is_valid, value).otherwise(
        raise_error(concat("file", lit(f" {message}")))
    )


def _records_from_files(text_df: DataFrame) -> DataFrame:
    records = _split_into_records(ltrim("value", lit(_BYTE_ORDER_MARK)))
    with_header = text_df.withColumn("value", records).withColumn(
        "header", _fields(get("value", 0))
    )
    exploded = with_header.select(
        "*", posexplode_outer("value").alias("record_no", "record")
    )
    position_cols = {
        "record_no": col("record_no").cast("bigint"),
        "is_header": col("record_no") == 0,
    }
    return (
        exploded.where(col("record").isNotNull())
        .drop("value")
        .withColumns(position_cols)
    )


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble CSV records from lines.

    ``id`` orders the lines within a ``split``. Materializing the lines keeps both values stable.
    """
    file_cols = lines.drop("value", "split", "id").columns
    has_quote = col("value").contains('"')
    quote_flags = {
        "opens": has_quote & col("value").rlike(_ENDS_INSIDE_QUOTES),
        "goes_on": ~has_quote | concat(lit('"'), "value").rlike(_ENDS_INSIDE_QUOTES),
    }
    materialized = materialize(lines.withColumns(quote_flags))
    numbered = build_ordered_groups(
        materialized, ["file"], ["split", "id"], row_key=["id"]
    ).rank("line_no")
    no_multiline_fields = materialized.where("opens").isEmpty()
    text_df = (
        numbered.rows()
        if no_multiline_fields
        else _merge_multiline_records(numbered, file_cols)
    )

    exploded_records = posexplode(_split_into_records(col("value"))).alias(
        "position", "record"
    )
    record_no = (shiftleft("line_no", 31) + col("position")).alias("record_no")
    records = materialize(
        text_df.select("*", exploded_records).select(*file_cols, record_no, "record")
    )
    header_positions = records.groupBy("file").agg(
        F.min("record_no").alias("record_no")
    )
    headers = records.join(header_positions, ["file", "record_no"]).select(
        "file", col("record_no").alias("top"), _fields(col("record")).alias("header")
    )
    with_header = salted_join(records, headers, ["file"], "record_no")
    return with_header.withColumn("is_header", col("record_no") == col("top")).drop(
        "top"
    )


def _merge_multiline_records(lines: OrderedGroups, file_cols: list[str]) -> DataFrame:
    """Merge lines into complete records, each keyed by the ``line_no`` of its first line.

    ``opens`` is true if a line ends inside a quoted field when it starts outside one, and
    ``goes_on`` if it does so when it starts inside one. Most lines preserve the quote state, or
    toggle it with an odd number of quotes. A line with a stray quote can end in the same state
    regardless of how it starts, in which case the running count restarts from that line.
    """
    opens = col("opens")
    continues = col("goes_on")
    line_no = col("line_no")
    n_flips = zeroifnull("n_flips")
    restart = when(opens == continues, 2 * line_no + (opens.cast("int") + n_flips) % 2)
    starts_in_quotes = (zeroifnull("restart") + n_flips) % 2 == 1
    with_quote_state = (
        lines.preceding(n_flips=total((opens & ~continues).cast("int")))
        .preceding(restart=running_max(restart))
        .preceding(opened_at=running_max(when(~starts_in_quotes, line_no)))
    )
    tagged_lines = materialize(
        with_quote_state.rows().select(
            *file_cols,
            "value",
            "line_no",
            when(starts_in_quotes, col("opened_at"))
            .otherwise(line_no)
            .alias("first_line"),
            when(starts_in_quotes, continues).otherwise(opens).alias("ends_inside"),
        )
    )
    # Fail fast on an unterminated field, before it pulls the rest of its file into a single task.
    end_states = tagged_lines.groupBy("file").agg(
        max_by("ends_inside", "line_no").alias("is_open")
    )
    end_states.agg(
        count(value_or_raise(lit(1), ~col("is_open"), _UNBALANCED_QUOTE_ERROR))
    ).collect()

    is_single_line = (col("first_line") == line_no) & ~col("ends_inside")
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))
    multiline_groups = tagged_lines.where(~is_single_line).groupBy(
        *file_cols, "first_line"
    )
    merged = multiline_groups.agg(array_join(sorted_lines["value"], "\n"))
    return (
        tagged_lines.where(is_single_line)
        .select(*file_cols, "line_no", "value")
        .union(merged)
    )


def _split_into_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_LENIENT_RECORD), 0)


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_STRICT_FIELD})"), 1
    )
    fields = value_or_raise(
        transform(raw_fields, unquote),
        record.rlike(_VALID_RECORD),
        _UNBALANCED_QUOTE_ERROR,
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))
