"""Parse titles, links and tables from raw web responses.

Pages are parsed in the task that reads them, so raw HTML is never shuffled by key. Deduplication is
per task only: duplicates in different tasks each produce a row, and callers drop those after
selecting the columns they need.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, make_valid_utf8, posexplode, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from panelsmith.functions import grids, markup
from panelsmith.operators.skew import repartition_for_rows
from panelsmith.vocabulary import DOWNLOAD_KEY

# Serialize the parsers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_PAGES_PER_BATCH = 32


def is_successful_response() -> Column:
    """Return whether a request succeeded, i.e. its HTTP status is non-null and below 400."""
    return col("http_status").isNotNull() & (col("http_status") < 400)


def with_title(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the page's ``title``."""
    return _parse(pages, markup.page_title, "title string")


def with_links(pages: DataFrame, cell_class: str) -> DataFrame:
    """Replace ``body`` with the ``links`` found in table cells with the given CSS class."""
    parser = partial(markup.cell_links, cell_class=cell_class)
    return _parse(pages, parser, "links array<struct<href: string, text: string>>")


def with_tables(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``tables``, or null if any table is too large to index."""
    return _parse(pages, markup.page_tables, f"tables array<{grids.TABLE_SCHEMA}>")


def parse_company_tables(pages: DataFrame) -> DataFrame:
    """Parse ``tables`` from successful company page responses, deduplicated by download key."""
    return repartition_for_rows(
        with_tables(pages.where(is_successful_response())), DOWNLOAD_KEY
    ).dropDuplicates(DOWNLOAD_KEY)


def explode_table_cells(parsed_pages: DataFrame) -> DataFrame:
    """Explode the output of ``parse_company_tables`` into one row per table body position."""
    tables = parsed_pages.select(
        *DOWNLOAD_KEY, posexplode("tables").alias("table_no", "table")
    )
    table = col("table")
    n_header_rows = col("table.n_head")
    tables = tables.where(size(table["rows"]) > n_header_rows)
    labelled = tables.withColumns(
        {"labels": grids.get_body_texts(table, 0), "width": table["width"]}
    )
    texts = grids.get_column_texts(table["rows"], table["tall"], col("col_no"))
    columns = grids.explode_columns(labelled).withColumn("texts", texts)
    columns = columns.withColumn("headers", F.slice("texts", 1, n_header_rows))
    body_cells = posexplode(F.slice("texts", n_header_rows + 1, size("labels")))
    return columns.select("*", body_cells.alias("row_no", "cell_text")).select(
        *DOWNLOAD_KEY,
        "table_no",
        "row_no",
        "col_no",
        "headers",
        get("labels", "row_no").alias("row_label"),
        "cell_text",
    )


def _parse(
    pages: DataFrame, parser: Callable[[str], object], output_ddl: str
) -> DataFrame:
    """Apply ``parser`` to each body, treating failed requests and null bodies as empty pages."""
    (output_field,) = StructType.fromDDL(output_ddl).fields
    name = output_field.name
    arrow_type = to_arrow_type(output_field.dataType)
    passthrough_fields = [
        field for field in pages.schema.fields if field.name != "body"
    ]

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            requests, bodies, new_positions = (
                batch.drop_columns(["body"]),
                batch["body"],
                [],
            )
            for position, request in enumerate(zip(*requests.to_pydict().values())):
                if request not in seen:
                    seen.add(request)
                    new_positions.append(position)
            for start in range(0, len(new_positions), _PAGES_PER_BATCH):
                positions = new_positions[start : start + _PAGES_PER_BATCH]
                parsed = [
                    parser(bodies[position].as_py() or "") for position in positions
                ]
                yield requests.take(positions).append_column(
                    name, pa.array(parsed, arrow_type)
                )

    sanitized = pages.withColumn(
        "body", when(is_successful_response(), make_valid_utf8("body"))
    )
    return sanitized.mapInArrow(
        parse_partition, StructType([*passthrough_fields, output_field])
    )
