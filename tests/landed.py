"""Builders for small landing tables. All companies, pages and figures are synthetic."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelsmith.sources.landing import SCHEMAS

RUN_1, RUN_2, RUN_3, RUN_4 = (date(2025, month, 28) for month in (3, 6, 9, 12))

_ids = count(1)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def land_tables(landing_dir: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for table, ddl in SCHEMAS.items():
        path = landing_dir / f"{table}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(table, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), path / f"{next(_ids)}.parquet"
            )
    return str(landing_dir)


def html_table(*rows: list, header_rows: int = 1) -> str:
    lines = []
    for row_index, row in enumerate(rows):
        tag = "th" if row_index < header_rows else "td"
        lines.append(
            "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in row) + "</tr>"
        )
    return f"<table>{''.join(lines)}</table>"


def symbol_page(
    index_id: int, run_date: date, symbols: list[str], status: int | None = 200
) -> tuple:
    return (
        index_id,
        run_date,
        status,
        html_table(["Symbol"], *[[symbol] for symbol in symbols]),
    )


def listing_page(
    index_id: int, run_date: date, page_no: int, links, status: int | None = 200
) -> tuple:
    """Build a listing page row. Each link is either a code or a ``(code, name)`` pair."""
    pairs = [(link, f"N{link}") if isinstance(link, str) else link for link in links]
    rows = [
        f'<tr><td class="ctg"><a href="/v?code={code}">{name}</a></td></tr>'
        for code, name in pairs
    ]
    return index_id, run_date, page_no, status, f"<table>{''.join(rows)}</table>"


def summary_table(
    annual_labels: list[str], quarter_labels: list[str], rows: dict[str, list]
) -> str:
    sections = [
        "",
        *["Annual"] * len(annual_labels),
        *["Net Quarter"] * len(quarter_labels),
    ]
    body = [[label, *values] for label, values in rows.items()]
    return html_table(
        sections, ["", *annual_labels, *quarter_labels], *body, header_rows=2
    )


def summary_page(ticker: str, run_date: date, annual_eps: dict[str, object]) -> tuple:
    rows = {"ROE": [], "EPS": list(annual_eps.values())}
    return ticker, run_date, 200, summary_table(list(annual_eps), ["none"], rows)


def chart_page(
    ticker: str, run_date: date, *records: str, status: int | None = 200
) -> tuple:
    return (
        ticker,
        run_date,
        status,
        "".join(f'<item data="{record}" />' for record in records),
    )


def statement_line(
    ticker: str, run_date: date, line_item: str, amounts: dict, freq: str = "Annual"
) -> tuple:
    statement_type = (
        "income" if "EPS" in line_item or "Income" in line_item else "balance"
    )
    cells = [
        (heading, None if value is None else str(value))
        for heading, value in amounts.items()
    ]
    return next(_ids), ticker, run_date, freq, statement_type, line_item, cells


def eps_line(ticker: str, run_date: date, eps_by_year: dict) -> tuple:
    return statement_line(
        ticker,
        run_date,
        "Diluted EPS",
        {f"{year}-12-31": value for year, value in eps_by_year.items()},
    )


def bar(
    ticker: str, local_time: str, close: float | None, offset_min: int = -300
) -> tuple:
    """Build a price bar row. Feed positions are assigned in call order."""
    utc_time = parse_timestamp(local_time) - timedelta(minutes=offset_min)
    return next(_ids), ticker, utc_time, offset_min, 1.0, 1.0, 1.0, close, 100


def share_count(ticker: str, local_time: str, shares: float | None) -> tuple:
    return next(_ids), ticker, f"{parse_timestamp(local_time)}-05:00", shares


def vendor_error(
    ticker: str, run_date: date, request_no: int = 1, message: str | None = "x"
) -> tuple:
    return next(_ids), ticker, run_date, request_no, message


def sheet_cells(
    index_id: int,
    rows: dict,
    metric: str = "EPS",
    freq: str = "Annual",
    market: str = "US",
) -> list[tuple]:
    """Build stored cell rows from ``{ticker: {label: value}}``, preserving input order."""
    return [
        (next(_ids), market, index_id, metric, freq, ticker, label, value)
        for ticker, values in rows.items()
        for label, value in values.items()
    ]


def corporate_action(
    ticker: str, effective_date: str | None, ratio: float | None
) -> tuple:
    return next(_ids), ticker, effective_date and parse_date(effective_date), ratio


def cell_correction(
    cell: tuple, value: float | None, status: str | None = "approved"
) -> tuple:
    """Build a correction row for a cell returned by ``sheet_cells``."""
    return next(_ids), *cell[1:7], value, status, "typed wrongly"
