"""Small synthetic tables of dirty data for edge-case tests.

Values are sampled from short lists so that ties, duplicates, nulls and boundary cases are common.
"""

import math
import random
from pathlib import Path

from tests import landed

RUN_DATES = [landed.RUN_1, landed.RUN_2, landed.RUN_3]
INDEX_IDS = [-1, 0, 1, 2, 3, 2**63 - 1]
US_TICKERS = ["A", "B", "C", "D", "NA", "AB-C", "É", "\N{GRINNING FACE}", "Ａ", "a", ""]
KR_CODES = [f"{number:06d}" for number in range(8)]
STATUSES = [200] * 12 + [0, 399, 400, 503, None]
VALUES = [1.0, 1.5, 2.0, 2.25, 3.0, 8.0, 0.5, 0.0, -0.0, -2.0, None, math.nan, math.inf]
AMOUNTS = [
    "1",
    "2.0",
    "4",
    " 3e0 ",
    "-5",
    ".5",
    "0",
    "8",
    "16",
    "1,000",
    "inf",
    "",
    None,
]
QUARTER_ENDS = ["2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31"]
EDGE_CASE_HEADERS = [
    "2021-12-31",
    "2022-01-01",
    "2024-10-01",
    "2024-02-05",
    "1500-01-01",
    "TTM",
    None,
]
DAYS = [
    "2016-03-30",
    "2016-03-31",
    "2022-01-01",
    "2024-12-30",
    "2025-01-01",
    "2025-03-28",
]
DAYS += [*QUARTER_ENDS, "2024-06-01", "2025-06-28", "2025-06-30"]
ITEMS = [
    "Net Income",
    "Diluted EPS",
    "Basic EPS",
    "Total Assets",
    "Stockholders Equity",
]
ITEMS += ["Total Stockholder Equity", "Common Stock Equity", "net income"]
LABELS = {
    "Annual": ["2021", "2023", "2024", " 2024", "2024Q4", "", None],
    "Quarterly": ["2023Q4", "2024Q2", "2024Q4", "2024Q5", "2024"],
    "Monthly": ["2024"],
}


def land_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {
        "symbol_pages": _generate_symbol_pages(rng),
        "listing_pages": _generate_listing_pages(rng),
        "code_cache": [
            (index_id, rng.choice([*KR_CODES, "1", " 2", "x", "", None]))
            for index_id in INDEX_IDS[:3] * 6
        ],
        "profile_pages": [
            (
                code,
                run_date,
                rng.choice(STATUSES),
                rng.choice([None, "<title>A B : x</title>"]),
            )
            for code, run_date in _sample_owner_runs(rng, KR_CODES)
        ],
        "summary_pages": [
            _generate_summary_page(rng, *key)
            for key in _sample_owner_runs(rng, KR_CODES)
        ],
        "chart_pages": [
            _generate_chart_page(rng, *key) for key in _sample_owner_runs(rng, KR_CODES)
        ],
        "statement_lines": _generate_statement_lines(rng),
        "price_bars": [
            landed.bar(*_generate_observation(rng), rng.choice([-300, 0, 540]))
            for _ in range(400)
        ],
        "share_counts": [
            landed.share_count(*_generate_observation(rng)) for _ in range(150)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=3) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
    errors = [
        landed.vendor_error(rng.choice("AB"), rng.choice(RUN_DATES)) for _ in range(3)
    ]
    cells = _generate_stored_cells(rng)
    tables |= {
        "vendor_errors": errors,
        "stored_cells": cells,
    } | _generate_maintenance_tables(rng, cells)
    for name, rows in _generate_trading_week(rng).items():
        tables[name] += rows
    return landed.land_tables(folder, **tables)


def _generate_trading_week(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate valid data for a few companies over consecutive trading days, with many ties."""
    tickers = "PQRSTUV"
    days = [f"2025-01-0{day}" for day in (2, 3, 6, 7, 8)]
    return {
        "price_bars": [
            landed.bar(t, d, rng.choice(VALUES[:3])) for t in tickers for d in days
        ],
        "share_counts": [landed.share_count(t, "2024-12-01", 8.0) for t in tickers],
        "statement_lines": [
            landed.statement_line(
                t,
                RUN_DATES[0],
                "Stockholders Equity",
                {"2024-12-31": rng.choice([1, 2, 4])},
            )
            for t in tickers
        ],
        "corporate_actions": [landed.corporate_action("P", "2025-01-04", 2.0)],
    }


def _generate_maintenance_tables(
    rng: random.Random, cells: list[tuple]
) -> dict[str, list[tuple]]:
    days = [*DAYS, "2025-06-29", "2026-03-31", "2026-04-01", None]
    actions = [
        landed.corporate_action(*map(rng.choice, (US_TICKERS[1:], days, VALUES)))
        for _ in range(150)
    ]
    cell_dates = [(cell[0], rng.choice(days)) for cell in rng.sample(cells, 5000)]
    target_cells = cells[:200] + landed.sheet_cells(77, {"A": {"2024": 1}})
    statuses = ["approved", "approved", "Approved", "pending", None]
    corrections = [
        landed.cell_correction(*map(rng.choice, (target_cells, VALUES, statuses)))
        for _ in range(600)
    ]
    return {
        "corporate_actions": actions + actions[:20],
        "cell_dates": [
            (cell_id, date_str and landed.parse_date(date_str))
            for cell_id, date_str in cell_dates
        ],
        "cell_corrections": corrections + corrections[:50],
    }


def _sample_owner_runs(rng: random.Random, owners: list) -> list[tuple]:
    return [
        (owner, run_date)
        for owner in owners
        for run_date in RUN_DATES
        if rng.random() < 0.85
    ]


def _generate_symbol_pages(rng: random.Random) -> list[tuple]:
    pages = []
    for index_id, run_date in _sample_owner_runs(rng, INDEX_IDS):
        symbols = rng.choices([*US_TICKERS, "ab.c"], k=rng.randint(1, 12))
        rows = [
            [rng.choice(["Power", "power", "Mining", ""]), symbol] for symbol in symbols
        ]
        body = landed.html_table(["Sector", "Symbol"], *rows)
        pages.append((index_id, run_date, rng.choice(STATUSES), body))
    return pages


def _generate_listing_pages(rng: random.Random) -> list[tuple]:
    pages = []
    for index_id, run_date in _sample_owner_runs(rng, INDEX_IDS):
        for page_no in rng.sample([-1, 1, 2, 3, 20, 21], 3):
            codes = rng.choices([*KR_CODES, "12"], k=rng.randint(0, 6))
            links = [(code, rng.choice(["", "A B", "C"])) for code in codes]
            pages.append(
                landed.listing_page(
                    index_id, run_date, page_no, links, rng.choice(STATUSES)
                )
            )
    return pages


def _generate_summary_page(rng: random.Random, code: str, run_date) -> tuple:
    periods = [
        "2023/12",
        "2024/12",
        "2024.12",
        "2024.3",
        "2024/12(E)",
        "2023/12(E)",
        "2024/13",
    ]
    labels = [
        "ROE",
        "EPS",
        *rng.choices(["ROA", "PER", "PBR", "EPS", "당기순이익", "자산총계"], k=6),
    ]
    rows = {
        f"{label} {i}": rng.choices(AMOUNTS, k=rng.randint(4, 7))
        for i, label in enumerate(labels[rng.random() < 0.1 :])
    }
    body = landed.summary_table(
        rng.choices(periods, k=3), rng.choices(periods, k=3), rows
    )
    return code, run_date, rng.choice(STATUSES), body


def _generate_chart_page(rng: random.Random, code: str, run_date) -> tuple:
    days = ["20231229", "20240331", "20240401", "20241231", "20240230", "15821010"]
    records = [
        f"{rng.choice(days)}{rng.choice(['|1|1|1|', '||||', '|1|'])}{rng.choice(AMOUNTS)}"
        for _ in range(rng.randint(0, 12))
    ]
    return landed.chart_page(code, run_date, *records, status=rng.choice(STATUSES))


def _generate_statement_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for ticker, run_date in _sample_owner_runs(rng, US_TICKERS):
        for freq in LABELS:
            for item in rng.sample(ITEMS, 6) + rng.choices(ITEMS, k=rng.random() < 0.1):
                headers = QUARTER_ENDS[rng.choice([0, 0, 1, 5]) :]
                headers += rng.sample(EDGE_CASE_HEADERS, rng.randint(0, 1))
                amounts = {header: rng.choice(AMOUNTS) for header in headers}
                *fields, cells = landed.statement_line(
                    ticker, run_date, item, amounts, freq
                )
                lines.append(
                    (*fields, rng.choice([cells] * 8 + [None, [None, *cells]]))
                )
    return lines


def _generate_observation(rng: random.Random) -> tuple:
    time_of_day = rng.choice(["00:00", "00:00", "09:30", "23:59"])
    return (
        rng.choice(US_TICKERS),
        f"{rng.choice(DAYS)} {time_of_day}",
        rng.choice(VALUES),
    )


def _generate_stored_cells(rng: random.Random) -> list[tuple]:
    cells = []
    for _ in range(6000):
        market = rng.choice(["US", "US", "KR", "KR", "JP"])
        tickers = (
            [*KR_CODES, "1", "x"] if market == "KR" else [*US_TICKERS, "ab.c", " a\xa0"]
        )
        freq = rng.choice(["Annual", "Annual", *LABELS])
        rows = {
            rng.choice([*tickers, None]): {rng.choice(LABELS[freq]): rng.choice(VALUES)}
        }
        metric = rng.choice(["ROE", "PBR", "PER", "ROA", "EPS", "roe"])
        cells += landed.sheet_cells(
            rng.choice([*INDEX_IDS[1:], 9]), rows, metric, freq, market
        )
    return cells
