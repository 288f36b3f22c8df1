"""Constants, key columns and schemas shared by all tables.

A *run* is one index on one run date. A *download* is everything fetched for one ticker on one run
date. An index's *panel* has one *sheet* per metric and frequency; a sheet has one *column* per
period label and one *cell* per ticker and label.
"""

US = "US"
KR = "KR"
NEW_YORK = "America/New_York"

ANNUAL = "Annual"
QUARTERLY = "Quarterly"

# Return on equity, price/book, price/earnings, return on assets and earnings per share.
METRICS = ["ROE", "PBR", "PER", "ROA", "EPS"]
RATIOS = [metric.lower() for metric in METRICS]

DOWNLOAD_KEY = ["ticker", "run_date"]
PERIOD_KEY = [*DOWNLOAD_KEY, "freq", "period_end"]

INDEX_KEY = ["market", "index_id"]
RUN_KEY = [*INDEX_KEY, "run_date"]
SHEET_KEY = [*INDEX_KEY, "metric", "freq"]
SHEET_COLUMN_KEY = [*SHEET_KEY, "period_label"]
INDEX_ROW_KEY = [*INDEX_KEY, "ticker"]
SHEET_ROW_KEY = [*SHEET_KEY, "ticker"]
CELL_KEY = [*SHEET_KEY, "ticker", "period_label"]

SHEET_SCHEMA = "market string, index_id bigint, metric string, freq string"
CELL_SCHEMA = f"{SHEET_SCHEMA}, ticker string, period_label string, cell_value double"

MARKET_COLUMN_KEY = ["market", "metric", "freq", "period_label"]
COMPANY_CELL_KEY = ["market", "metric", "freq", "ticker", "period_label"]
MARKET_YEAR_KEY = ["market", "period_label"]
COMPANY_YEAR_KEY = [*MARKET_YEAR_KEY, "ticker"]
