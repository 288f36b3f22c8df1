"""Configuration for a refresh."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Settings that control which periods and observations a refresh uses.

    Attributes:
        annual_start: earliest annual US period end for which ratios are computed.
        quarterly_start: earliest quarterly US period end for which ratios are computed.
        as_of: reference date for the ten-year lookback on US closes, and the cutoff date for
            splits and index levels.
        shares_start: earliest date of the US share counts to use.
        min_listed: a KR listing with fewer codes than this falls back to the code cache.
        exchange_zone: time zone, such as ``America/New_York``, in which US bar and share count
            timestamps are interpreted. If unset, each timestamp uses its own UTC offset.
        quote_index: folder for a persistent index of US closes and share counts. If set, period
            quotes come from the index, which is updated incrementally from new feed files.
    """

    annual_start: date = date(2022, 1, 1)
    quarterly_start: date = date(2024, 10, 1)
    as_of: date = date(2026, 3, 31)
    shares_start: date = date(2010, 1, 1)
    min_listed: int = 180
    exchange_zone: str | None = None
    quote_index: str | None = None

    @property
    def first_start(self) -> date:
        """The earliest US period end, annual or quarterly, for which ratios are computed."""
        return min(self.annual_start, self.quarterly_start)


DEFAULTS = Settings()
