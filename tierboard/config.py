"""Contest parameters.

Every constant that shapes a score or a ranking is a field here, so a job can
be re-run for another season or another rule set without touching operator
code.  Defaults are the contest's published rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ContestConfig:
    # First day that counts: statements before it are ignored when scoring.
    start_date: dt.date = dt.date(2026, 2, 7)
    # Daily risk-free rate: a 3.69% annual yield over 252 trading days.
    rf_daily: float = 0.0369 / 252
    # Traders per tier when ranking a day's field.
    tier_size: int = 10
    # Starting capital; an account that reports a value of zero is unfunded
    # and is treated as still holding this amount.
    initial_capital: float = 1_000_000.0
    # Trading days per year, used to annualise daily alpha.
    periods_per_year: int = 252
    # Index used as the market benchmark, and how many calendar days of its
    # history to keep before the start date.
    benchmark_symbol: str = "MKT500"
    benchmark_lookback_days: int = 30
    # Yield tenor used as the risk-free rate.
    rf_tenor: str = "3_mo"

    def with_(self, **changes) -> "ContestConfig":
        return replace(self, **changes)


DEFAULT = ContestConfig()
