"""tierboard: portfolio scoring, daily tiered rankings and roster reconciliation
for a paper-trading contest, written as Spark DataFrame jobs."""

from tierboard.config import DEFAULT, ContestConfig

__all__ = ["ContestConfig", "DEFAULT"]
__version__ = "0.1.0"
