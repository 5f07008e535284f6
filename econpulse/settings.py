"""Default periods, codes and paths. Callers can override them through function arguments."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both `start` and `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @property
    def years(self) -> range:
        return range(self.start.year, self.end.year + 1)

    def covers(self, date_col: str) -> Column:
        return F.col(date_col).between(self.start, self.end)


STUDY_PERIOD = Period(date(2007, 1, 1), date(2023, 12, 31))
RESEARCH_CUTOFF = date(2023, 7, 1)

# The period selected on the dashboard, and the default period for a user's initial page load.
DASHBOARD_PERIOD = Period(date(2015, 3, 15), date(2022, 9, 20))
DEFAULT_DASHBOARD_PERIOD = Period(date(2007, 1, 1), date(2024, 7, 1))
PAGE_SIZE = 20

# Indicator codes of the four headline series.
CONSUMER_PRICES = "CPIAUCSL"
UNEMPLOYMENT = "UNRATE"
POLICY_RATE = "FEDFUNDS"
PRODUCTION = "INDPRO"
HEADLINE_CODES = (CONSUMER_PRICES, UNEMPLOYMENT, POLICY_RATE, PRODUCTION)

SENTIMENT_LABELS = ("positive", "negative", "neutral")

ADMIN_ROLE = "admin"
GENERAL_ROLE = "general"
COMPANY_ROLE = "company"
ROLE_NAMES = (ADMIN_ROLE, GENERAL_ROLE, COMPANY_ROLE)

# Raw news paths, and the default source and region assigned to loaded articles.
DATA_ROOT = "/lake/data"
DEFAULT_NEWS_FILE = "/lake/data/raw/news/main_feed.csv"
NEWS_SOURCE = "kaggle"
NEWS_REGION_CODE = "US"
FALLBACK_REGION_ID = 1
