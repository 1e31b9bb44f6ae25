"""Options, defaults and validation for the extract and trend jobs."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(value: str | date) -> date:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, or raise ``ValueError``."""
    text = str(value)
    if not re.fullmatch(DAY_PATTERN, text):
        raise ValueError(f"{value!r} is not written as yyyy-MM-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a day of the calendar") from error


def require_positive_int(name: str, value: int) -> None:
    """Raise ``ValueError`` unless the option is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")


@dataclass(frozen=True)
class Period:
    """A half-open date range, ``[start, end)``. A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str | date, end: str | date) -> Period:
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    def holds(self, date_col: str = "published_date") -> Column:
        """Return a predicate that is true when ``date_col`` falls within the period."""
        return (col(date_col) >= day_literal(self.start)) & (
            col(date_col) < day_literal(self.end)
        )

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"


def day_literal(day: date) -> Column:
    """Return a date literal that is unaffected by time zone or calendar conversion."""
    return lit(day.isoformat()).cast("date")


@dataclass(frozen=True)
class TrendSizes:
    """The number of topics in a trend report, and the number of words and articles listed per topic."""

    n_topics: int = 5
    n_words: int = 7
    n_articles: int = 5

    def __post_init__(self) -> None:
        for field in fields(self):
            require_positive_int(field.name, getattr(self, field.name))


DEFAULT_SIZES = TrendSizes()
EXTRACT_PERIOD = Period.year(2018)
TREND_PERIOD = Period.month(2018, 11)
DEFAULT_PERIODS = {"extract": EXTRACT_PERIOD, "trend": TREND_PERIOD}
