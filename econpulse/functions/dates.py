"""Calendar month helpers and day-first date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column

_YEAR = r"(?<year>(?!0000)[0-9]{4})"
_OPTIONAL_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_DATE_PATTERNS = (
    r"(?<day>[0-9]{1,2})(?<mark>[/.-])(?<month>[0-9]{1,2})\k<mark>" + _YEAR,
    _YEAR + r"-(?<month>[0-9]{2})-(?<day>[0-9]{2})",
)


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month number, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def parse_day_first(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse `d/M/yyyy`, `d-M-yyyy`, `d.M.yyyy` or `yyyy-MM-dd`, with an optional time, as a date.

    The entire string must match and be a valid date and time. Invalid input returns null, or
    fails the job if `strict` is set. Null or empty input always returns null and never fails.
    """
    text = as_column(text)
    patterns = [
        rf"\A{date_pattern}{_OPTIONAL_TIME}\z" for date_pattern in _DATE_PATTERNS
    ]
    iso_candidates = [
        F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in patterns
    ]
    parsed_date = F.coalesce(*iso_candidates).try_cast("date")
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit("not a valid day-first date: "), text))
    return F.coalesce(parsed_date, F.when(text != "", parse_error.cast("date")))
