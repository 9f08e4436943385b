"""Date parsing for source feeds, independent of the session time zone.

A string is valid if, after trimming spaces, it is a calendar date in `yyyyMMdd` or `yyyy-MM-dd`
format. The second format may be followed by a space or `T`, `HH:mm:ss`, and optionally `Z` or a
UTC offset `+HH:mm` of up to 18 hours in either direction.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column, quoted

DateLike = dt.date | str | int

SECONDS_PER_DAY = 86_400

_UTC_OFFSET_PATTERN = r"Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00"
_TIME_PATTERN = rf"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:{_UTC_OFFSET_PATTERN})?"
_DATE_PATTERN = rf"^(?!0000)(?:\d{{4}}-\d\d-\d\d(?:{_TIME_PATTERN})?|\d{{8}})\z"


def as_date(value: DateLike) -> dt.date:
    """Parse a job argument such as `20150102`, `"2015-01-02"` or a date object into a date."""
    return _parse_datetime_argument(value).date()


def as_instant(value: DateLike) -> dt.datetime:
    """Parse a job argument into a timezone-aware datetime, defaulting to midnight and UTC."""
    parsed = _parse_datetime_argument(value)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.UTC)


def _parse_datetime_argument(value: DateLike) -> dt.datetime:
    try:
        return dt.datetime.fromisoformat(str(value).strip())
    except ValueError:
        raise ValueError(f"not a readable date: {value!r}") from None


def day_as_written(value: ColumnLike) -> Column:
    """Parse the date from a string or integer, ignoring time and offset; null if invalid.

    Converting to UTC first would shift midnight in Tokyo to the previous day.
    """
    text = _to_trimmed_string(value)
    return F.when(text.rlike(_DATE_PATTERN), _to_iso_date_string(text).try_cast("date"))


def utc_instant(value: ColumnLike) -> Column:
    """Parse a string into a timestamp, defaulting to midnight and UTC; null if invalid."""
    text = _to_trimmed_string(value)
    length = F.octet_length(text)
    with_zone = (
        F.when(length > len("yyyy-MM-dd HH:mm:ss"), text)
        .when(length > len("yyyy-MM-dd"), F.concat(text, F.lit("Z")))
        .otherwise(F.concat(_to_iso_date_string(text), F.lit("T00:00:00Z")))
    )
    return F.when(text.rlike(_DATE_PATTERN), with_zone.try_cast("timestamp"))


def to_utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_compact_date(day: ColumnLike) -> Column:
    """Format a date as `yyyyMMdd`. Arithmetic is several times faster than `date_format`."""
    return F.lpad(
        (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).cast("string"), 8, "0"
    )


def month_start(value: ColumnLike) -> Column:
    """Return the first day of a month given as `yyyyMM`, or null if invalid."""
    text = _to_trimmed_string(value)
    first_day = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), F.lit("01"))
    return F.when(text.rlike(r"^(?!0000)\d{6}\z"), first_day.try_cast("date"))


def date_array_literal(dates: Iterable[dt.date]) -> Column:
    """Build an `array<date>` literal."""
    return F.expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")


def is_in_dates(column: str, dates: Iterable[dt.date]) -> Column:
    """Check whether a column's value is in `dates`. Much faster to build than a long `isin`."""
    return F.expr(f"{quoted(column)} IN ({_format_date_literals(dates) or 'NULL'})")


def weekdays_before(day: ColumnLike) -> Column:
    """Count weekdays from a fixed epoch up to `day`. Subtract two counts for a date range."""
    days_since_origin = F.unix_date(day) + 3
    return (
        F.floor(days_since_origin / 7) * 5 + F.least(F.weekday(day), F.lit(5))
    ).cast("int")


def next_weekday(day: ColumnLike) -> Column:
    """Return the first weekday (Monday to Friday) after `day`."""
    weekday = F.weekday(day)
    return F.date_add(day, F.when(weekday >= 4, 7 - weekday).otherwise(1))


def previous_weekday(day: ColumnLike) -> Column:
    """Return the last weekday (Monday to Friday) before `day`."""
    weekday = F.weekday(day)
    return F.date_sub(day, F.when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))


def _format_date_literals(dates: Iterable[dt.date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def _to_iso_date_string(text: Column) -> Column:
    hyphenated = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    return F.when(F.octet_length(text) == len("yyyyMMdd"), hyphenated).otherwise(
        text.substr(1, 10)
    )


def _to_trimmed_string(value: ColumnLike) -> Column:
    return F.trim(as_column(value).cast("string"))
