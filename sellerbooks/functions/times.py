"""Marketplace timestamp parsing and date helpers. All results are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ENGLISH_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
FRENCH_MONTHS = (
    "janv.",
    "févr.",
    "mars",
    "avr.",
    "mai",
    "juin",
    "juil.",
    "août",
    "sept.",
    "oct.",
    "nov.",
    "déc.",
)
ZONE_OFFSETS = {"UTC": "+00:00", "PDT": "-07:00", "PST": "-08:00", "JST": "+09:00"}

_SECONDS_PER_DAY = 86_400
_ENGLISH_MONTH_PATTERN = "|".join(ENGLISH_MONTHS)
_FRENCH_MONTH_PATTERN = "|".join(FRENCH_MONTHS).replace(".", r"\.")
_YEAR_PATTERN = r"[1-9]\d{3}"
_TIME_PATTERN = r"\d\d?:\d\d:\d\d"

# Maps each regex to its datetime format. Only matching text is parsed,
# since every failed parse incurs the cost of an exception.
_FORMATS = {
    rf"({_ENGLISH_MONTH_PATTERN}) \d\d?, {_YEAR_PATTERN} {_TIME_PATTERN} [AP]M": "MMM d, yyyy h:mm:ss a",
    rf"\d\d?\.\d\d?\.{_YEAR_PATTERN} {_TIME_PATTERN}": "d.M.yyyy H:mm:ss",
    rf"\d\d? ({_ENGLISH_MONTH_PATTERN}) {_YEAR_PATTERN} {_TIME_PATTERN}": "d MMM yyyy H:mm:ss",
    rf"{_YEAR_PATTERN}/\d\d?/\d\d? {_TIME_PATTERN}": "yyyy/M/d H:mm:ss",
}
_FRENCH_TIMESTAMP_PATTERN = (
    rf"\d\d? ({_FRENCH_MONTH_PATTERN}) {_YEAR_PATTERN} {_TIME_PATTERN}"
)


def parse_posting_time(text: Column) -> Column:
    """Parse a localized timestamp with a time zone; return null for unknown formats and invalid dates."""

    def parse_if_matches(pattern: str, source: Column, time_format: str) -> Column:
        is_match = text.rlike(rf"^{pattern} ({'|'.join(ZONE_OFFSETS)})\z")
        return F.when(is_match, F.try_to_timestamp(source, F.lit(f"{time_format} XXX")))

    with_offset = text
    for zone, offset in ZONE_OFFSETS.items():
        with_offset = F.replace(with_offset, F.lit(zone), F.lit(offset))
    month = F.split_part(text, F.lit(" "), F.lit(2))
    month_number = F.array_position(F.lit(list(FRENCH_MONTHS)), month).cast("string")
    return F.coalesce(
        *[
            parse_if_matches(pattern, with_offset, time_format)
            for pattern, time_format in _FORMATS.items()
        ],
        parse_if_matches(
            _FRENCH_TIMESTAMP_PATTERN,
            F.replace(with_offset, month, month_number),
            "d M yyyy H:mm:ss",
        ),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp in period format, e.g. ``2024-10``."""
    return F.substring(utc_day(timestamp).cast("string"), 1, 7)


def trailing_days_window(
    partition_cols: Sequence[str], date_col: str, n_days: int
) -> WindowSpec:
    """Return a trailing window of ``n_days`` calendar days, for a time series with at most one row per day."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - n_days, 0)
    )
