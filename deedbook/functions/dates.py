"""Timestamp parsing, formatting and differences. All use ``timestamp_ntz``, so the session time zone has no effect."""

import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.functions.logic import let
from deedbook.functions.text import SPACE, trim, trim_lower

# A custom date layout: a format string such as ``yyyy-dd-MM HH:mm:ss``, or a function that parses text to a timestamp.
Layout = str | Callable[[Column], Column]

# Lowercase placeholders that exports use for a missing date.
MISSING_DATES = ("", "nan", "none", "null")

# Candidate formats for type inference, in priority order.
KNOWN_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy-M-d H:m",
    "d/M/yyyy",
    "d/M/yyyy H:m:s",
    "d/M/yyyy H:m",
    "M/d/yyyy",
    "M/d/yyyy H:m:s",
    "M/d/yyyy H:m",
)

_FORMAT_FIELDS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?<hour>[01]\d|2[0-3])",
    "H": r"(?<hour>[01]?\d|2[0-3])",
    "mm": r"(?<minute>[0-5]\d)",
    "m": r"(?<minute>[0-5]?\d)",
    "ss": r"(?<second>[0-5]\d)",
    "s": r"(?<second>[0-5]?\d)",
}
_TIME_PARTS = ("year", "month", "day", "hour", "minute", "second")

_MONTHS = "january february march april may june july august september october november december".split()

_DATE_SEPARATOR = rf"[-_/,.{SPACE}]++"
_FIELD = r"(\d++|[A-Za-z]++)"
_DATE = rf"(?:(\d{{4}})(\d\d)(\d\d)|{_FIELD}{_DATE_SEPARATOR}{_FIELD}{_DATE_SEPARATOR}(\d++))"
_TIME = (
    rf"([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.\d++)?)?(?:{SPACE}*+([AaPp])[Mm])?"
)
_DATE_AND_TIME = rf"^{SPACE}*+{_DATE}(?:(?:{_DATE_SEPARATOR}|T){_TIME})?{SPACE}*+\z"
_ISO = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column, layouts: Sequence[Layout] = ()) -> Column:
    """Parse a date in any common layout, with an optional 24-hour or AM/PM time. Return null if parsing fails.

    The first layout that yields a valid date is used: year-month-day, day-month-year, month-day-year, then the last two
    with an English month name. So ``04/03/2024`` is 4 March and ``03/25/2024`` is 25 March. Each value is parsed
    independently; the format is never inferred from other rows. Fractional seconds are dropped. Custom ``layouts``
    are tried only as a fallback.
    """

    def build_timestamp(fields: Column) -> Column:
        hour, minute, second = (fields[index].cast("int") for index in (3, 4, 5))
        time = F.make_dt_interval(
            hours=_hour_of_day(hour, half=fields[6]), mins=minute, secs=second
        )
        return (
            _first_valid_date(fields[0], fields[1], fields[2]).cast("timestamp_ntz")
            + time
        )

    def parse(value: Column) -> Column:
        # Three date fields, then hour, minute and second (0 when absent), then the AM/PM marker (A or P).
        fields = F.split(
            F.regexp_replace(value, _DATE_AND_TIME, "$1$4,$2$5,$3$6,0$7,0$8,0$9,$10"),
            ",",
        )
        iso_fast_path = F.when(value.rlike(_ISO), value.try_cast("timestamp_ntz"))
        return iso_fast_path.when(
            value.rlike(_DATE_AND_TIME), let(fields, build_timestamp)
        )

    return (
        F.coalesce(let(text, parse), match_first_layout(text, layouts)["reading"])
        if layouts
        else let(text, parse)
    )


def match_first_layout(text: Column, layouts: Sequence[Layout]) -> Column:
    """Parse the trimmed text with the first layout that fully matches it.

    Return a struct of the layout's 1-based index (``number``) and the timestamp (``reading``), or null if none matches.
    """

    def try_layout(index: int, layout: Layout) -> Column:
        parsed = (
            parse_with_format(trim(text), layout)
            if isinstance(layout, str)
            else layout(trim(text))
        )
        return F.when(
            parsed.isNotNull(),
            F.struct(F.lit(index).alias("number"), parsed.alias("reading")),
        )

    no_match = F.lit(None).cast("struct<number: int, reading: timestamp_ntz>")
    return F.coalesce(
        *(try_layout(*indexed_layout) for indexed_layout in enumerate(layouts, 1)),
        no_match,
    )


def parse_with_format(text: Column, date_format: str) -> Column:
    """Parse a timestamp, returning null unless the text fully matches the format and is a valid date and time.

    The format requires ``yyyy``, ``M`` and ``d``; ``H``, ``m`` and ``s`` are optional. Doubled letters need two digits.
    """
    tokens = re.split("(" + "|".join(_FORMAT_FIELDS) + ")", date_format)
    pattern = (
        "^"
        + "".join(_FORMAT_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    counts = [pattern.count(f"(?<{part}>") for part in _TIME_PARTS]
    if min(counts[:3]) < 1 or max(counts) > 1:
        raise ValueError(
            f"{date_format!r} must name year, month and day by number, and nothing twice"
        )
    iso = "{}-{}-{} {}:{}:{}".format(
        *(f"${{{part}}}" if count else "00" for part, count in zip(_TIME_PARTS, counts))
    )
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso).try_cast("timestamp_ntz"),
    )


def spreadsheet_day(text: Column) -> Column:
    """Parse a five-digit Excel serial date (days since 1899-12-30): ``45791`` is 14 May 2025. Usable as a layout."""
    days = F.when(text.rlike(r"^\d{5}\z"), text.try_cast("int"))
    return F.date_add(F.lit("1899-12-30").cast("date"), days).cast("timestamp_ntz")


def is_missing_date(text: Column) -> Column:
    """Return true if the text is null or a missing-date placeholder, as opposed to a malformed date."""
    return text.isNull() | trim_lower(text).isin(*MISSING_DATES)


def matches_format(text: Column, date_format: str) -> Column:
    """Return true if the text fully matches the format (``KNOWN_FORMATS`` syntax) and is a valid date and time."""
    return parse_with_format(text, date_format).isNotNull()


def iso_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, preserving nulls.

    ``date_format`` is avoided because it shifts times that fall in a daylight saving gap of the session time zone.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def report_text(timestamp: Column, pattern: str = "MM/dd/yyyy HH:mm:ss") -> Column:
    """Format a timestamp for display, returning ``''`` for null.

    The default pattern is month-first, so it does not reliably round-trip through :func:`parse_timestamp`.
    ``to_csv`` is the only Spark formatter that accepts any pattern without a time zone conversion.
    """
    formatted = F.to_csv(
        F.struct(timestamp), {"timestampNTZFormat": pattern, "sep": "\t"}
    )
    return F.when(timestamp.isNotNull(), formatted).otherwise("")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``. ``datediff`` would count calendar day boundaries."""
    return (end - start).cast("interval day").cast("bigint")


def elapsed_days(created: Column, updated: Column) -> Column:
    """Return full days from creation to last update: 0 if ``updated`` is null or earlier, null if ``created`` is null."""
    return days_between(created, F.greatest(created, updated))


def _first_valid_date(first: Column, second: Column, third: Column) -> Column:
    candidates = [
        (first, second, third),
        (third, second, first),
        (third, first, second),
        (third, _month_number(second), first),
        (third, _month_number(first), second),
    ]

    def try_make_date(year: Column, month: Column, day: Column) -> Column:
        return F.when(
            (F.length(year) == 4) & (year != "0000"),
            F.concat_ws("-", year, month, day).try_cast("date"),
        )

    return F.coalesce(*(try_make_date(*candidate) for candidate in candidates))


def _month_number(name: Column) -> Column:
    """Return 1 to 12 for a full or three-letter month name, otherwise 0."""
    full_index = F.find_in_set(F.lower(name), F.lit(",".join(_MONTHS)))
    abbrev_index = F.find_in_set(
        F.lower(name), F.lit(",".join(month[:3] for month in _MONTHS))
    )
    return F.greatest(full_index, abbrev_index).cast("string")


def _hour_of_day(hour: Column, half: Column) -> Column:
    hour_24 = F.when(
        hour.between(1, 12), hour % 12 + F.when(half.isin("P", "p"), 12).otherwise(0)
    )
    return F.when(half == "", hour).otherwise(hour_24)
