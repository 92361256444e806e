"""Parse and format calendar dates in the formats commonly found in free text."""

import re
from collections import defaultdict
from contextlib import suppress
from datetime import date

from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# English month names and the supported date range.
MONTHS = "January February March April May June July August September October November December".split()
DAY_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Ambiguous dates, such as 03/04/1990, are parsed with the first matching format.
DATE_FORMATS = (
    "{year}-{month:02}-{day:02}",
    "{year}/{month:02}/{day:02}",
    "{day:02}.{month:02}.{year}",
    "{month:02}/{day:02}/{year}",
    "{day:02}/{month:02}/{year}",
    "{month}/{day}/{year}",
    "{day}/{month}/{year}",
    "{day} {name} {year}",
    "{name} {day}, {year}",
    "{day} {name:.3} {year}",
    "{name:.3} {day}, {year}",
)
_MONTH_BY_NAME = {
    spelling: month
    for month, name in enumerate(MONTHS, 1)
    for spelling in (name, name[:3])
}
_DAYS_BY_SIGNATURE: dict[tuple, list[int]] = {}
_MONTH_NAME_PATTERN = f"(?:{'|'.join(_MONTH_BY_NAME)})"
DATE_PATTERN = (
    r"\d{4}-\d\d-\d\d(?!\d|-\d)|\d{4}/\d\d/\d\d\b|\d\d\.\d\d\.\d{4}(?!\w|[.-]\d)"
    rf"|(?:\d\d?/\d\d?/|\d\d? {_MONTH_NAME_PATTERN} |{_MONTH_NAME_PATTERN} \d\d?, )\d{{4}}\b"
)


def write(date_format: str, ordinal: int) -> str:
    """Format a date ordinal using one of ``DATE_FORMATS``."""
    day = date.fromordinal(ordinal)
    return date_format.format(
        year=day.year, month=day.month, day=day.day, name=MONTHS[day.month - 1]
    )


def read(text: str) -> tuple[str, int] | None:
    """Parse a date within ``DAY_ORDINALS``; return the first matching format and ordinal, or None."""
    parts = [_MONTH_BY_NAME.get(part, part) for part in re.findall(r"\w+", text)]
    for date_format in DATE_FORMATS:
        field_names = re.findall("[a-z]+", date_format.replace("name", "month"))
        with suppress(ValueError):
            ordinal = date(
                **dict(zip(field_names, map(int, parts), strict=True))
            ).toordinal()
            if ordinal in DAY_ORDINALS and write(date_format, ordinal) == text:
                return date_format, ordinal
    return None


def days_with_same_format(ordinal: int) -> list[int]:
    """Return the sorted ordinals of all dates that have the same shape as this one in every format.

    These dates agree on which fields have two digits, whether the day is also a valid month number,
    and whether the month name has an abbreviation.
    """
    if not _DAYS_BY_SIGNATURE:
        by_signature = defaultdict(list)
        for day in DAY_ORDINALS:
            by_signature[_format_signature(day)].append(day)
        _DAYS_BY_SIGNATURE.update(by_signature)
    return _DAYS_BY_SIGNATURE[_format_signature(ordinal)]


def _format_signature(ordinal: int) -> tuple[bool, ...]:
    day = date.fromordinal(ordinal)
    return day.month > 9, day.day > 9, day.day > 12, len(MONTHS[day.month - 1]) > 3
