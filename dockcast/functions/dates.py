"""Date and time expressions. Cut-offs are wall-clock times, so nothing here depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    expr,
    hour,
    lit,
    lpad,
    minute,
    month,
    replace,
    sequence,
    substring,
    transform,
    weekday,
    when,
    year,
)

from dockcast.functions.columns import ColumnOrName, as_column

# Selector -> (extraction function, padded width) for the three date fields in a demand file.
_DATE_PARTS = {"d": (dayofmonth, 2), "m": (month, 2), "y": (year, 4)}

# Year-month-day with a four-digit year other than 0000; month and day need no padding.
_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def sample_day(target_date: ColumnOrName, run_date: ColumnOrName) -> Column:
    """Return the date with the target's weekday in the last full week before the run date.

    This is not "target minus seven days": for a run on a Friday, the following Monday maps to the Monday
    fourteen days before it.
    """
    return date_add(date_sub(week_start(run_date), 7), weekday(target_date))


def day_spine(start_date: ColumnOrName, num_days: ColumnOrName) -> Column:
    """Return an array of ``num_days`` consecutive dates, or null (which explodes to no rows) if ``num_days < 1``."""
    num_days = as_column(num_days)
    offsets = when(num_days > 0, sequence(lit(0), num_days - 1))
    return transform(offsets, lambda offset: date_add(start_date, offset))


def date_part(day: ColumnOrName, selector: str) -> Column:
    """Extract the day (``d``), month (``m``) or year (``y``) as a zero-padded string. Selectors ignore case."""
    if selector.lower() not in _DATE_PARTS:
        raise ValueError(
            f"date part must be one of {', '.join(_DATE_PARTS)}, got {selector!r}"
        )
    extract, width = _DATE_PARTS[selector.lower()]
    return _zero_pad(extract(day), width)


def parse_iso_date(value: ColumnOrName) -> Column:
    """Parse the first ten characters as a complete year-month-day date; return null if they are invalid."""
    prefix = substring(as_column(value).cast("string"), 1, 10)
    return when(prefix.rlike(_ISO_DAY), prefix.try_cast("date"))


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return date_format(day, "EEEE")


def day_label(day: ColumnOrName) -> Column:
    """Format a date as a carrier report label, such as ``date_2024_01_19``."""
    return concat(
        lit("date_"), replace(as_column(day).cast("string"), lit("-"), lit("_"))
    )


def day_column_name(day: date) -> str:
    """Format a Python date like ``day_label``, for dates known before any data is read."""
    return f"date_{day.year:04d}_{day.month:02d}_{day.day:02d}"


def cutoff_day(cutoff: ColumnOrName) -> Column:
    """Return the calendar date of a cut-off."""
    return as_column(cutoff).cast("date")


def cutoff_hour(cutoff: ColumnOrName) -> Column:
    """Truncate a cut-off to the hour. ``date_trunc`` would shift times that fall in a daylight saving gap."""
    return cutoff_day(cutoff).cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(
        cutoff
    )


def minute_of_day(cutoff: ColumnOrName) -> Column:
    """Return the cut-off's time of day in whole minutes since midnight."""
    return hour(cutoff) * 60 + minute(cutoff)


def cutoff_minute(cutoff: ColumnOrName) -> Column:
    """Truncate a cut-off to the minute."""
    return cutoff_day(cutoff).cast("timestamp_ntz") + expr(
        "INTERVAL 1 MINUTE"
    ) * minute_of_day(cutoff)


def cutoff_time(cutoff: ColumnOrName) -> Column:
    """Format the time of day for the carrier report: ``HH:MM`` with one leading space."""
    return concat(
        lit(" "), _zero_pad(hour(cutoff), 2), lit(":"), _zero_pad(minute(cutoff), 2)
    )
