"""Reading text dates, times and durations without failing on bad values.

ANSI mode stays on: every parser here returns NULL for text it cannot read
instead of raising, so one malformed row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts found in the raw tables.
US_DATE = "MM/dd/yyyy"
US_DATETIME_12H = "MM/dd/yyyy hh:mm:ss a"
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
COMPACT_MINUTE = "yyyyMMddHHmm"

# Exact shape of an ISO-8601 UTC instant with milliseconds: 2023-01-05T13:45:07.123Z
ISO_MILLIS_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"

# ISO-8601 time-of-day duration: PT[nH][nM][n[.n]S]
ISO_DURATION_PATTERN = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?$"

# Box-score minutes played: minutes, a colon and two-digit seconds.
MINUTES_SECONDS_PATTERN = r"^(\d+):(\d{2})$"


def parse_date(text: Column, fmt: str) -> Column:
    """Text to DATE, NULL when unreadable."""
    return F.try_to_date(text, fmt)


def parse_local_timestamp(text: Column, fmt: str) -> Column:
    """Text without zone to TIMESTAMP_NTZ (wall-clock time), NULL when unreadable.

    The text is first checked with a tolerant parse and only then read as a
    local time, so it keeps its wall-clock value in any session time zone.
    """
    ok = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_utc_millis(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text to a TIMESTAMP instant; other layouts give NULL."""
    shaped = text.rlike(ISO_MILLIS_UTC_PATTERN)
    return F.when(shaped, F.try_to_timestamp(text, F.lit(ISO_MILLIS_UTC)))


def utc_date_of_millis(text: Column) -> Column:
    """The UTC calendar date of a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` value, independent of session zone."""
    return F.when(parse_utc_millis(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def iso_duration_seconds(text: Column) -> Column:
    """Seconds in an ISO-8601 ``PT[nH][nM][n.nS]`` duration; NULL if not of that form or empty."""
    matches = text.rlike(ISO_DURATION_PATTERN) & (text != F.lit("PT"))

    def part(idx: int) -> Column:
        return F.coalesce(
            F.regexp_extract(text, ISO_DURATION_PATTERN, idx).try_cast("double"), F.lit(0.0)
        )

    return F.when(matches, part(1) * 3600 + part(2) * 60 + part(3))


def minutes_seconds(text: Column) -> Column:
    """Seconds in an ``m:ss`` value; NULL when NULL or malformed."""
    ok = text.rlike(MINUTES_SECONDS_PATTERN)
    mins = F.regexp_extract(text, MINUTES_SECONDS_PATTERN, 1).cast("long")
    secs = F.regexp_extract(text, MINUTES_SECONDS_PATTERN, 2).cast("long")
    return F.when(ok, mins * 60 + secs)


def repair_compact_timestamp(code: Column, year: int, width: int = 8) -> Column:
    """Restore lost leading zeros of a ``MMddHHmm`` code and read it in ``year``.

    Codes longer than ``width`` or not a valid date-time give NULL.
    """
    padded = F.lpad(code, width, "0")
    text = F.concat(F.lit(str(year)), padded)
    valid = (F.length(code) <= width) & code.rlike(r"^\d+$")
    return F.when(valid, parse_local_timestamp(text, COMPACT_MINUTE))
