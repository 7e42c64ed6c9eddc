"""Time expressions for access-log timestamps.

Log times are wall-clock readings.  They are kept as ``TIMESTAMP_NTZ`` so the
day and the hour come out as written, whatever the session time zone, and
instants in a daylight-saving gap are not shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time format of the Common Log Format request time, without its offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# English month abbreviations, January first, as written in log times.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
# Shape of a log time text: dd/MMM/yyyy:HH:mm:ss.
_LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_timestamp(text: Column | str, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Parse ``text`` with ``fmt`` as a wall-clock ``TIMESTAMP_NTZ``.

    Text that does not name a real date and time (``31/Jun/2026``, ``''``)
    gives NULL under both ANSI settings.  The text is read as if it were UTC
    and the instant is then laid onto the NTZ time line by its epoch seconds,
    which cannot be shifted by any session time zone.
    """
    instant = F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.expr(_EPOCH_NTZ))


def log_timestamp(text: Column | str) -> Column:
    """Read a ``dd/MMM/yyyy:HH:mm:ss`` log time as a wall-clock ``TIMESTAMP_NTZ``.

    The same reading as :func:`wall_clock_timestamp` with the log format
    (two-digit fields, month abbreviation in any case, NULL for a date or
    time that does not exist), built from fixed-position fields and
    ``try_make_timestamp_ntz`` instead of a pattern parser, which is several
    times cheaper per row.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
                            for x in (F.lit(m), F.lit(i))])
    month = F.element_at(months, F.lower(F.substring(t, 4, 3)))
    second = part(19, 2)
    made = F.try_make_timestamp_ntz(part(8, 4), month, part(1, 2), part(13, 2), part(16, 2),
                                    second.cast("decimal(8,6)"))
    return F.when(t.rlike(_LOG_TIME_SHAPE) & (second < 60), made)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts))


def day_text(ts: Column | str) -> Column:
    """The ``yyyy-MM-dd`` text of a timestamp's day; NULL stays NULL."""
    return _col(ts).cast("date").cast("string")


def hour_of(ts: Column | str) -> Column:
    """The wall-clock hour, 0 to 23."""
    return F.hour(_col(ts))
