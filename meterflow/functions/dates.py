"""Date and time parsing of exported text.

Exports write days as ``yyyy/MM/dd`` but also unpadded (``yyyy/M/d``), with
dashes, with a time part appended, or padded with spaces.  All parsers here are
lenient in layout and strict in value: an impossible calendar value or junk
gives NULL instead of an exception or a silent roll-over.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day: four-digit year, month and day of one or two digits, '/' or '-'.
DAY_PATTERN = r"^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}$"

# A reading time: a day as above, one space, hour and minute, optional seconds.
READING_TIME_PATTERN = r"^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"

# The fixed-width capture time at the start of a packet-log line.
CAPTURE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day(col) -> Column:
    """Day of a text value: the trimmed text before its first space.

    ``2024/01/05``, ``2024/1/5``, ``2024-01-05`` and ``2024/01/05 10:15:00``
    all give 5 January 2024; ``2024/02/30`` and junk give NULL.  The pattern
    fixes the layout, so the cast only has to reject impossible dates.
    """
    head = F.substring_index(F.trim(_col(col)), " ", 1)
    return F.when(head.rlike(DAY_PATTERN), F.translate(head, "/", "-").try_cast("date"))


def parse_reading_time(col) -> Column:
    """Timestamp (without time zone) of a reading time, or NULL.

    Accepts ``yyyy/MM/dd HH:mm``, ``yyyy/M/d H:mm`` and ``yyyy-MM-dd HH:mm:ss``
    layouts; a date without a time, an impossible value or junk gives NULL.
    """
    t = F.trim(_col(col))
    return F.when(t.rlike(READING_TIME_PATTERN), F.translate(t, "/", "-").try_cast("timestamp_ntz"))


def capture_time(col) -> Column:
    """Leading ``yyyy-MM-dd HH:mm:ss`` of a capture line, fraction ignored."""
    head = F.substring(_col(col), 1, 19)
    return F.when(head.rlike(CAPTURE_TIME_PATTERN), head.try_cast("timestamp_ntz"))


def days_since_epoch(col) -> Column:
    """Whole days from 1970-01-01 to a date."""
    return F.unix_date(_col(col))


def iso_weekday(col) -> Column:
    """Day of the week, 0 for Monday to 6 for Sunday."""
    return F.weekday(_col(col))
