"""Calendar and time-of-day buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four six-hour bands of a day, in slot order (24 quarter-hours each).
BANDS = ("night", "morning", "afternoon", "evening")


def season_of(col) -> Column:
    """Meteorological season of a date: Dec-Feb winter, Mar-May spring, ..."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.month(c)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )
