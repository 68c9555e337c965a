"""Endpoint extraction and masking for packet-capture lines.

An endpoint is a dotted IPv4 address, octets not range-checked, optionally
followed by a dot and a port number or service name, for example
``10.0.0.1.5001`` or ``10.0.0.2.netbios-ns``.  A line's pair is the leftmost
``A > B`` of two endpoints; a line without one falls in the ``('-', '-')`` pair.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One endpoint: four runs of 1-3 digits joined by dots, optional ".port".
ENDPOINT_PATTERN = r"(?:[0-9]{1,3}[.]){3}[0-9]{1,3}(?:[.][A-Za-z0-9_-]+)?"

# Two endpoints separated by one space or tab, '>', one space or tab.
ENDPOINT_PAIR_PATTERN = f"({ENDPOINT_PATTERN})[ \t]>[ \t]({ENDPOINT_PATTERN})"

NO_ENDPOINT = "-"


def endpoint_pair(col) -> tuple[Column, Column]:
    """(source, destination) endpoint columns of a capture line.

    The line is scanned once; the matched text is then split at its single
    '>' separator, which cannot occur inside an endpoint.
    """
    c = F.col(col) if isinstance(col, str) else col
    matched = F.regexp_extract(c, ENDPOINT_PAIR_PATTERN, 0)
    sides = F.split(matched, "[ \t]>[ \t]", 2)
    found = c.isNotNull() & (matched != "")
    src = F.when(found, F.get(sides, 0)).otherwise(F.lit(NO_ENDPOINT))
    dst = F.when(found, F.get(sides, 1)).otherwise(F.lit(NO_ENDPOINT))
    return src, dst


def mask_endpoint(col) -> Column:
    """``a.b.c.d.port`` and bare ``a.b.c.d`` both become ``a.b.c.d.*``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == NO_ENDPOINT, c).otherwise(F.concat(F.substring_index(c, ".", 4), F.lit(".*")))


def prefix_mask(col, level) -> Column:
    """Endpoint masked at a prefix level from 1 (host) to 5 (everything).

    Level L keeps the first 5 - L dotted groups and appends ``*``:
    ``10.1.2.3.80`` gives ``10.1.2.3.*``, ``10.1.2.*``, ``10.1.*``, ``10.*``, ``*``.
    """
    c = F.col(col) if isinstance(col, str) else col
    lvl = F.col(level) if isinstance(level, str) else level
    keep = F.lit(5) - lvl
    kept = F.array_join(F.slice(F.split(c, "[.]"), F.lit(1), F.greatest(keep, F.lit(1))), ".")
    masked = F.when(keep <= 0, F.lit("*")).otherwise(F.concat(kept, F.lit(".*")))
    return F.when(c == NO_ENDPOINT, c).otherwise(masked)


def endpoint_host(col) -> Column:
    """Host address of an endpoint: its first four dotted groups."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, ".", 4)
