"""Numeric parsing of exported text cells.

Meter values arrive as text, normally with up to four decimals.  They are parsed
into a fixed-point decimal so that sums are exact and independent of the order in
which partitions are combined; results are turned into doubles only at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Fixed-point type of one interval value: 18 integer and 10 fractional digits.
# Sums of it widen to decimal(38, 10), which 10**10 of the largest values fill.
VALUE_TYPE = DecimalType(28, 10)
SUM_TYPE = DecimalType(38, 10)


# A finite decimal number as exports write it.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col) -> Column:
    """Text to VALUE_TYPE; NULL for null, empty, 'NaN', infinities or junk.

    A number too large for the type is valid data, so it raises an error instead.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    too_large = F.raise_error(F.concat(F.lit(f"number does not fit {VALUE_TYPE.simpleString()}: "), text)).cast(VALUE_TYPE)
    return F.coalesce(text.try_cast(VALUE_TYPE), F.when(text.rlike(NUMBER_PATTERN), too_large))


def parse_decimal_array(cols) -> Column:
    """Array of ``VALUE_TYPE`` values parsed from text columns, in order.

    Built as one SQL expression, so a wide export costs a single call to the
    JVM instead of several per cell.  Numbers too large for the type raise an error.
    """
    kind = VALUE_TYPE.simpleString()
    cells = [f"try_cast(trim(`{c}`) AS {kind})" for c in cols]
    texts = ", ".join(f"trim(`{c}`)" for c in cols)
    # Only a row with an invalid cell is looked at again.
    large = f"exists(array({texts}), _text -> _text RLIKE '{NUMBER_PATTERN}' AND try_cast(_text AS {kind}) IS NULL)"
    return F.expr(
        f"transform(array(array({', '.join(cells)})), _cells -> if(exists(_cells, v -> v IS NULL) AND {large}, "
        f"cast(raise_error('number does not fit {kind}') AS array<{kind}>), _cells))[0]"
    )


def parse_double_array(cols) -> Column:
    """Array of doubles parsed from text columns, in order (NULL if invalid).

    A cast to double also reads type suffixes and hexadecimal numbers, such as
    ``2f`` and ``0x1p3``; those are not decimal numbers and give NULL.
    """
    cells = ", ".join(f"if(`{c}` RLIKE '[dfxDFX]', NULL, try_cast(trim(`{c}`) AS double))" for c in cols)
    return F.expr(f"array({cells})")


def column_array(cols) -> Column:
    """Array of the given columns' values, in order, as one SQL expression."""
    return F.expr("array(" + ", ".join(f"`{c}`" for c in cols) + ")")
