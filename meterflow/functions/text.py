"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including Unicode separators such as the
# ideographic space U+3000 that Chinese-language exports use for padding.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_text(col) -> Column:
    """Trim ASCII and Unicode white space from both ends of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(col, placeholders=("-",)) -> Column:
    """Clean a text column and turn empty text and placeholders into NULL."""
    c = clean_text(col)
    return F.when((c == "") | c.isin(*placeholders), F.lit(None).cast("string")).otherwise(c)
