"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so parsing and validation stay inside whole-stage codegen.
"""

from meterflow.functions.text import clean_text, blank_to_null
from meterflow.functions.numbers import (
    VALUE_TYPE,
    column_array,
    parse_decimal,
    parse_decimal_array,
    parse_double_array,
)
from meterflow.functions.dates import (
    parse_day,
    parse_reading_time,
    capture_time,
    days_since_epoch,
    iso_weekday,
)
from meterflow.functions.endpoints import (
    ENDPOINT_PAIR_PATTERN,
    endpoint_pair,
    mask_endpoint,
    prefix_mask,
    endpoint_host,
)
from meterflow.functions.calendar import season_of, BANDS

__all__ = [
    "clean_text",
    "blank_to_null",
    "VALUE_TYPE",
    "parse_decimal",
    "parse_decimal_array",
    "parse_double_array",
    "column_array",
    "parse_day",
    "parse_reading_time",
    "capture_time",
    "days_since_epoch",
    "iso_weekday",
    "ENDPOINT_PAIR_PATTERN",
    "endpoint_pair",
    "mask_endpoint",
    "prefix_mask",
    "endpoint_host",
    "season_of",
    "BANDS",
]
