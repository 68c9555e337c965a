"""Readers and writers: the only modules that touch paths."""

from meterflow.sources.tables import read_table, saved, use_scratch, work_dir
from meterflow.sources.files import (
    scan_text,
    scan_csv_header,
    scan_csv_positional,
    scan_delimited,
    scan_libsvm,
)
from meterflow.sources.sinks import publish_partitions, sink_csv, sink_json, sink_text, table_exists, vectors_to_json, write_table

__all__ = [
    "read_table",
    "work_dir",
    "saved",
    "use_scratch",
    "scan_text",
    "scan_csv_header",
    "scan_csv_positional",
    "scan_delimited",
    "scan_libsvm",
    "sink_json",
    "sink_text",
    "sink_csv",
    "publish_partitions",
    "table_exists",
    "write_table",
    "vectors_to_json",
]
