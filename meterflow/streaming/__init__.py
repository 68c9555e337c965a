"""Structured Streaming versions of the batch analyses.

Streams are native stateful aggregations (``groupBy`` over the stream, state
kept by Spark's state store under the checkpoint); only the daily usage, whose
readings can be merged in the result table, holds no state.  All are written through :mod:`meterflow.streaming.changelog`, an idempotent per-epoch
sink: a restarted query replays its last uncommitted epoch into the same
folder, so nothing is lost or counted twice.  No watermark is set: late rows,
however late, still update their key, as the batch analyses count them.
"""

from meterflow.streaming.changelog import changelog_sink, read_latest
from meterflow.streaming.flows import start_flow_counts_stream, flow_counts_result
from meterflow.streaming.readings import (
    start_daily_mean_stream,
    daily_mean_result,
    start_daily_usage_stream,
    daily_usage_result,
)
from meterflow.streaming.curves import start_curve_stream, curve_stream_result, curve_stream_quarantine

__all__ = [
    "changelog_sink",
    "read_latest",
    "start_flow_counts_stream",
    "flow_counts_result",
    "start_daily_mean_stream",
    "daily_mean_result",
    "start_daily_usage_stream",
    "daily_usage_result",
    "start_curve_stream",
    "curve_stream_result",
    "curve_stream_quarantine",
]
