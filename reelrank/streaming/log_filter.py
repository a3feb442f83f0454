"""The log filter job: marked rating lines from the server log, published as payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.realtime import RATING_MARKER, extract_rating_payload
from reelrank.sources.streams import write_line_stream


def rating_payloads(lines: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """``offset, payload`` of every marked line with a non-empty payload (stream or batch)."""
    return extract_rating_payload(lines, marker).select("offset", "payload")


def start_log_filter(lines: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Start the filter: a stateless map from the log stream to the payload stream.

    The checkpoint records source offsets and the sink's committed batches,
    so a restarted query resumes after the last committed batch.  Kafka gets the
    payload as the record's ``value``.
    """
    payloads = rating_payloads(lines)
    if fmt == "kafka":
        payloads = payloads.select(F.col("payload").alias("value"))
    return write_line_stream(payloads, target, checkpoint, fmt=fmt,
                             options=options, available_now=available_now)
