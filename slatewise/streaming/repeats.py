"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, key: str, time_col: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping one state store entry per key.

    Without a ``horizon``, state is retained indefinitely. With one, such as ``"7 days"``, it is used as the watermark
    delay on ``time_col``: state expires, and rows older than the watermark may be dropped as late data.
    """
    if horizon is None:
        return stream.dropDuplicates([key])
    watermarked = stream.withColumn(
        "_event_time", F.col(time_col).cast("timestamp")
    ).withWatermark("_event_time", horizon)
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("_event_time")
