"""Hourly traffic of the pricing service, kept up to date as requests arrive.

A request counts in the hour it was sent, however late it arrives, so no count is ever final and
there is no watermark. Each micro-batch therefore stores partial counts per hour, channel and
request id, and reading merges them. A replayed batch overwrites its own folder, so a restart
counts nothing twice, and the result does not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.operators.requests import request_traffic

COUNTS = ("n_received", "n_rejected", "n_records")


def start_traffic_counts(
    requests: DataFrame, counts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Add arriving requests to the stored partial counts."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        request_traffic(batch).write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_traffic(spark: SparkSession, counts_path: str) -> DataFrame:
    """(hour_start, channel, n_received, n_requests, n_rejected, n_records) over all batches so far."""
    partial = spark.read.parquet(counts_path)
    # The same request may be sent again in a later batch, so its counts are merged first.
    requests = partial.groupBy("hour_start", "channel", "request_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return requests.groupBy("hour_start", "channel").agg(
        F.sum("n_received").alias("n_received"),
        F.count("request_id").alias("n_requests"),
        F.sum("n_rejected").alias("n_rejected"),
        F.sum("n_records").alias("n_records"),
    )
