"""Continuous landing of raw exports: each arriving workbook feeds the raw rental table and
each CSV export the raw car table, every file exactly once.

The source is a stream of landing rows (path, modification_time, length, content), either
from Parquet files of such rows or straight from a folder through the ``binaryFile`` source.
Each micro-batch is decoded with the batch landing code and written to its own
``batch_id=N`` folder with overwrite, so the checkpoint plus the idempotent write give
exactly-once results across restarts. Workbooks that cannot be read are listed with a reason
beside the rental table, under its path plus ``_rejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.sources.csv_exports import parse_car_exports
from gapwise.sources.workbooks import landed_rows, read_workbooks, rejected_files


def landing_folder_stream(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """New files of a landing folder as landing rows, oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def start_landing_ingest(
    landing: DataFrame,
    rentals_path: str,
    cars_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    def land_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        judged = read_workbooks(files).persist()
        landed_rows(judged).write.mode("overwrite").parquet(f"{rentals_path}/batch_id={batch_id}")
        rejected_files(judged).write.mode("overwrite").parquet(f"{rentals_path}_rejected/batch_id={batch_id}")
        judged.unpersist()
        parse_car_exports(files).write.mode("overwrite").parquet(f"{cars_path}/batch_id={batch_id}")
        files.unpersist()

    writer = landing.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
