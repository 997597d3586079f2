"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTALS = "rental_delays"
CARS = "car_prices"
REQUESTS = "price_requests"
LANDING = "landing_files"
PARTNERS = "partner_files"
TIMES = "rental_times"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; filters and column selections made later reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of raw exports as a landing table: (path, modification_time, length, content).

    Files are found recursively; ``path`` is the full file URI, which is unique per file.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
        .select("path", "modification_time", "length", "content")
    )
