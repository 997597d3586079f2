"""Landing a mixed drop folder: good files land, broken ones are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import CHECKIN, RAW_DELAY, RAW_GAP
from gapwise.sources.csv_exports import CAR_EXPORT_COLUMNS, header_names, parse_car_exports
from gapwise.sources.workbooks import (
    MISSING_COLUMN,
    SHEET_COLUMNS,
    UNREADABLE,
    landed_rows,
    read_workbooks,
    rejected_files,
)

REQUIRED_SHEET_COLUMNS = (CHECKIN, RAW_DELAY, RAW_GAP)
REQUIRED_CSV_COLUMN = "rental_price_per_day"


def _reason_without_decoding() -> Column:
    """Why a file is set aside, as far as that shows without opening it as a workbook."""
    path, content = F.col("path"), F.col("content")
    is_csv = path.endswith(".csv")
    return (
        F.when(~is_csv & ~path.endswith(".xlsx"), "unsupported_type")
        .when(F.coalesce(F.octet_length(content), F.lit(0)) == 0, UNREADABLE)
        .when(is_csv & ~F.is_valid_utf8(content.cast("string")), UNREADABLE)
        .when(is_csv & ~F.array_contains(header_names(), REQUIRED_CSV_COLUMN), MISSING_COLUMN)
    )


def _counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    missing = sum((F.col(c).isNull().cast("bigint") for c in columns), F.lit(0).cast("bigint"))
    return rows.groupBy("path").agg(F.count("*").alias("n_rows"), F.sum(missing).alias("n_missing"))


def land_partner_files(landing: DataFrame, target: str) -> DataFrame:
    """Land the files of a landing table under ``target`` and report on each of them.

    Writes the tables ``rentals``, ``cars`` and ``rejected`` (path, reason) into the new folder
    ``target``. The report has one row per file: path, status, reason, and the number of rows and
    of missing values that it landed (0 if it is rejected). No file changes another one's result.
    """
    spark = landing.sparkSession
    judged = landing.select("path", "content", _reason_without_decoding().alias("reason"))
    good = judged.where("reason IS NULL")
    workbooks = read_workbooks(good, REQUIRED_SHEET_COLUMNS)
    workbooks.write.parquet(f"{target}/decoded_workbooks")
    workbooks = spark.read.parquet(f"{target}/decoded_workbooks")
    landed_rows(workbooks).write.parquet(f"{target}/rentals")
    parse_car_exports(good).write.parquet(f"{target}/cars")
    judged.where("reason IS NOT NULL").select("path", "reason").union(rejected_files(workbooks)).write.parquet(
        f"{target}/rejected"
    )
    rejected = spark.read.parquet(f"{target}/rejected")
    rentals = _counts(spark.read.parquet(f"{target}/rentals"), [name for name, _ in SHEET_COLUMNS])
    cars = _counts(spark.read.parquet(f"{target}/cars"), [name for name, _ in CAR_EXPORT_COLUMNS])
    return (
        landing.select("path")
        .join(rejected, "path", "left")
        .join(rentals.union(cars), "path", "left")
        .select(
            "path",
            F.when(F.col("reason").isNull(), "landed").otherwise("rejected").alias("status"),
            "reason",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        )
    )
