"""Landing raw exports into typed raw tables, once.

A landing job checks for a committed copy of its raw table first: when one exists it is
returned as stored and no source file is read. Otherwise the files are parsed into a new
attempt folder under the target (Spark's commit protocol publishes a folder only once every
task has committed), and a marker naming that attempt is written last. A run stopped half
way leaves no marker, so the next run lands everything again into a fresh attempt; readers
only ever see the committed attempt, so each file's rows land exactly once. Nothing under
the target is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gapwise.config import path_exists
from gapwise.sources.csv_exports import RAW_CAR_SCHEMA, parse_car_exports
from gapwise.sources.workbooks import JUDGED_RENTAL_SCHEMA, landed_rows, read_workbooks, rejected_files

# Prefix of the marker folder written, last, for a committed attempt.
MARKER = "_LANDED-"


def committed_attempt(spark: SparkSession, target: str) -> str | None:
    """The attempt folder of the first committed landing at ``target``, if any.

    A marker counts only when its own write committed (its ``_SUCCESS`` exists), so a run
    stopped while writing the marker is ignored.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target}/{MARKER}*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not path_exists(spark, target):
        return None
    found = fs.globStatus(pattern) or []
    markers = sorted(str(status.getPath().getParent().getName()) for status in found)
    if not markers:
        return None
    return f"{target}/{markers[0][len(MARKER):]}"


def land_once(spark: SparkSession, target: str, build: Callable[[], DataFrame], schema=None) -> DataFrame:
    """Return the committed table at ``target``, building and writing it first if needed."""
    attempt = committed_attempt(spark, target)
    if attempt is None:
        name = f"attempt-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(f"{target}/{name}")
        spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{target}/{MARKER}{name}"
        )
        attempt = f"{target}/{name}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(attempt)


def land_delay_workbooks(landing: DataFrame, target: str) -> DataFrame:
    """Raw rental table from every readable workbook of the landing table, landed once."""
    return landed_rows(_judged_workbooks(landing, target))


def rejected_workbooks(landing: DataFrame, target: str) -> DataFrame:
    """(path, reason) of the workbooks that the same landing could not read."""
    return rejected_files(_judged_workbooks(landing, target))


def _judged_workbooks(landing: DataFrame, target: str) -> DataFrame:
    return land_once(landing.sparkSession, target, lambda: read_workbooks(landing), JUDGED_RENTAL_SCHEMA)


def land_pricing_csv(landing: DataFrame, target: str) -> DataFrame:
    """Raw car table from every CSV export of the landing table, landed once."""
    spark = landing.sparkSession
    return land_once(spark, target, lambda: parse_car_exports(landing), RAW_CAR_SCHEMA)
