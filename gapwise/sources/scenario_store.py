"""Storing a scenario table as a headed CSV and reading it back with declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapwise.config import path_exists
from gapwise.operators.scenarios import scenario_schema


def write_scenarios_csv(scenarios: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the table as one headed CSV file; a null cell is left empty.

    The table has one row per grid cell, so a single output file is cheap.
    """
    scenarios.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_scenarios(
    spark: SparkSession,
    candidates: Sequence[str],
    buffer_type: T.DataType = T.LongType(),
) -> DataFrame:
    """Read the stored table from the first candidate location that exists.

    Raises ``FileNotFoundError`` naming every location tried when none exists.
    """
    for location in candidates:
        if path_exists(spark, location):
            return (
                spark.read.schema(scenario_schema(buffer_type))
                .option("header", True)
                .option("mode", "FAILFAST")
                .csv(location)
            )
    raise FileNotFoundError("No stored scenario table at any of: " + ", ".join(candidates))
