"""Landing jobs over a folder holding the ``landing_files`` table of raw exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gapwise.config import dataset_folder
from gapwise.operators import scenarios
from gapwise.sources import landing, partner_drop
from gapwise.sources.scenario_store import write_scenarios_csv
from gapwise.sources.tables import LANDING, PARTNERS, read_table


def raw_rentals_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{dataset_folder(spark, tables_dir)}/raw/rentals"


def raw_cars_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{dataset_folder(spark, tables_dir)}/raw/cars"


def land_delay_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, LANDING)
    return landing.land_delay_workbooks(files, raw_rentals_path(spark, tables_dir))


def land_pricing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, LANDING)
    return landing.land_pricing_csv(files, raw_cars_path(spark, tables_dir))


def delay_analysis_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the workbooks, then the ten-row scenario table over them (revenue unknown)."""
    raw = land_delay_workbooks(spark, tables_dir)
    table = scenarios.buffer_scenarios(raw).persist()
    write_scenarios_csv(table, f"{dataset_folder(spark, tables_dir)}/landing_scenarios_csv")
    return table


def land_partner_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a mixed drop folder into a new folder of its own; one report row per file."""
    target = f"{dataset_folder(spark, tables_dir)}/partner_files/{uuid.uuid4().hex}"
    return partner_drop.land_partner_files(read_table(spark, tables_dir, PARTNERS), target)
