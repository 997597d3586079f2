"""Delay and buffer-analysis jobs over a folder holding the ``rental_delays`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwise.config import dataset_folder, stored_step
from gapwise.functions.rental_exprs import RAW_DELAY, SCOPE_CONNECT, nan_to_null
from gapwise.operators import (
    backtest,
    best_buffer,
    curation,
    decision,
    intervals,
    kpis,
    profiling,
    rentals,
    revenue,
    scenarios,
    turnarounds,
)
from gapwise.sources.scenario_store import read_scenarios, write_scenarios_csv
from gapwise.sources.tables import CARS, RENTALS, TIMES, read_table


def _rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RENTALS)


def _scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.buffer_scenarios(_rentals(spark, tables_dir))


def rental_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rentals (renamed minutes, hours, flags), stored as Parquet and read back."""
    prepared = rentals.prepare_rentals(_rentals(spark, tables_dir))
    target = f"{dataset_folder(spark, tables_dir)}/prepared_rentals"
    prepared.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def delay_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.delay_kpis(_rentals(spark, tables_dir))


def delay_kpis_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.delay_kpis_by_scope(_rentals(spark, tables_dir))


def late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.late_rate(_rentals(spark, tables_dir))


def conflict_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.conflict_share(_rentals(spark, tables_dir))


def checkin_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals.checkin_type_profile(_rentals(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60 equal-width bins over every recorded delay."""
    delays = _rentals(spark, tables_dir).select(nan_to_null(RAW_DELAY).alias("v"))
    return profiling.histogram(delays, "v", 60)


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quantiles(_rentals(spark, tables_dir), RAW_DELAY, "delay_min")


def flag_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals.flag_blocked(_rentals(spark, tables_dir))


def filter_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Connect rentals, columns unchanged."""
    return rentals.filter_scope(_rentals(spark, tables_dir), SCOPE_CONNECT)


def blocked_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.blocked_ratio(_rentals(spark, tables_dir))


def conflict_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.conflict_ratio(_rentals(spark, tables_dir))


def conflicts_resolved_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.conflicts_resolved_ratio(_rentals(spark, tables_dir))


def revenue_blocked_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.revenue_blocked_ratio(_rentals(spark, tables_dir))


def scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.scenario_grid(_rentals(spark, tables_dir))


def scenario_csv_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{dataset_folder(spark, tables_dir)}/buffer_scenarios_csv"


def buffer_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-row scenario table, computed in one scan and stored as a headed CSV."""
    table = _scenarios(spark, tables_dir).persist()
    write_scenarios_csv(table, scenario_csv_path(spark, tables_dir))
    return table


def buffer_scenarios_fine_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.buffer_scenarios(_rentals(spark, tables_dir), scenarios.QUARTER_HOUR_BUFFERS)


def read_stored_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the scenarios at the second of three locations, then load from the first that exists."""
    base = dataset_folder(spark, tables_dir)
    candidates = [f"{base}/scenarios_primary", f"{base}/scenarios_secondary", f"{base}/scenarios_fallback"]
    write_scenarios_csv(_scenarios(spark, tables_dir), candidates[1])
    return read_scenarios(spark, candidates)


def buffer_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.recommend_buffer(_scenarios(spark, tables_dir))


def scenario_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.scenario_report(_scenarios(spark, tables_dir))


def classify_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.classify_scenario(_scenarios(spark, tables_dir))


def compare_to_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _scenarios(spark, tables_dir).persist()
    compared = decision.compare_to_recommendation(table, decision.recommend_buffer(table))
    return compared.select(
        "buffer_hours", "scope", "rec_buffer_hours", "rec_blocked_ratio", "rec_resolved_ratio", "rec_match"
    )


def scenario_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.scenario_score(_scenarios(spark, tables_dir))


def scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.scenario_summary(_scenarios(spark, tables_dir))


def scenario_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.scenario_unpivot(_scenarios(spark, tables_dir))


def scenario_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.scenario_domain(_scenarios(spark, tables_dir))


def tradeoff_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.tradeoff_curve(_scenarios(spark, tables_dir))


def scenario_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision.scenario_lookup(_scenarios(spark, tables_dir).persist())


def late_returns_by_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car, how often its rentals come back late or collide with the next one."""
    return kpis.late_returns_by_car(_rentals(spark, tables_dir))


def buffer_scenarios_by_checkin_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The what-if per raw check-in value, showing how the untrimmed Connect rule splits rentals."""
    return scenarios.segment_scenarios(_rentals(spark, tables_dir), "checkin_type")


def buffer_recommendation_by_checkin_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommended buffer for each raw check-in value, by the same rule as per scope."""
    segments = scenarios.segment_scenarios(_rentals(spark, tables_dir), "checkin_type")
    return decision.recommend_buffer(segments, group="segment")


def next_rental_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late returns that ran into the next rental of the car, and by how long."""
    return turnarounds.next_rental_conflicts(_rentals(spark, tables_dir))


def check_delay_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported delays and gaps against those derived from booked and actual times."""
    return turnarounds.check_delay_export(_rentals(spark, tables_dir), read_table(spark, tables_dir, TIMES))


def exact_best_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best buffer per scope, to the minute."""
    return best_buffer.exact_best_buffer(_rentals(spark, tables_dir))


def scenario_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 95% interval for every ratio of the buffer what-if."""
    return intervals.scenario_intervals(_rentals(spark, tables_dir))


def late_return_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the chain of delays behind every rental hit by a late return began."""
    return turnarounds.late_return_chains(_rentals(spark, tables_dir))


def rebuild_rental_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental before each one, the gap and collisions, from booking times alone."""
    return turnarounds.rebuild_gaps(_rentals(spark, tables_dir), read_table(spark, tables_dir, TIMES))


def buffer_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, whether the buffer recommended from the past would have held."""
    return backtest.buffer_backtest(_rentals(spark, tables_dir), read_table(spark, tables_dir, TIMES))


def revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked revenue from listed prices; cars without one are written to ``unpriced_cars``."""
    rows = _rentals(spark, tables_dir)
    prices = stored_step(revenue.link_by_order(rows, read_table(spark, tables_dir, CARS)))
    unpriced = f"{dataset_folder(spark, tables_dir)}/unpriced_cars"
    prices.where("price IS NULL").select("car_id").write.mode("overwrite").parquet(unpriced)
    return revenue.revenue_at_risk(rows, read_table(spark, tables_dir, TIMES), prices)


def curate_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted row per rental, stored; the raw rows of contradictory ones are set aside."""
    base = dataset_folder(spark, tables_dir)
    rows = _rentals(spark, tables_dir)
    judged = stored_step(curation.judge_rentals(rows))
    curated = judged.where("is_consistent").drop("is_consistent")
    curated.write.mode("overwrite").parquet(f"{base}/curated_rentals")
    curation.contradictory_rows(rows, judged).write.mode("overwrite").parquet(f"{base}/contradictory_rentals")
    return spark.read.parquet(f"{base}/curated_rentals")
