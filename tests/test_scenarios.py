"""Rental flags and the buffer what-if on a ten-row table with known answers."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapwise.operators import decision, kpis, rentals, scenarios

SCHEMA = (
    "rental_id bigint, checkin_type string, delay_at_checkout_in_minutes double, "
    "time_delta_with_previous_rental_in_minutes double, rental_price double"
)
# id, check-in type, delay, gap, price: each row covers one rule (see the comments).
TEN_ROWS = [
    (1, "mobile", 90.0, 60.0, 100.0),  # conflict; a gap equal to the 1 h buffer is not blocked
    (2, "connect", 30.0, 0.0, 50.0),  # a zero gap is not blocked at buffer 0
    (3, "Connect", 60.0, 60.0, 80.0),  # mixed case; delay equal to gap is no conflict
    (4, "mobile", None, 30.0, 70.0),  # a null delay is neither late nor a conflict
    (5, "connect", 500.0, None, 120.0),  # a null gap is never a conflict or blocked
    (6, "mobile", -20.0, 120.0, 60.0),  # early return
    (7, None, 300.0, 240.0, None),  # null type and price; conflict never resolved
    (8, "mobile", None, -10.0, 40.0),  # a null delay counts as 0 and exceeds a negative gap
    (9, " connect", 0.0, None, 90.0),  # a leading space is not trimmed; zero delay is not late
    (10, "CONNECT", 200.0, 180.0, 190.0),  # conflict resolved only at 4 h
]


def _table(spark, rows=TEN_ROWS, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def _by_key(df):
    return {(r["buffer_hours"], r["scope"]): r for r in df.collect()}


def test_ten_row_scenarios(spark):
    got = _by_key(scenarios.buffer_scenarios(_table(spark)))
    assert len(got) == 10
    expected = {
        "all": (10, [0.1, 0.3, 0.5, 0.6, 0.7], [0.2, 0.4, 0.6, 0.6, 0.8], [40, 160, 340, 400, 590], 800),
        "connect_only": (4, [0, 0.25, 0.5, 0.5, 0.75], [0, 0.5, 0.5, 0.5, 1.0], [0, 50, 130, 130, 320], 440),
    }
    for scope, (n, blocked, resolved, revenue, total) in expected.items():
        for b in range(5):
            row = got[(b, scope)]
            assert row["n_rentals"] == n
            assert row["conflict_ratio"] == pytest.approx(0.5)
            assert row["blocked_ratio"] == pytest.approx(blocked[b])
            assert row["conflicts_resolved_ratio"] == pytest.approx(resolved[b])
            assert row["revenue_blocked_ratio"] == pytest.approx(revenue[b] / total)


def test_late_rate_counts_missing_delays(spark):
    row = kpis.late_rate(_table(spark)).first()
    assert (row["n_rentals"], row["n_late"]) == (10, 6)
    assert row["late_rate"] == pytest.approx(0.6)


def test_recommendations_fall_back_to_score_with_exact_ties(spark):
    recs = {r["scope"]: r for r in decision.recommend_buffer(scenarios.buffer_scenarios(_table(spark))).collect()}
    # connect_only ties exactly at 1 h and 4 h: the smaller buffer wins.
    assert recs["connect_only"]["buffer_hours"] == 1
    # In doubles 0.8 - 0.7 is slightly above the other scores near 0.1.
    assert recs["all"]["buffer_hours"] == 4
    assert {r["rule"] for r in recs.values()} == {"score"}


def test_empty_scope_keeps_its_rows_with_zeros(spark):
    rows = [r for r in TEN_ROWS if r[0] in (1, 4, 6)]
    got = _by_key(scenarios.buffer_scenarios(_table(spark, rows)))
    for b in range(5):
        row = got[(b, "connect_only")]
        assert row["n_rentals"] == 0
        assert (row["blocked_ratio"], row["revenue_blocked_ratio"], row["conflict_ratio"],
                row["conflicts_resolved_ratio"]) == (0.0, 0.0, 0.0, 0.0)


def test_unknown_revenue_without_price_column(spark):
    no_price = _table(spark).drop("rental_price")
    got = _by_key(scenarios.buffer_scenarios(no_price))
    assert all(got[(b, "all")]["revenue_blocked_ratio"] is None for b in range(5))
    empty = _table(spark, [r for r in TEN_ROWS if r[0] in (1, 4, 6)]).drop("rental_price")
    got_empty = _by_key(scenarios.buffer_scenarios(empty))
    assert all(got_empty[(b, "connect_only")]["revenue_blocked_ratio"] == 0.0 for b in range(5))


def test_zero_or_missing_prices_give_zero_revenue_ratio(spark):
    rows = [(r[0], r[1], r[2], r[3], 0.0 if r[0] % 2 else None) for r in TEN_ROWS]
    got = _by_key(scenarios.buffer_scenarios(_table(spark, rows)))
    assert all(row["revenue_blocked_ratio"] == 0.0 for row in got.values())


def test_nan_means_missing(spark):
    nan_rows = [
        (r[0], r[1], math.nan if r[2] is None else r[2], math.nan if r[3] is None else r[3],
         math.nan if r[4] is None else r[4])
        for r in TEN_ROWS
    ]
    a = sorted(map(tuple, scenarios.buffer_scenarios(_table(spark)).collect()))
    b = sorted(map(tuple, scenarios.buffer_scenarios(_table(spark, nan_rows)).collect()))
    assert a == b


def test_unknown_scope_is_rejected(spark):
    with pytest.raises(ValueError):
        rentals.filter_scope(_table(spark), "connect")
    with pytest.raises(ValueError):
        scenarios.buffer_scenarios(_table(spark), scopes=["everything"])


def test_flags_are_never_null(spark):
    prepared = rentals.prepare_rentals(_table(spark)).collect()
    assert all(r[f] is not None for r in prepared for f in ("is_connect", "is_conflict", "is_late"))
    by_id = {r["rental_id"]: r for r in prepared}
    assert by_id[8]["is_conflict"] and not by_id[4]["is_conflict"]
    assert not by_id[9]["is_connect"] and by_id[10]["is_connect"]
    assert by_id[7]["time_between_rentals_hours"] == pytest.approx(4.0)


def test_fine_grid_matches_whole_hours(spark):
    coarse = _by_key(scenarios.buffer_scenarios(_table(spark)))
    fine = _by_key(scenarios.buffer_scenarios(_table(spark), scenarios.QUARTER_HOUR_BUFFERS))
    assert len(fine) == 34
    for (b, scope), row in coarse.items():
        assert tuple(fine[(float(b), scope)])[2:] == pytest.approx(tuple(row)[2:])


def test_status_labels_and_bounds(spark):
    rows = [(0, "all", 10, 0.05, 0.0, 0.1, 0.8), (1, "all", 10, 0.10, 0.0, 0.1, 0.6),
            (2, "all", 10, 0.11, 0.0, 0.1, 0.9), (3, "all", 10, 0.0, 0.0, 0.1, None)]
    table = scenarios.scenarios_from_rows(spark, rows)
    labels = {r["buffer_hours"]: r["status"] for r in decision.classify_scenario(table).collect()}
    assert labels == {0: "optimal", 1: "acceptable", 2: "risqué", 3: "risqué"}


def test_summary_rounds_half_to_even(spark):
    rows = [(0, "all", 10, 0.0, 0.0, 0.1, 0.0025)]
    summary = decision.scenario_summary(scenarios.scenarios_from_rows(spark, rows)).first()
    assert summary["score_pct"] == 0.2
    assert summary["resolved_label"] == "0.2%"


def test_unpivot_keeps_null_values(spark):
    rows = [(0, "all", 10, None, 0.0, 0.1, 0.5)]
    out = decision.scenario_unpivot(scenarios.scenarios_from_rows(spark, rows)).collect()
    assert {(r["metric"], r["value"]) for r in out} == {("blocked_pct", None), ("resolved_pct", 50.0)}


def test_lookup_of_absent_pair_raises(spark):
    table = scenarios.buffer_scenarios(_table(spark))
    assert decision.scenario_lookup(table, 2, "all").count() == 1
    with pytest.raises(LookupError):
        decision.scenario_lookup(table, 7, "all")


def test_one_scan_of_rentals(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/rental_delays.parquet")
    plan = scenarios.buffer_scenarios(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


_row = st.tuples(
    st.sampled_from(["connect", "mobile", "Connect", None]),
    st.one_of(st.none(), st.floats(-300, 900, allow_nan=False)),
    st.one_of(st.none(), st.sampled_from([float(30 * i) for i in range(-1, 25)])),
    st.one_of(st.none(), st.floats(0, 500, allow_nan=False)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, min_size=0, max_size=30))
def test_ratio_laws(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    got = _by_key(scenarios.buffer_scenarios(_table(spark, data)))
    for scope in ("all", "connect_only"):
        cells = [got[(b, scope)] for b in range(5)]
        assert len({c["conflict_ratio"] for c in cells}) == 1
        for lo, hi in zip(cells, cells[1:]):
            assert hi["blocked_ratio"] >= lo["blocked_ratio"]
            assert hi["conflicts_resolved_ratio"] >= lo["conflicts_resolved_ratio"]
        for c in cells:
            for k in ("blocked_ratio", "conflict_ratio", "conflicts_resolved_ratio", "revenue_blocked_ratio"):
                assert 0.0 <= c[k] <= 1.0 + 1e-12


def test_repartitioning_changes_nothing(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/rental_delays.parquet")
    a = sorted(map(tuple, scenarios.buffer_scenarios(df).collect()))
    b = sorted(map(tuple, scenarios.buffer_scenarios(df.repartition(7, F.col("car_id"))).collect()))
    assert [x[:3] for x in a] == [x[:3] for x in b]
    for x, y in zip(a, b):
        assert x[3:] == pytest.approx(y[3:])


def test_display_labels(spark):
    from gapwise.functions.display import percent_label, price_label, thousands

    row = spark.createDataFrame([(2.55, 87.5, 12345.0)], "p double, e double, n double").select(
        percent_label(F.col("p"), 1).alias("p"), price_label(F.col("e")).alias("e"), thousands(F.col("n")).alias("n")
    ).first()
    assert (row["p"], row["e"], row["n"]) == ("2.5%", "88 €", "12 345")


def test_segments_equal_the_what_if_of_their_rows(spark):
    table = _table(spark)
    by_segment = {(r["segment"], r["buffer_hours"]): r for r in scenarios.segment_scenarios(table, "checkin_type").collect()}
    for value in ["mobile", "connect", None]:
        rows = table.where(F.col("checkin_type").eqNullSafe(F.lit(value)))
        alone = {r["buffer_hours"]: r for r in scenarios.buffer_scenarios(rows, scopes=["all"]).collect()}
        for b, row in alone.items():
            seg = by_segment[(value, b)]
            for k in ("n_rentals", "blocked_ratio", "revenue_blocked_ratio", "conflict_ratio", "conflicts_resolved_ratio"):
                assert seg[k] == pytest.approx(row[k])


def test_recommendation_per_segment(spark):
    segs = scenarios.segment_scenarios(_table(spark), "checkin_type")
    recs = {r["segment"]: r for r in decision.recommend_buffer(segs, group="segment").collect()}
    assert set(recs) == {"mobile", "connect", "Connect", " connect", "CONNECT", None}
    assert all(r["rule"] in ("threshold", "score") for r in recs.values())


def test_what_if_shuffles_only_partial_aggregates(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/rental_delays.parquet")
    plan = scenarios.buffer_scenarios(df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("partial_") >= 2
