"""Reference SQL for the delay jobs, written for DuckDB over a view named ``rental_delays``.

Each constant states, independently of the Spark plan, what one job in ``delay_jobs`` returns;
the tests run both and compare. NaN counts as missing, as in the jobs.
"""

# Per-rental values with NaN turned into null and the connect flag derived.
_CLEAN_RENTALS = """
clean AS (
  SELECT
    rental_id,
    checkin_type,
    coalesce(lower(checkin_type) = 'connect', false) AS is_connect,
    CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS d,
    CASE WHEN isnan(time_delta_with_previous_rental_in_minutes) THEN NULL
         ELSE time_delta_with_previous_rental_in_minutes END AS g,
    CASE WHEN isnan(rental_price) THEN NULL ELSE rental_price END AS p
  FROM rental_delays
)"""

# Scenario cells for a grid given as a ``buffers(buffer_hours)`` relation.
_SCENARIO_CELLS = """
scopes AS (SELECT * FROM (VALUES ('all'), ('connect_only')) s(scope)),
grid AS (SELECT buffer_hours, scope FROM buffers CROSS JOIN scopes),
cells AS (
  SELECT
    grid.buffer_hours, grid.scope,
    count(c.is_connect) AS n,
    coalesce(sum(CASE WHEN c.g < 60 * grid.buffer_hours THEN 1 ELSE 0 END), 0) AS nb,
    coalesce(sum(CASE WHEN coalesce(c.d, 0) > c.g THEN 1 ELSE 0 END), 0) AS nc,
    coalesce(sum(CASE WHEN coalesce(c.d, 0) > c.g AND c.g < 60 * grid.buffer_hours THEN 1 ELSE 0 END), 0) AS nr,
    sum(CASE WHEN c.g < 60 * grid.buffer_hours THEN c.p END) AS rb,
    sum(c.p) AS rt
  FROM grid LEFT JOIN clean c ON grid.scope = 'all' OR c.is_connect
  GROUP BY grid.buffer_hours, grid.scope
),
scenarios AS (
  SELECT
    buffer_hours, scope, n AS n_rentals,
    CASE WHEN n > 0 THEN nb / n ELSE 0.0 END AS blocked_ratio,
    CASE WHEN n = 0 THEN 0.0 WHEN coalesce(rt, 0) <> 0 THEN coalesce(rb, 0) / rt ELSE 0.0 END
      AS revenue_blocked_ratio,
    CASE WHEN n > 0 THEN nc / n ELSE 0.0 END AS conflict_ratio,
    CASE WHEN nc > 0 THEN nr / nc ELSE 0.0 END AS conflicts_resolved_ratio
  FROM cells
)"""

_WHOLE_HOURS = "buffers AS (SELECT CAST(range AS BIGINT) AS buffer_hours FROM range(0, 5))"

SCENARIOS_CTE = "WITH " + _CLEAN_RENTALS + ",\n" + _WHOLE_HOURS + ",\n" + _SCENARIO_CELLS

BUFFER_SCENARIOS_SQL = SCENARIOS_CTE + "\nSELECT * FROM scenarios"

BUFFER_SCENARIOS_QUARTER_HOURS_SQL = (
    "WITH "
    + _CLEAN_RENTALS
    + ",\nbuffers AS (SELECT range / 4.0 AS buffer_hours FROM range(0, 17)),\n"
    + _SCENARIO_CELLS
    + "\nSELECT CAST(buffer_hours AS DOUBLE) AS buffer_hours, scope, n_rentals, blocked_ratio,"
    " revenue_blocked_ratio, conflict_ratio, conflicts_resolved_ratio FROM scenarios"
)

SCENARIO_GRID_SQL = SCENARIOS_CTE + "\nSELECT buffer_hours, scope, n_rentals FROM scenarios"

BLOCKED_RATIO_AT_2H_SQL = (
    SCENARIOS_CTE + "\nSELECT buffer_hours, scope, n_rentals, blocked_ratio FROM scenarios"
    " WHERE buffer_hours = 2 AND scope = 'all'"
)

CONFLICT_RATIO_BY_SCOPE_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT s.scope, count(c.is_connect) AS n_rentals,
       coalesce(sum(CASE WHEN coalesce(c.d, 0) > c.g THEN 1 ELSE 0 END), 0) AS n_conflicts,
       CASE WHEN count(c.is_connect) > 0
            THEN coalesce(sum(CASE WHEN coalesce(c.d, 0) > c.g THEN 1 ELSE 0 END), 0) / count(c.is_connect)
            ELSE 0.0 END AS conflict_ratio
FROM (VALUES ('all'), ('connect_only')) s(scope)
LEFT JOIN clean c ON s.scope = 'all' OR c.is_connect
GROUP BY s.scope"""
)

CONFLICTS_RESOLVED_AT_2H_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT CAST(2 AS BIGINT) AS buffer_hours, 'all' AS scope,
       count(*) FILTER (WHERE coalesce(d, 0) > g) AS n_conflicts,
       count(*) FILTER (WHERE coalesce(d, 0) > g AND g < 120) AS n_resolved,
       CASE WHEN count(*) FILTER (WHERE coalesce(d, 0) > g) > 0
            THEN count(*) FILTER (WHERE coalesce(d, 0) > g AND g < 120)
                 / count(*) FILTER (WHERE coalesce(d, 0) > g)
            ELSE 0.0 END AS conflicts_resolved_ratio
FROM clean"""
)

REVENUE_BLOCKED_AT_2H_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT CAST(2 AS BIGINT) AS buffer_hours, 'all' AS scope,
       coalesce(sum(p) FILTER (WHERE g < 120), 0.0) AS blocked_revenue,
       coalesce(sum(p), 0.0) AS total_revenue,
       CASE WHEN coalesce(sum(p), 0.0) <> 0
            THEN coalesce(sum(p) FILTER (WHERE g < 120), 0.0) / sum(p) ELSE 0.0 END AS revenue_blocked_ratio
FROM clean"""
)

DELAY_KPIS_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT count(*) AS n_rentals,
       count(*) FILTER (WHERE d > 0) / count(*) AS late_rate,
       count(*) FILTER (WHERE coalesce(d, 0) > g) / count(*) AS conflict_rate,
       min(d) AS min_delay_min, max(d) AS max_delay_min
FROM clean"""
)

LATE_RATE_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT count(*) AS n_rentals, count(*) FILTER (WHERE d > 0) AS n_late,
       count(*) FILTER (WHERE d > 0) / count(*) AS late_rate
FROM clean"""
)

CONFLICT_SHARE_SQL = (
    "WITH " + _CLEAN_RENTALS + """,
rate AS (SELECT count(*) FILTER (WHERE coalesce(d, 0) > g) / count(*) AS r FROM clean)
SELECT 'Conflict' AS label, r AS share FROM rate
UNION ALL
SELECT 'No conflict' AS label, 1 - r AS share FROM rate"""
)

DELAY_KPIS_BY_SCOPE_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT s.scope, count(c.is_connect) AS n_rentals,
       CASE WHEN count(c.is_connect) > 0
            THEN coalesce(sum(CASE WHEN c.d > 0 THEN 1 ELSE 0 END), 0) / count(c.is_connect) ELSE 0.0 END
         AS late_rate,
       CASE WHEN count(c.is_connect) > 0
            THEN coalesce(sum(CASE WHEN coalesce(c.d, 0) > c.g THEN 1 ELSE 0 END), 0) / count(c.is_connect)
            ELSE 0.0 END AS conflict_rate,
       avg(c.d) AS mean_delay_min
FROM (VALUES ('all'), ('connect_only')) s(scope)
LEFT JOIN clean c ON s.scope = 'all' OR c.is_connect
GROUP BY s.scope"""
)

CHECKIN_TYPE_PROFILE_SQL = """
SELECT checkin_type, count(*) AS n_rows, coalesce(lower(checkin_type) = 'connect', false) AS is_connect
FROM rental_delays GROUP BY checkin_type"""

CONNECT_RENTALS_SQL = "SELECT * FROM rental_delays WHERE lower(checkin_type) = 'connect'"

FLAG_BLOCKED_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT rental_id, CAST(b.range AS BIGINT) AS buffer_hours, g AS gap_min,
       coalesce(g < 60 * b.range, false) AS blocked_by_buffer
FROM clean CROSS JOIN range(0, 5) b"""
)

PREPARED_RENTALS_SQL = (
    "WITH " + _CLEAN_RENTALS + """
SELECT rental_id, checkin_type, d AS delay_at_checkout_min, g AS gap_min,
       d / 60 AS delay_at_checkout_hours, g / 60 AS time_between_rentals_hours,
       is_connect, coalesce(coalesce(d, 0) > g, false) AS is_conflict, coalesce(d > 0, false) AS is_late,
       p AS rental_price
FROM clean"""
)

DELAY_HISTOGRAM_SQL = (
    "WITH " + _CLEAN_RENTALS + """,
v AS (SELECT d FROM clean WHERE d IS NOT NULL),
raw AS (SELECT min(d) AS lo0, max(d) AS hi0 FROM v),
bounds AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM raw),
edges AS (
  SELECT CAST(i.range AS BIGINT) AS bin,
         lo + (i.range - 1) * ((hi - lo) / 60) AS lower,
         lo + i.range * ((hi - lo) / 60) AS upper
  FROM bounds CROSS JOIN range(1, 61) i)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM v WHERE v.d >= e.lower AND (v.d < e.upper OR (e.bin = 60 AND v.d <= e.upper)))
         AS n
FROM edges e"""
)

_RANKED = """,
ranked AS (
  SELECT *, conflicts_resolved_ratio - blocked_ratio AS score,
         conflicts_resolved_ratio >= 0.8 AND blocked_ratio <= 0.07 AS eligible
  FROM scenarios),
recs AS (
  SELECT scope, buffer_hours AS rec_buffer_hours, blocked_ratio AS rec_blocked_ratio,
         conflicts_resolved_ratio AS rec_resolved_ratio,
         CASE WHEN eligible THEN 'threshold' ELSE 'score' END AS rule
  FROM (SELECT *, row_number() OVER (
          PARTITION BY scope
          ORDER BY eligible DESC, CASE WHEN NOT eligible THEN score END DESC NULLS LAST, buffer_hours) AS rk
        FROM ranked) WHERE rk = 1)"""

_STATUS = """CASE WHEN blocked_ratio <= 0.05 AND conflicts_resolved_ratio >= 0.8 THEN 'optimal'
            WHEN blocked_ratio <= 0.10 AND conflicts_resolved_ratio >= 0.6 THEN 'acceptable'
            ELSE 'risqué' END"""

BUFFER_RECOMMENDATION_SQL = (
    SCENARIOS_CTE
    + _RANKED
    + """
SELECT scope, rec_buffer_hours AS buffer_hours, rec_blocked_ratio AS blocked_ratio,
       rec_resolved_ratio AS conflicts_resolved_ratio, rule FROM recs"""
)

SCENARIO_REPORT_SQL = (
    SCENARIOS_CTE
    + _RANKED
    + f"""
SELECT s.buffer_hours, s.scope, s.blocked_ratio, s.conflicts_resolved_ratio,
       s.conflicts_resolved_ratio - s.blocked_ratio AS score,
       {_STATUS} AS status,
       r.rec_buffer_hours, r.rec_blocked_ratio, r.rec_resolved_ratio,
       s.buffer_hours = r.rec_buffer_hours AS rec_match
FROM scenarios s JOIN recs r USING (scope)"""
)

COMPARE_TO_RECOMMENDATION_SQL = (
    SCENARIOS_CTE
    + _RANKED
    + """
SELECT s.buffer_hours, s.scope, r.rec_buffer_hours, r.rec_blocked_ratio, r.rec_resolved_ratio,
       s.buffer_hours = r.rec_buffer_hours AS rec_match
FROM scenarios s JOIN recs r USING (scope)"""
)

SCENARIO_STATUS_SQL = (
    SCENARIOS_CTE
    + f"\nSELECT buffer_hours, scope, blocked_ratio, conflicts_resolved_ratio, {_STATUS} AS status FROM scenarios"
)

SCENARIO_SCORE_SQL = (
    SCENARIOS_CTE + "\nSELECT buffer_hours, scope, conflicts_resolved_ratio - blocked_ratio AS score FROM scenarios"
)

SCENARIO_SUMMARY_SQL = (
    SCENARIOS_CTE
    + """
SELECT scope, buffer_hours, blocked_ratio * 100 AS blocked_pct, conflicts_resolved_ratio * 100 AS resolved_pct,
       round_even((conflicts_resolved_ratio - blocked_ratio) * 100, 1) AS score_pct,
       printf('%.1f%%', blocked_ratio * 100) AS blocked_label,
       printf('%.1f%%', conflicts_resolved_ratio * 100) AS resolved_label
FROM scenarios"""
)

SCENARIO_UNPIVOT_SQL = (
    SCENARIOS_CTE
    + """
SELECT buffer_hours, 'blocked_pct' AS metric, blocked_ratio * 100 AS value FROM scenarios WHERE scope = 'all'
UNION ALL
SELECT buffer_hours, 'resolved_pct' AS metric, conflicts_resolved_ratio * 100 AS value FROM scenarios
WHERE scope = 'all'"""
)

SCENARIO_DOMAIN_SQL = (
    SCENARIOS_CTE
    + """
SELECT list_sort(list(DISTINCT scope)) AS scopes, list_sort(list(DISTINCT buffer_hours)) AS buffers,
       min(buffer_hours) AS min_buffer, max(buffer_hours) AS max_buffer
FROM scenarios"""
)

TRADEOFF_CURVE_SQL = (
    SCENARIOS_CTE
    + """
SELECT buffer_hours, blocked_ratio * 100 AS blocked_pct, conflicts_resolved_ratio * 100 AS resolved_pct,
       revenue_blocked_ratio * 100 AS revenue_blocked_pct
FROM scenarios WHERE scope = 'all' ORDER BY buffer_hours"""
)

SCENARIO_AT_2H_ALL_SQL = SCENARIOS_CTE + "\nSELECT * FROM scenarios WHERE buffer_hours = 2 AND scope = 'all'"

LATE_RETURNS_BY_CAR_SQL = (
    """WITH clean AS (
  SELECT car_id,
    CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS d,
    CASE WHEN isnan(time_delta_with_previous_rental_in_minutes) THEN NULL
         ELSE time_delta_with_previous_rental_in_minutes END AS g
  FROM rental_delays)
SELECT car_id, count(*) AS n_rentals, count(*) FILTER (WHERE d > 0) AS n_late,
       count(*) FILTER (WHERE d > 0) / count(*) AS late_rate,
       count(*) FILTER (WHERE coalesce(d, 0) > g) / count(*) AS conflict_rate,
       avg(d) AS mean_delay_min
FROM clean GROUP BY car_id"""
)

SCENARIOS_BY_CHECKIN_VALUE_SQL = (
    "WITH " + _CLEAN_RENTALS + ",\n" + _WHOLE_HOURS + """,
cells AS (
  SELECT c.checkin_type AS segment, b.buffer_hours, count(*) AS n,
         count(*) FILTER (WHERE c.g < 60 * b.buffer_hours) AS nb,
         count(*) FILTER (WHERE coalesce(c.d, 0) > c.g) AS nc,
         count(*) FILTER (WHERE coalesce(c.d, 0) > c.g AND c.g < 60 * b.buffer_hours) AS nr,
         coalesce(sum(c.p) FILTER (WHERE c.g < 60 * b.buffer_hours), 0.0) AS rb,
         coalesce(sum(c.p), 0.0) AS rt
  FROM clean c CROSS JOIN buffers b
  GROUP BY c.checkin_type, b.buffer_hours)
SELECT segment, buffer_hours, n AS n_rentals, nb / n AS blocked_ratio,
       CASE WHEN rt <> 0 THEN rb / rt ELSE 0.0 END AS revenue_blocked_ratio,
       nc / n AS conflict_ratio, CASE WHEN nc > 0 THEN nr / nc ELSE 0.0 END AS conflicts_resolved_ratio
FROM cells"""
)

RECOMMENDATION_BY_CHECKIN_VALUE_SQL = (
    "WITH seg AS (" + SCENARIOS_BY_CHECKIN_VALUE_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + """)),
ranked AS (
  SELECT *, conflicts_resolved_ratio - blocked_ratio AS score,
         conflicts_resolved_ratio >= 0.8 AND blocked_ratio <= 0.07 AS eligible
  FROM seg)
SELECT segment, buffer_hours, blocked_ratio, conflicts_resolved_ratio,
       CASE WHEN eligible THEN 'threshold' ELSE 'score' END AS rule
FROM (SELECT *, row_number() OVER (
        PARTITION BY segment
        ORDER BY eligible DESC, CASE WHEN NOT eligible THEN score END DESC NULLS LAST, buffer_hours) AS rk
      FROM ranked) WHERE rk = 1"""
)

NEXT_RENTAL_CONFLICTS_SQL = """
WITH clean AS (
  SELECT rental_id, previous_ended_rental_id, state,
         CASE WHEN NOT isnan(delay_at_checkout_in_minutes) THEN delay_at_checkout_in_minutes END AS d,
         CASE WHEN NOT isnan(time_delta_with_previous_rental_in_minutes)
              THEN time_delta_with_previous_rental_in_minutes END AS gap_min
  FROM rental_delays),
found AS (
  SELECT c.*, c.previous_ended_rental_id IN (SELECT rental_id FROM clean) AS previous_found,
         (SELECT max(p.d) FROM clean p WHERE p.rental_id = c.previous_ended_rental_id) AS previous_delay_min
  FROM clean c WHERE c.previous_ended_rental_id IS NOT NULL)
SELECT rental_id, previous_ended_rental_id, state, gap_min, previous_found, previous_delay_min,
       coalesce(coalesce(previous_delay_min, 0) > gap_min, false) AS is_conflict,
       CASE WHEN coalesce(previous_delay_min, 0) > gap_min
            THEN coalesce(previous_delay_min, 0) - gap_min END AS overlap_min
FROM found"""

DELAY_EXPORT_CHECK_SQL = """
WITH pairs AS (
  SELECT r.rental_id,
         CASE WHEN NOT isnan(r.delay_at_checkout_in_minutes) THEN r.delay_at_checkout_in_minutes END AS sd,
         (epoch_us(t.returned_at) - epoch_us(t.planned_end_at)) / 6e7 AS dd,
         CASE WHEN NOT isnan(r.time_delta_with_previous_rental_in_minutes)
              THEN r.time_delta_with_previous_rental_in_minutes END AS sg,
         (epoch_us(t.planned_start_at) - epoch_us(p.planned_end_at)) / 6e7 AS dg
  FROM rental_delays r
  LEFT JOIN rental_times t ON t.rental_id = r.rental_id
  LEFT JOIN rental_times p ON p.rental_id = r.previous_ended_rental_id)
SELECT rental_id, sd AS stored_delay_min, dd AS derived_delay_min,
       CASE WHEN sd IS NULL AND dd IS NULL THEN NULL WHEN dd IS NULL THEN 'only_stored'
            WHEN sd IS NULL THEN 'only_derived' WHEN abs(sd - dd) < 1 THEN 'match' ELSE 'differs' END AS delay_check,
       sg AS stored_gap_min, dg AS derived_gap_min,
       CASE WHEN sg IS NULL AND dg IS NULL THEN NULL WHEN dg IS NULL THEN 'only_stored'
            WHEN sg IS NULL THEN 'only_derived' WHEN abs(sg - dg) < 1 THEN 'match' ELSE 'differs' END AS gap_check
FROM pairs"""
