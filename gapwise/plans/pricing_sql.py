"""Reference SQL for the car-profiling, feature and request-profile jobs, for DuckDB over views
named like the tables (``car_prices``, ``rental_delays``, ``price_requests``). The tests run
each beside its Spark job."""

# Columns of the car table in table order, with their roles in the price models.
CAR_NUMERIC = (
    "mileage",
    "engine_power",
    "private_parking_available",
    "has_gps",
    "has_air_conditioning",
    "automatic_car",
    "has_connect",
    "has_speed_regulator",
    "winter_tires",
)
CAR_CATEGORICAL = ("fuel", "paint_color", "car_type")
CAR_INTEGER = ("car_id", "mileage", "engine_power", "rental_price_per_day")
CAR_TEXT = ("model_key", "fuel", "paint_color", "car_type")
CAR_FLAGS = CAR_NUMERIC[2:]
CAR_COLUMNS = (
    ("car_id", "bigint"),
    ("model_key", "string"),
    ("mileage", "bigint"),
    ("engine_power", "bigint"),
    ("fuel", "string"),
    ("paint_color", "string"),
    ("car_type", "string"),
    ("private_parking_available", "boolean"),
    ("has_gps", "boolean"),
    ("has_air_conditioning", "boolean"),
    ("automatic_car", "boolean"),
    ("has_connect", "boolean"),
    ("has_speed_regulator", "boolean"),
    ("winter_tires", "boolean"),
    ("rental_price_per_day", "bigint"),
)
RENTAL_COLUMNS = (
    ("rental_id", "bigint"),
    ("car_id", "bigint"),
    ("checkin_type", "string"),
    ("state", "string"),
    ("delay_at_checkout_in_minutes", "double"),
    ("previous_ended_rental_id", "bigint"),
    ("time_delta_with_previous_rental_in_minutes", "double"),
    ("rental_price", "double"),
)

_IS_TEST = "(CAST(('0x' || substr(md5('42:' || CAST(car_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 = 0)"

TRAIN_TEST_SPLIT_SQL = f"SELECT DISTINCT car_id, {_IS_TEST} AS is_test FROM car_prices"

_TRAIN = f"train AS (SELECT * FROM car_prices WHERE rental_price_per_day IS NOT NULL AND NOT {_IS_TEST})"

MEDIAN_FILL_VALUES_SQL = (
    "WITH "
    + _TRAIN
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT * FROM (SELECT '{c}' AS column_name, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS fill_value "
        f"FROM train) WHERE fill_value IS NOT NULL"
        for c in CAR_NUMERIC
    )
)

_MODES = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, {c} AS fill_value FROM train WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in CAR_CATEGORICAL
)

MODE_FILL_VALUES_SQL = "WITH " + _TRAIN + "\n" + _MODES

ONE_HOT_VOCABULARY_SQL = (
    "WITH "
    + _TRAIN
    + ",\nmodes AS ("
    + _MODES
    + "),\nfilled AS ("
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, (SELECT fill_value FROM modes "
        f"WHERE column_name = '{c}')) AS category FROM train"
        for c in CAR_CATEGORICAL
    )
    + ")\nSELECT column_name, category, "
    "CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS slot "
    "FROM filled WHERE category IS NOT NULL"
)

FEATURE_ROLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{name}', '{dtype}', '{'numeric' if name in CAR_NUMERIC else 'categorical'}')"
    for i, (name, dtype) in enumerate(
        [(n, t) for n, t in CAR_COLUMNS if n in CAR_NUMERIC or n in CAR_CATEGORICAL]
    )
) + ") t(position, column_name, data_type, role)"

MISSING_RATIO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_ratio FROM car_prices"
    for c, _ in CAR_COLUMNS
)

TOP_MISSING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY missing_ratio DESC, column_name) AS INTEGER) AS rank, "
    "column_name, missing_ratio FROM (" + MISSING_RATIO_SQL + ") QUALIFY rank <= 10"
)

PREVIEW_SQL = "SELECT * FROM car_prices ORDER BY car_id LIMIT 5"

_NUMERIC_DESCRIBE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, CAST(NULL AS BIGINT) AS unique,
       CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq,
       avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max
FROM car_prices"""
    for c in CAR_INTEGER
)

_TEXT_DESCRIBE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique,
       (SELECT CAST({c} AS VARCHAR) FROM car_prices WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, CAST({c} AS VARCHAR) LIMIT 1) AS top,
       (SELECT count(*) FROM car_prices WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
       CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       CAST(NULL AS DOUBLE) AS max
FROM car_prices"""
    for c in CAR_TEXT + CAR_FLAGS
)

DESCRIBE_ALL_SQL = _NUMERIC_DESCRIBE + "\nUNION ALL\n" + _TEXT_DESCRIBE

PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(rental_price_per_day AS DOUBLE) AS d FROM car_prices WHERE rental_price_per_day IS NOT NULL),
raw AS (SELECT min(d) AS lo0, max(d) AS hi0 FROM v),
bounds AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM raw),
edges AS (
  SELECT CAST(i.range AS BIGINT) AS bin,
         lo + (i.range - 1) * ((hi - lo) / 30) AS lower,
         lo + i.range * ((hi - lo) / 30) AS upper
  FROM bounds CROSS JOIN range(1, 31) i)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM v WHERE v.d >= e.lower AND (v.d < e.upper OR (e.bin = 30 AND v.d <= e.upper))) AS n
FROM edges e"""


def _profile_rows(table: str, columns) -> str:
    parts = []
    for i, (c, dtype) in enumerate(columns):
        present = f"{c} IS NOT NULL AND NOT isnan({c})" if dtype == "double" else f"{c} IS NOT NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
            f"count(*) FILTER (WHERE {present}) AS non_null, count(*) AS n_rows, "
            f"CAST({len(columns)} AS BIGINT) AS n_columns FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_rows("rental_delays", RENTAL_COLUMNS) + "\nUNION ALL\n" + _profile_rows(
    "car_prices", CAR_COLUMNS
)

FEATURE_DOMAIN_FLAGS_SQL = """
SELECT DISTINCT car_id,
  coalesce(mileage BETWEEN 0 AND 500000, false) AS mileage_ok,
  coalesce(engine_power BETWEEN 40 AND 600, false) AS power_ok,
  coalesce(fuel IN ('diesel', 'petrol', 'hybrid', 'electric', 'lpg', 'other'), false) AS fuel_ok,
  coalesce(paint_color IN ('black', 'white', 'grey', 'silver', 'blue', 'red', 'brown', 'green', 'other'), false)
    AS color_ok,
  coalesce(car_type IN ('sedan', 'hatchback', 'suv', 'estate', 'convertible', 'van', 'coupe', 'other'), false)
    AS type_ok,
  coalesce(mileage BETWEEN 0 AND 500000, false) AND coalesce(engine_power BETWEEN 40 AND 600, false)
    AND coalesce(fuel IN ('diesel', 'petrol', 'hybrid', 'electric', 'lpg', 'other'), false)
    AND coalesce(paint_color IN ('black', 'white', 'grey', 'silver', 'blue', 'red', 'brown', 'green', 'other'), false)
    AND coalesce(car_type IN ('sedan', 'hatchback', 'suv', 'estate', 'convertible', 'van', 'coupe', 'other'), false)
    AS all_ok
FROM car_prices"""

MEAN_BASELINE_METRICS_SQL = f"""
WITH lab AS (SELECT CAST(rental_price_per_day AS DOUBLE) AS y, {_IS_TEST} AS is_test
             FROM car_prices WHERE rental_price_per_day IS NOT NULL),
m AS (SELECT avg(y) AS mu FROM lab WHERE NOT is_test),
t AS (SELECT y, (SELECT mu FROM m) AS p FROM lab WHERE is_test),
s AS (SELECT count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
             sum((y - p) * (y - p)) AS sse, var_pop(y) * count(y) AS sst FROM t)
SELECT n, mae, sqrt(mse) AS rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM s"""

REQUEST_LATENCY_BY_CHANNEL_SQL = """
WITH l AS (SELECT channel, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag_sec FROM price_requests)
SELECT channel, count(*) AS n_requests, count(*) FILTER (WHERE lag_sec > 3600) AS n_late,
       count(*) FILTER (WHERE lag_sec > 3600) / count(*) AS late_share,
       quantile_disc(lag_sec, 0.5) AS p50_lag_sec, quantile_disc(lag_sec, 0.95) AS p95_lag_sec,
       max(lag_sec) AS max_lag_sec
FROM l GROUP BY channel"""
