"""Pricing requests: parse and validate JSON payloads, quarantine the bad ones, score the good
ones with a stored model and answer each request with its prices in input order.

A payload is ``{"input": [record, ...]}`` where each record carries 13 fields. Everything
runs on the JVM. ``try_parse_json`` turns the text into a variant once; the ``input`` array
is exploded with its positions and every field of every record is checked with flat column
expressions, which whole-stage code generation compiles with common subexpressions shared.

Request-level results (is every record valid, the prices in input order) regroup records by
a per-row request id. The records of one request are produced by one input row, so they sit
next to each other in one partition: the map-side partial aggregate already folds them into
one row per request, and only that row is shuffled.

Field coercion rules:

* text fields take JSON strings only;
* ``mileage`` and ``engine_power`` take JSON numbers, or strings holding a decimal number;
* the seven flags take whole numbers, strings holding a whole number, or booleans as 1 and 0;
* a missing field, a JSON null, or a value of another kind (an object, an array, text that
  is not a number) makes the field invalid: ``FIELD:missing``, ``FIELD:null`` or
  ``FIELD:type``. Extra keys, unseen categories and out-of-range numbers are accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ("model_key", "fuel", "paint_color", "car_type")
NUMBER_FIELDS = ("mileage", "engine_power")
FLAG_FIELDS = (
    "private_parking_available",
    "has_gps",
    "has_air_conditioning",
    "automatic_car",
    "has_connect",
    "has_speed_regulator",
    "winter_tires",
)
# The 13 request fields in their documented order.
REQUEST_FIELDS = (
    "model_key",
    "mileage",
    "engine_power",
    "fuel",
    "paint_color",
    "car_type",
) + FLAG_FIELDS

# Request-level reasons for rejection, in order of precedence.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

NULL_PAYLOAD = "null_payload"
MALFORMED_JSON = "malformed_json"
MISSING_INPUT = "missing_input"
INPUT_NOT_LIST = "input_not_list"
EMPTY_INPUT = "empty_input"
INVALID_RECORD = "invalid_record"
# Payload-level reasons by precedence; their 1-based position is the reason code.
ENVELOPE_REASONS = (NULL_PAYLOAD, MALFORMED_JSON, MISSING_INPUT, INPUT_NOT_LIST, EMPTY_INPUT)

_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_WHOLE_TEXT = r"^\s*[+-]?\d+\s*$"
_INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGRAL_KINDS + ("FLOAT", "DOUBLE")


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _field_check(x: Column, name: str) -> tuple[Column, Column]:
    """(coerced value, failure code or null) of one field, given its variant value ``x``.

    Each field reads the variant twice - its kind and its text - and every coercion derives
    from those two values.
    """
    kind = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    number_kind = _is_number_kind(kind)
    if name in TEXT_FIELDS:
        value = F.when(kind == "STRING", text)
    elif name in NUMBER_FIELDS:
        accepted = number_kind | ((kind == "STRING") & text.rlike(_DECIMAL_TEXT))
        value = F.when(accepted, F.trim(text).try_cast("double"))
    else:
        number = text.try_cast("double")
        value = (
            F.when(kind == "BOOLEAN", (text == "true").cast("int"))
            .when(kind.isin(*_INTEGRAL_KINDS), text.try_cast("int"))
            .when((kind == "STRING") & text.rlike(_WHOLE_TEXT), F.trim(text).try_cast("int"))
            .when(number_kind & (number == F.floor(number)), number.try_cast("int"))
        )
    failure = (
        F.when(x.isNull(), F.lit(f"{name}:missing"))
        .when(kind == "VOID", F.lit(f"{name}:null"))
        .when(value.isNull(), F.lit(f"{name}:type"))
    )
    return value, failure


def with_row_id(requests: DataFrame) -> DataFrame:
    """Tag every request row so that identical re-deliveries stay separate answers.

    The id is derived from the input split and the row's position in it, which a re-read of
    the same input reproduces.
    """
    return requests.withColumn("_row", F.monotonically_increasing_id())


def request_envelopes(requests: DataFrame) -> DataFrame:
    """Every request row with its payload checked as a whole.

    Adds ``_records`` (the ``input`` array as variants), ``n_records`` and ``envelope_reason``:
    null when the payload is an object whose ``input`` is a non-empty array, else the first
    of null_payload, malformed_json, missing_input, input_not_list, empty_input. A key that repeats
    in an object is valid JSON and its last value counts; this sets the session's
    ``REPEATED_KEYS_CONF``, without which Spark rejects such payloads.
    """
    # A parser stops at the end of the first document. So the payload is parsed as the first
    # element of an array whose second is its own hash: text after the document, or another
    # document, leaves the hash out of second place.
    requests.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    mark = F.xxhash64("payload")
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(","), mark, F.lit("]")))
    # Each step reads the column made by the one before, so every payload is parsed once.
    staged = (
        requests
        .withColumn("_pair", F.try_variant_get(parsed, "$", "array<variant>"))
        .withColumn(
            "_v",
            F.when(
                (F.size("_pair") == 2) & (F.try_variant_get(F.get("_pair", F.lit(1)), "$", "bigint") == mark),
                F.get("_pair", F.lit(0)),
            ),
        )
        .withColumn("_inp", F.variant_get(F.col("_v"), "$.input", "variant"))
        .withColumn("_records", F.try_variant_get(F.col("_inp"), "$", "array<variant>"))
    )
    reason = (
        F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
        .when(F.col("_v").isNull(), F.lit(MALFORMED_JSON))
        .when(F.col("_inp").isNull(), F.lit(MISSING_INPUT))
        .when(F.col("_records").isNull(), F.lit(INPUT_NOT_LIST))
        .when(F.size(F.col("_records")) == 0, F.lit(EMPTY_INPUT))
    )
    code = F.array_position(F.array(*[F.lit(r) for r in ENVELOPE_REASONS]), reason).cast("int")
    return staged.withColumns(
        {
            "n_records": F.coalesce(F.size("_records"), F.lit(0)).cast("int"),
            "envelope_reason": reason,
            "_envelope_code": code,
        }
    ).drop("_pair", "_v", "_inp")


def record_checks(envelopes: DataFrame, require_model_key: bool = True, keep_rejected: bool = False) -> DataFrame:
    """One row per record of every request with a non-empty input array: ``pos`` (0-based),
    the 13 coerced fields (null when invalid), the sorted ``reasons`` and ``record_valid``.

    With ``keep_rejected``, a request rejected as a whole keeps one row with a null ``pos``,
    so that one aggregate over the result sees every request.
    """
    required = [f for f in REQUEST_FIELDS if require_model_key or f != "model_key"]
    keep = [c for c in envelopes.columns if c not in ("_records", "payload")]
    # The outer explode keeps requests rejected as a whole (a null, non-array or empty input)
    # as one row with a null position. Dropping them by that position keeps the filter above
    # the explode; an inner explode would make the optimizer infer a filter on the parsed
    # input and push it down to the scan, parsing every payload there again.
    rows = envelopes.select(*keep, F.posexplode_outer("_records").alias("pos", "_rec"))
    if not keep_rejected:
        rows = rows.where(F.col("pos").isNotNull())
    raw = rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.variant_get(F.col("_rec"), f"$.{name}", "variant").alias(f"_x_{name}") for name in REQUEST_FIELDS],
    )
    values, failures = [], []
    for name in REQUEST_FIELDS:
        value, failure = _field_check(F.col(f"_x_{name}"), name)
        values.append(value.alias(name))
        if name in required:
            failures.append(failure)
    reasons = F.array_sort(F.array_compact(F.array(*failures)))
    checked = raw.select(*keep, "pos", *values, reasons.alias("reasons"))
    return checked.withColumn("record_valid", F.col("pos").isNotNull() & (F.size("reasons") == 0))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per record, in input order (``pos``), with fields coerced to their types."""
    rows = record_checks(request_envelopes(requests))
    return rows.select("request_id", "received_at", "pos", "n_records", *REQUEST_FIELDS)


def _by_request(records: DataFrame, *aggs: Column) -> DataFrame:
    """Fold records back into one row per request row (see the module notes on the shuffle).

    Adds ``reason``: the payload-level reason, else 'invalid_record' when any record fails,
    else null; and ``n_invalid_records`` (0 for payload-level rejections).
    """
    # An integer reason code keeps the aggregate buffer fixed-width (hash aggregation).
    grouped = records.groupBy("_row", "request_id", "received_at").agg(
        F.max("_envelope_code").alias("_code"),
        F.count_if(F.col("pos").isNotNull() & ~F.col("record_valid")).cast("int").alias("_n_invalid"),
        *aggs,
    )
    envelope = F.when(F.col("_code") > 0, F.element_at(F.array(*[F.lit(r) for r in ENVELOPE_REASONS]), F.col("_code")))
    return grouped.withColumns(
        {
            "reason": F.coalesce(envelope, F.when(F.col("_n_invalid") > 0, F.lit(INVALID_RECORD))),
            "n_invalid_records": F.when(F.col("_code").isNull(), F.col("_n_invalid")).otherwise(F.lit(0)),
        }
    ).drop("_code", "_n_invalid")


def validate_requests(requests: DataFrame, require_model_key: bool = True) -> DataFrame:
    """One row per record: valid or not, the sorted failures, and whether its whole request is valid."""
    records = record_checks(request_envelopes(with_row_id(requests)), require_model_key)
    grouped = _by_request(records, F.collect_list(F.struct("pos", "record_valid", "reasons")).alias("_recs"))
    return grouped.select(
        "request_id",
        "received_at",
        F.col("reason").isNull().alias("request_valid"),
        F.inline("_recs"),
    ).select("request_id", "received_at", "pos", "record_valid", "reasons", "request_valid")


def rejected_requests(requests: DataFrame, require_model_key: bool = True) -> DataFrame:
    """Quarantine table: one row per rejected request row with its reason."""
    env = request_envelopes(with_row_id(requests))
    judged = _by_request(record_checks(env, require_model_key, keep_rejected=True))
    return judged.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason", "n_invalid_records")


def valid_records(requests: DataFrame) -> DataFrame:
    """The 13 coerced fields of every record of every valid request."""
    records = record_checks(request_envelopes(with_row_id(requests)))
    grouped = _by_request(records, F.collect_list(F.struct(*REQUEST_FIELDS)).alias("_recs"))
    return grouped.where(F.col("reason").isNull()).select(F.inline("_recs"))


def request_traffic(requests: DataFrame) -> DataFrame:
    """Counts per hour of ``sent_at`` (UTC), channel and request id that add up over any batches.

    Returns (hour_start, channel, request_id, n_received, n_rejected, n_records); only the records
    of accepted requests count.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    tagged = with_row_id(requests.withColumn("hour_start", hour))
    records = record_checks(request_envelopes(tagged), keep_rejected=True)
    judged = _by_request(
        records, *[F.first(c).alias(c) for c in ("hour_start", "channel")], F.max("n_records").alias("_n")
    )
    accepted = F.col("reason").isNull()
    return judged.groupBy("hour_start", "channel", "request_id").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count_if(~accepted).alias("n_rejected"),
        F.coalesce(F.sum(F.when(accepted, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_records"),
    )


ANSWER_COLUMNS = ("request_id", "received_at", "status", "prediction", "reason", "response")
QUARANTINE_COLUMNS = ("request_id", "received_at", "reason", "n_invalid_records")


def judged_answers(requests: DataFrame, model: PipelineModel, require_model_key: bool = True) -> DataFrame:
    """One row per request row with ``ANSWER_COLUMNS`` and ``n_invalid_records``.

    Every record goes through the model - it fills missing values itself - and a request keeps
    its prices only when it is valid, so validity and prices come from one pass over the
    payloads and a single regrouping.
    """
    env = request_envelopes(with_row_id(requests))
    scored = model.transform(record_checks(env, require_model_key, keep_rejected=True))
    priced = F.when(F.col("pos").isNotNull(), F.struct("pos", "prediction"))
    grouped = _by_request(scored, F.sort_array(F.collect_list(priced)).alias("_scored"))
    ok = F.col("reason").isNull()
    out = grouped.select(
        "request_id",
        "received_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.transform("_scored", lambda s: s["prediction"])).alias("prediction"),
        "reason",
        "n_invalid_records",
    )
    return out.withColumn(
        "response",
        F.when(F.col("status") == "ok", F.to_json(F.struct(F.col("prediction").alias("prediction")))),
    )


def answer_requests(requests: DataFrame, model: PipelineModel, require_model_key: bool = True) -> DataFrame:
    """One answer per request row: status, prices in input order or the rejection reason, and
    the JSON response."""
    return judged_answers(requests, model, require_model_key).select(*ANSWER_COLUMNS)


def store_answers(requests: DataFrame, model: PipelineModel, responses_path: str, quarantine_path: str) -> None:
    """Judge and price every request once; write all answers, and the rejected requests beside them."""
    judged = judged_answers(requests, model).persist()
    judged.select(*ANSWER_COLUMNS).write.mode("overwrite").parquet(responses_path)
    rejected = judged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    judged.unpersist()


def predict_prices(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """One daily price per record of every valid request."""
    answers = answer_requests(requests, model).where(F.col("status") == "ok")
    return answers.select(
        "request_id", "received_at", F.posexplode("prediction").alias("pos", "prediction")
    ).withColumn("pos", F.col("pos").cast("int"))


def build_requests(cars: DataFrame, key: str = "car_id") -> DataFrame:
    """A one-record payload per distinct listing: numbers as floats, flags as 0/1, nulls as null."""
    record = F.struct(
        *[
            (
                F.col(f).cast("string")
                if f in TEXT_FIELDS
                else F.col(f).cast("double")
                if f in NUMBER_FIELDS
                else F.col(f).cast("int")
            ).alias(f)
            for f in REQUEST_FIELDS
        ]
    )
    payload = F.to_json(F.struct(F.array(record).alias("input")), {"ignoreNullFields": "false"})
    return cars.dropDuplicates([key]).select(key, payload.alias("payload"))


# Form limits of the pricing form: allowed ranges and category lists.
MILEAGE_RANGE = (0, 500000)
POWER_RANGE = (40, 600)
FUEL_VALUES = ("diesel", "petrol", "hybrid", "electric", "lpg", "other")
COLOR_VALUES = ("black", "white", "grey", "silver", "blue", "red", "brown", "green", "other")
CAR_TYPE_VALUES = ("sedan", "hatchback", "suv", "estate", "convertible", "van", "coupe", "other")


def check_feature_domains(
    cars: DataFrame,
    key: str = "car_id",
    mileage_range: tuple[float, float] = MILEAGE_RANGE,
    power_range: tuple[float, float] = POWER_RANGE,
    fuels: Sequence[str] = FUEL_VALUES,
    colors: Sequence[str] = COLOR_VALUES,
    car_types: Sequence[str] = CAR_TYPE_VALUES,
) -> DataFrame:
    """Advisory flags per distinct listing: is each attribute inside the form's limits?"""

    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    checks = {
        "mileage_ok": ok(F.col("mileage").between(*mileage_range)),
        "power_ok": ok(F.col("engine_power").between(*power_range)),
        "fuel_ok": ok(F.col("fuel").isin(*fuels)),
        "color_ok": ok(F.col("paint_color").isin(*colors)),
        "type_ok": ok(F.col("car_type").isin(*car_types)),
    }
    out = cars.dropDuplicates([key]).select(key, *[c.alias(n) for n, c in checks.items()])
    all_ok = F.col("mileage_ok")
    for n in list(checks)[1:]:
        all_ok = all_ok & F.col(n)
    return out.withColumn("all_ok", all_ok)


def score_listings(cars: DataFrame, model: PipelineModel, key: str = "car_id") -> DataFrame:
    """Price each distinct listing through the request path: payload, validation, model."""
    payloads = build_requests(cars, key).select(
        F.col(key).alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"), "payload"
    )
    # One record per payload, so record and request validity coincide and nothing regroups.
    # The model fills missing values itself; only valid listings keep their price.
    scored = model.transform(record_checks(request_envelopes(payloads)))
    return scored.select(
        F.col("request_id").alias(key),
        F.col("record_valid").alias("valid"),
        "reasons",
        F.when(F.col("record_valid"), F.col("prediction")).alias("prediction"),
    )


# Requests arriving later than this after they were sent count as late arrivals.
LATE_ARRIVAL_SECONDS = 3600


def request_latency_profile(requests: DataFrame, late_after_seconds: int = LATE_ARRIVAL_SECONDS) -> DataFrame:
    """Per channel: requests, the share arriving late, and arrival-lag percentiles.

    The lag is received_at - sent_at in seconds. Percentiles are values that occur, from one
    sketch per channel: exact for small channels, else within 0.01% of the rank.
    """
    lag = ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6).alias("lag_sec")
    late = F.count_if(F.col("lag_sec") > late_after_seconds)
    return (
        requests.select("channel", lag)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            late.alias("n_late"),
            (late / F.count(F.lit(1))).alias("late_share"),
            F.percentile_approx("lag_sec", 0.5).alias("p50_lag_sec"),
            F.percentile_approx("lag_sec", 0.95).alias("p95_lag_sec"),
            F.max("lag_sec").alias("max_lag_sec"),
        )
    )
