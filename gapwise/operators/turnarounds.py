"""What happens between two rentals of a car: late returns that hit the next one, and exported
delays and gaps checked against the booked and actual times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import parts_for, stored_step
from gapwise.functions.rental_exprs import RAW_DELAY, RAW_GAP, is_conflict, nan_to_null

PREVIOUS = "previous_ended_rental_id"


def next_rental_conflicts(rentals: DataFrame) -> DataFrame:
    """Each rental that follows another one, and whether that one's late return ran into it.

    The previous rental's delay is its largest recorded one, so a corrected, repeated rental
    does not multiply rows; a rental without a recorded delay counts as on time. Rows are dealt by
    rental before they are merged: few repeat, so merging them in the scan would only fill its memory.
    The number of parts follows the number of rows, which bounds what a task holds.
    """
    delays = rentals.select(F.col("rental_id").alias(PREVIOUS), nan_to_null(RAW_DELAY).alias("delay"))
    previous = delays.repartition(parts_for(rentals), PREVIOUS).groupBy(PREVIOUS).agg(
        F.max("delay").alias("previous_delay_min"), F.lit(True).alias("previous_found")
    )
    following = rentals.where(F.col(PREVIOUS).isNotNull()).select(
        "rental_id", PREVIOUS, "state", nan_to_null(RAW_GAP).alias("gap_min")
    )
    conflict = is_conflict("previous_delay_min", "gap_min")
    return following.join(previous, PREVIOUS, "left").select(
        "rental_id",
        PREVIOUS,
        "state",
        "gap_min",
        F.coalesce("previous_found", F.lit(False)).alias("previous_found"),
        "previous_delay_min",
        conflict.alias("is_conflict"),
        F.when(conflict, F.coalesce("previous_delay_min", F.lit(0.0)) - F.col("gap_min")).alias("overlap_min"),
    )


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 60_000_000


def _compared(stored: str, derived: str) -> Column:
    """How an exported figure compares with the derived one; under a minute apart is a match."""
    a, b = F.col(stored), F.col(derived)
    return (
        F.when(F.abs(a - b) < 1, "match")
        .when(a.isNotNull() & b.isNotNull(), "differs")
        .when(a.isNotNull(), "only_stored")
        .when(b.isNotNull(), "only_derived")
    )


def check_delay_export(rentals: DataFrame, times: DataFrame) -> DataFrame:
    """Every rental's exported delay and gap next to those derived from ``times``.

    ``times`` has one row per rental_id with planned_start_at, planned_end_at and returned_at.
    Only rentals that follow another one look up its end: rows without a previous rental would
    otherwise all meet in the task of the null key.
    """
    rows = rentals.select(
        "rental_id", PREVIOUS, nan_to_null(RAW_DELAY).alias("stored_delay_min"), nan_to_null(RAW_GAP).alias("stored_gap_min")
    )
    ends = times.select(F.col("rental_id").alias(PREVIOUS), F.col("planned_end_at").alias("previous_end_at"))
    following = rows.where(F.col(PREVIOUS).isNotNull()).join(ends, PREVIOUS, "left")
    others = rows.where(F.col(PREVIOUS).isNull())
    return (
        following.unionByName(others, allowMissingColumns=True)
        .join(times, "rental_id", "left")
        .withColumn("derived_delay_min", _minutes("planned_end_at", "returned_at"))
        .withColumn("derived_gap_min", _minutes("previous_end_at", "planned_start_at"))
        .select(
            "rental_id",
            "stored_delay_min",
            "derived_delay_min",
            _compared("stored_delay_min", "derived_delay_min").alias("delay_check"),
            "stored_gap_min",
            "derived_gap_min",
            _compared("stored_gap_min", "derived_gap_min").alias("gap_check"),
        )
    )


def late_return_chains(rentals: DataFrame) -> DataFrame:
    """Trace every rental hit by a late return back to the rental that started the chain of delays.

    Returns (rental_id, start_rental_id, start_delay_min, position), ``position`` being the number
    of steps back to the start. All three are null where the links run in a circle. Of repeated
    rentals the largest delay, smallest gap and largest previous id count.

    Each round doubles how far a rental looks back, so a chain of n rentals takes log2(n) rounds.
    """
    known = stored_step(
        rentals.groupBy("rental_id").agg(
            F.max(nan_to_null(RAW_DELAY)).alias("delay"), F.min(nan_to_null(RAW_GAP)).alias("gap"), F.max(PREVIOUS).alias(PREVIOUS)
        )
    )
    delays = known.select(F.col("rental_id").alias(PREVIOUS), F.col("delay").alias("previous_delay"))
    hit = (
        known.where(F.col(PREVIOUS).isNotNull() & F.col("gap").isNotNull())
        .join(delays, PREVIOUS)
        .where(is_conflict("previous_delay", "gap"))
        .select("rental_id", F.col(PREVIOUS).alias("back"), F.lit(1).cast("bigint").alias("position"))
    )
    # A link is done when it leads to a rental that is not hit itself.
    hits = hit.select(F.col("rental_id").alias("back"), F.lit(False).alias("done"))
    links = stored_step(hit.join(hits, "back", "left").withColumn("done", F.coalesce("done", F.lit(True))))
    n_done, before = links.where("done").count(), -1
    # Chains end at every distance up to the longest, so a round that ends none leaves only circles.
    while n_done != before:
        before = n_done
        further = links.select(
            F.col("rental_id").alias("back"), F.col("back").alias("_back"), F.col("position").alias("_steps"), F.col("done").alias("_done")
        )
        moved = links.where("NOT done").join(further, "back").select(
            "rental_id", F.col("_back").alias("back"), (F.col("position") + F.col("_steps")).alias("position"), F.col("_done").alias("done")
        )
        links = stored_step(links.where("done").unionByName(moved))
        n_done = links.where("done").count()
    starts = known.select(F.col("rental_id").alias("back"), "delay")
    traced = links.where("done").join(starts, "back").select("rental_id", "back", "delay", "position")
    circular = links.where("NOT done").select("rental_id")
    return traced.unionByName(circular, allowMissingColumns=True).select(
        "rental_id", F.col("back").alias("start_rental_id"), F.col("delay").alias("start_delay_min"), "position"
    )


# The previous rental of a car ended at most this long before.
LONGEST_TURNAROUND_MIN = 720


def rebuild_gaps(rentals: DataFrame, times: DataFrame) -> DataFrame:
    """Which rental came before each one on the same car, by booking times alone.

    Returns (rental_id, car_id, previous_rental_id, gap_min, is_conflict), one row per distinct
    rental and car. The previous rental ended as booked at or before this booked start, by 12 hours
    at most, and was not canceled; the latest such end counts, then the largest id. They collided if
    that car came back after this start.

    Bookings are compared inside slots of 12 hours, each holding the ends of its own and of the slot
    before, so a car with very many rentals is spread over many tasks. Each booking becomes one start
    and up to two ends, which are shuffled and sorted once.
    """
    booked = (
        rentals.select("rental_id", "car_id", F.coalesce(F.col("state") == "ended", F.lit(False)).alias("ended"))
        .repartition("rental_id")
        .groupBy("rental_id", "car_id")
        .agg(F.max("ended").alias("ended"))
        .join(times.select("rental_id", "planned_start_at", "planned_end_at", "returned_at"), "rental_id", "left")
        .withColumns({"start": F.unix_micros("planned_start_at"), "end": F.unix_micros("planned_end_at")})
    )
    longest = LONGEST_TURNAROUND_MIN * 60_000_000
    slot = lambda time: F.floor(F.col(time) / longest)

    def event(place: Column, at: str, is_start: bool, returned: Column) -> Column:
        return F.struct(
            place.alias("slot"), F.col(at).alias("at"), F.lit(is_start).alias("is_start"), returned.alias("returned")
        )

    # A booking without a start comes before every end wherever it is, so it finds none.
    start = event(F.coalesce(slot("start"), F.xxhash64("rental_id")), "start", True, F.lit(None).cast("bigint"))
    ends = [event(slot("end") + later, "end", False, F.unix_micros("returned_at")) for later in (0, 1)]
    is_end = F.col("ended") & F.col("end").isNotNull() & F.col("car_id").isNotNull()
    events = booked.select("rental_id", "car_id", F.inline(F.when(is_end, F.array(start, *ends)).otherwise(F.array(start))))
    so_far = (
        Window.partitionBy("car_id", "slot")
        .orderBy("at", "is_start", "rental_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_end = lambda end: F.last(F.when(~F.col("is_start"), end), ignorenulls=True).over(so_far)
    ending = F.struct("rental_id", F.col("at").alias("end"), "returned")
    # A booking that ends before it starts would find itself, so every end also knows the one before it.
    found = (
        events.withColumn("earlier", last_end(ending))
        .withColumn("latest", last_end(F.struct(ending.alias("ending"), "earlier")))
        .where("is_start")
        .withColumn(
            "previous",
            F.when(F.col("latest.ending.rental_id") == F.col("rental_id"), F.col("latest.earlier")).otherwise(F.col("latest.ending")),
        )
        .withColumn("previous", F.when(F.col("previous.end") >= F.col("at") - longest, F.col("previous")))
    )
    return found.select(
        "rental_id",
        "car_id",
        F.col("previous.rental_id").alias("previous_rental_id"),
        ((F.col("at") - F.col("previous.end")) / 60_000_000).alias("gap_min"),
        F.coalesce(F.col("previous.returned") > F.col("at"), F.lit(False)).alias("is_conflict"),
    )
