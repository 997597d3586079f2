"""Delay chains, rebuilt gaps and curated rentals against plain-Python readings of their rules."""

import datetime as dt
import math
import random
import re

import pytest

from gapwise import config
from gapwise.operators import curation, turnarounds

SCHEMA = (
    "rental_id bigint, car_id bigint, checkin_type string, state string, delay_at_checkout_in_minutes double, "
    "previous_ended_rental_id bigint, time_delta_with_previous_rental_in_minutes double, rental_price double"
)


def _known(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def _row(rental_id, previous=None, delay=None, gap=None, car=1, checkin="mobile", state="ended", price=10.0):
    return (rental_id, car, checkin, state, delay, previous, gap, price)


def _chains(rows):
    of = {}
    for r in rows:
        of.setdefault(r[0], []).append(r)
    delay = {i: max(_known([r[4] for r in rs]), default=None) for i, rs in of.items()}
    gap = {i: min(_known([r[6] for r in rs]), default=None) for i, rs in of.items()}
    previous = {i: max(_known([r[5] for r in rs]), default=None) for i, rs in of.items()}
    hit = {i for i in of if previous[i] in of and gap[i] is not None and (delay[previous[i]] or 0) > gap[i]}
    for i in hit:
        at, steps, seen = i, 0, set()
        while at in hit and at not in seen:
            seen.add(at)
            at, steps = previous[at], steps + 1
        yield (i, None, None, None) if at in hit else (i, at, delay[at], steps)


def test_chains_of_any_length(spark):
    drawn = random.Random(4)
    rows = [_row(0, None, 90.0)] + [_row(i, i - 1, 90.0, 30.0) for i in range(1, 300)]  # one long chain
    rows += [_row(i, 1000 + (i - 999) % 5, 60.0, 0.0) for i in range(1000, 1005)]  # a circle
    rows += [_row(1010, 1001, 5.0, 0.0), _row(1011, 9999, 5.0, 0.0), _row(1012, 1011, None, -5.0), _row(1013, 1012, 1.0, -1.0)]
    for i in range(2000, 2400):
        previous = drawn.choice([None, drawn.randrange(1990, 2400)])
        rows += [_row(i, previous, drawn.choice([None, math.nan, 0.0, 40.0, 80.0]), drawn.choice([None, math.nan, 0.0, 30.0, 60.0]))
                 for _ in range(drawn.choice([1, 1, 2]))]
    found = turnarounds.late_return_chains(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_chains(rows), key=repr)
    assert turnarounds.late_return_chains(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rebuilt_gaps(spark):
    drawn, day = random.Random(8), dt.datetime(2026, 1, 1)
    half_hours = lambda n: day + dt.timedelta(minutes=30 * n)
    rows, times = [], []
    for i in range(400):
        rows += [_row(i, car=c, state=drawn.choice(["ended", "ended", "canceled"])) for c in drawn.choices([1, 2, 3], k=drawn.choice([1, 1, 2]))]
        start = drawn.choice([None, *range(150)])
        end = None if start is None else start + drawn.randrange(-1, 20)
        back = None if end is None else drawn.choice([None, half_hours(end) + dt.timedelta(minutes=drawn.randrange(-90, 90))])
        if i % 50:
            times.append((i, None if start is None else half_hours(start), None if end is None else half_hours(end), back))
    of = {t[0]: t[1:] for t in times}
    expected = []
    for i, car in sorted({(r[0], r[1]) for r in rows}):
        start = of.get(i, (None,))[0]
        ended = {r[0] for r in rows if r[1] == car and r[3] == "ended" and r[0] != i and of.get(r[0], (None, None))[1]}
        before = [(of[p][1], p) for p in ended if start and dt.timedelta(0) <= start - of[p][1] <= dt.timedelta(hours=12)]
        if not before:
            expected.append((i, car, None, None, False))
            continue
        end, previous = max(before)
        back = of[previous][2]
        expected.append((i, car, previous, (start - end).total_seconds() / 60, back is not None and back > start))
    found = turnarounds.rebuild_gaps(
        spark.createDataFrame(rows, SCHEMA).repartition(5),
        spark.createDataFrame(times, "rental_id bigint, planned_start_at timestamp, planned_end_at timestamp, returned_at timestamp"),
    )
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(row[4] for row in expected) > 20


def test_curated_rentals(spark):
    rows = [
        _row(1, delay=5.0, checkin=" Connect "), _row(1, delay=9.0, checkin="connect"), _row(1, delay=math.nan, checkin="CONNECT"),
        _row(2, price=1.0), _row(2, price=2.0), _row(2, price=2.0),
        _row(3, checkin="   ", price=math.nan), _row(3, checkin=None, price=None),
        _row(4, previous=77, state=" ended"),
        _row(5, gap=1.0), _row(5, gap=None),
    ]
    rentals = spark.createDataFrame(rows, SCHEMA)
    judged = curation.judge_rentals(rentals).persist()
    kept = {r.rental_id: r for r in judged.where("is_consistent").collect()}
    assert set(kept) == {1, 3, 4}
    assert (kept[1].checkin_type, kept[1].delay_at_checkout_in_minutes, kept[1].n_rows) == ("connect", 9.0, 3)
    assert (kept[3].checkin_type, kept[3].rental_price, kept[3].delay_at_checkout_in_minutes) == (None, None, None)
    assert (kept[4].state, kept[4].previous_ended_rental_id) == (" ended", 77)
    aside = [r.rental_id for r in curation.contradictory_rows(rentals, judged).collect()]
    assert sorted(aside) == [2, 2, 2, 5, 5] and len(aside) + sum(r.n_rows for r in kept.values()) == len(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_chains_of_whole_tables(spark, data_root, name):
    rentals = spark.read.parquet(f"{data_root}/{name}/rental_delays.parquet").select(*[c.split()[0] for c in SCHEMA.split(", ")])
    found = turnarounds.late_return_chains(rentals).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_chains([tuple(r) for r in rentals.collect()]), key=repr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rebuilding_gaps_shuffles_bookings_by_car_once(spark):
    rentals = spark.createDataFrame([_row(i, car=i % 3) for i in range(20)], SCHEMA)
    day = dt.datetime(2026, 1, 1)
    times = spark.createDataFrame(
        [(i, day, day, day) for i in range(20)],
        "rental_id bigint, planned_start_at timestamp, planned_end_at timestamp, returned_at timestamp",
    )
    assert _plan(turnarounds.rebuild_gaps(rentals, times)).count("Exchange hashpartitioning(car_id") == 1


def test_rentals_are_dealt_into_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(config, "ROWS_A_PART", 10)
    rentals = spark.createDataFrame([_row(i, i - 1) for i in range(995)], SCHEMA)
    dealt = r"Exchange hashpartitioning\(previous_ended_rental_id#\d+L?, (\d+)\)"
    assert re.findall(dealt, _plan(turnarounds.next_rental_conflicts(rentals))) == ["100"] * 2
