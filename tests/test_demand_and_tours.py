"""Hourly demand against a direct least-squares solution, and tours against a plain loop."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np

from tripweave.operators.tours import vehicle_tours
from tripweave.plans.demand_jobs import fit_demand, hourly_pickups, with_earlier_counts, zone_demand_forecast

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
LEGS = ("leg_id long, vehicle_id long, origin_place long, dest_place long, depart_at timestamp, arrive_at timestamp, "
        "distance_km double, fare double")


def test_coefficients_equal_a_direct_solution(spark):
    draw = random.Random(2)
    hours = 60
    trips = [(START + timedelta(hours=draw.randrange(-3, hours + 3), minutes=draw.randrange(60)), draw.choice([1, 1, 1, 2, 9, None]))
             for _ in range(900)]
    df = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp, PULocationID int")
    zones = spark.createDataFrame([(1,), (2,), (3,)], "zone int")
    end = START + timedelta(hours=hours)
    series, inputs = with_earlier_counts(hourly_pickups(df, zones, START, end), (1, 5))
    counted = Counter((zone, (at - START) // timedelta(hours=1)) for at, zone in trips)
    want = {(z, h): counted[z, h] for z in (1, 2, 3) for h in range(hours)}
    found = {(r["zone"], (r["hour"].astimezone(timezone.utc) - START) // timedelta(hours=1)): r["pickups"] for r in series.collect()}
    assert found == want
    model = fit_demand(series.dropna(subset=inputs), inputs)
    rows = [(1, want[z, h - 1], want[z, h - 5], want[z, h]) for z in (1, 2, 3) for h in range(5, hours)]
    *x, y = map(np.array, zip(*rows))
    direct = np.linalg.lstsq(np.column_stack(x), y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients], direct)


def test_every_zone_gets_a_week(spark, tiny):
    found = zone_demand_forecast(spark, tiny)
    assert found.groupBy("LocationID").count().select("count").distinct().collect() == [(168,)]
    assert found.where("forecast is null").count() == 0 and found.select("LocationID").distinct().count() == 265


def slow_tours(legs):
    tours, before = [], {}
    for leg in sorted(legs, key=lambda r: (r[1], r[4], r[0])):
        leg_id, vehicle, origin, dest, depart, arrive, km, fare = leg
        came_from = before.get(vehicle)
        if came_from is None or came_from != origin:
            tours.append([leg_id, vehicle, 0, origin, depart, None, None, [], [], came_from])
        tour = tours[-1]
        tour[2] += 1
        tour[5:7] = dest, arrive
        tour[7] += [km] * (km is not None)
        tour[8] += [fare] * (fare is not None)
        before[vehicle] = dest
    return {tuple((sum(v) if v else None) if isinstance(v, list) else v for v in tour) for tour in tours}


def test_tours_equal_a_plain_loop(spark):
    draw = random.Random(6)
    start = datetime(2024, 1, 1)
    legs = []
    for i in range(1_500):
        at = start + timedelta(minutes=draw.randrange(600))
        dest = draw.choice([1, 2, 3, None])
        legs.append((i, 1 if i % 3 else draw.randrange(2, 40), draw.choice([1, 2, 3]), dest, at, dest and at + timedelta(minutes=9),
                     dest and float(draw.randrange(9)), draw.choice([None, 4.0])))
    draw.shuffle(legs)
    found = vehicle_tours(spark.createDataFrame(legs, LEGS).repartition(5)).collect()
    assert {tuple(r) for r in found} == slow_tours(legs) and len(found) == len(slow_tours(legs))
    assert vehicle_tours(spark.createDataFrame([], LEGS)).collect() == []
