"""Clusters of events and near buses against comparing all pairs."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest
from fleetspark.operators.components import linked_groups
from fleetspark.operators.places import event_clusters, near_buses

T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


def distance(a, b):
    d = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371008.8 * asin(sqrt(d))


def test_linked_groups(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, 3), (3, 5), (9, 5), (7, 7)]
    got = dict(linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 20 for i in range(20, 61)}, 3: 3, 5: 3, 9: 3, 7: 7}


def clusters(events, radius, least):
    """Density clusters by comparing all pairs: the sets of (ts, bus)."""
    near = {a: [b for b in events if distance(events[a], events[b]) <= radius] for a in events}
    dense = {a for a in events if len(near[a]) >= least}
    group = {a: a for a in dense}
    for _ in dense:
        for a in dense:
            group[a] = min(group[b] for b in near[a] if b in dense)
    for a in set(events) - dense:
        if there := [b for b in near[a] if b in dense]:
            group[a] = group[min(there, key=lambda b: (distance(events[a], events[b]), b))]
    return {frozenset(b for b in group if group[b] == g) for g in set(group.values())}


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(160):
        lat, long = (rng.choice((0.0, 0.002, 0.004)) + rng.gauss(0, 0.0004) for _ in range(2))
        rows.append(("f", 1, T0 + dt.timedelta(seconds=i // 2), i % 7, str(i % 3), 40.7 + lat, -73.9 + long,
                     rng.choice(("Harsh Braking", "Harsh Acceleration"))))
    events = {(r[2], r[3]): r[5:7] for r in rows}
    again = [("g", *row[1:5], 0.0, 0.0, row[7]) for row in rows[:30]]  # logs sent again change nothing
    df = spark.createDataFrame(rows + again, "source_file string, shift_id long, ts timestamp_ntz, bus_id int, "
                                             "operator string, lat double, long double, event string")
    got = event_clusters(df, 60.0, 4).collect()
    expected = clusters(events, 60.0, 4)
    kind = {(r[2], r[3]): r[7] for r in rows}
    assert len(expected) > 1
    assert sorted(tuple(r)[:6] for r in got) == sorted(
        (*min(c), len(c), sum(kind[e] == "Harsh Acceleration" for e in c), sum(kind[e] == "Harsh Braking" for e in c),
         len({b for _, b in c})) for c in expected)
    for r in got:
        c = next(c for c in expected if min(c) == (r.first_ts, r.first_bus_id))
        assert r.lat == pytest.approx(sum(events[e][0] for e in c) / len(c))


def test_near_buses_equal_comparing_all_pairs(spark):
    rng = random.Random(9)
    place = lambda: (40.7 + rng.uniform(0, 0.003), -73.9 + rng.uniform(0, 0.003))
    seen = [(rng.choice((1, 2, 3, None)), T0 + dt.timedelta(seconds=rng.randrange(60)), *place()) for _ in range(400)]
    asked = [("f", i, T0 + dt.timedelta(seconds=rng.randrange(60)), rng.choice((1, 2)), "e", *place()) for i in range(25)]
    for radius, seconds in ((100.0, 5), (250.0, 0)):
        got = near_buses(
            spark.createDataFrame(asked, "source_file string, shift_id long, ts timestamp_ntz, bus long, event string, "
                                         "lat double, long double"),
            spark.createDataFrame(seen + [(3, T0, None, 1.0)], "bus long, ts timestamp_ntz, lat double, long double"),
            radius, seconds).collect()
        expected = {}
        for _, shift, ts, bus, _, *here in asked:
            for other, at, *there in seen:
                if other not in (None, bus) and abs((at - ts).total_seconds()) <= seconds and distance(here, there) <= radius:
                    expected.setdefault((shift, other), []).append((distance(here, there), at))
        assert {(r.shift_id, r.near_bus_id): r.near_ts for r in got} == {k: min(v)[1] for k, v in expected.items()}
        assert len(got) == len(expected) > 5
