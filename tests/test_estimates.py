"""Fused speed, sensor drift, adjusted risk and speed summaries against direct solutions."""

import datetime as dt
import os
import random
from itertools import combinations

import numpy as np
import pytest

from fleetspark.operators.drift import best_cuts, change_points, sensor_ratios
from fleetspark.operators.risk import adjusted_risks, driven_conditions
from fleetspark.plans.summaries import daily_summaries, speeds_between, store_summaries

T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


@pytest.mark.parametrize("seed", range(20))
def test_cuts_equal_trying_all(seed):
    rng = random.Random(seed)
    values = [round(rng.choice((1.0, 1.1, 1.3)) + rng.choice((0, 0, rng.gauss(0, 0.02))), 3) for _ in range(rng.randrange(1, 10))]

    def cost(cuts):
        runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
        return round(sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + 0.01 * len(cuts), 11), len(cuts), cuts

    everything = (c for n in range(len(values)) for c in combinations(range(1, len(values)), n))
    assert best_cuts(values, 0.01) == list(min(map(cost, everything))[2])


def test_change_points_of_two_buses(spark):
    ratios = {1: [1.0, 1.0, 1.2, 1.2], 2: [1.0, 1.0]}
    rows = [(bus, T0 + dt.timedelta(days=day, seconds=s), 20.0 * ratio * scale, 20.0, file, 1)
            for bus, days in ratios.items() for day, ratio in enumerate(days)
            for s, scale in enumerate((0.5, 1.0, 1.5)) for file in ("a", "b")]
    rows += [(2, T0 + dt.timedelta(days=5), 0.0, 20.0, "a", 1), (1, T0, 99.0, 20.0, "c", 1)]
    df = spark.createDataFrame(rows, "bus_id int, datetime timestamp_ntz, speed double, gps_speed double, source_file string, shift_id long")
    got = change_points(sensor_ratios(df)).collect()
    assert [(r.bus_id, r.changed_on) for r in got] == [(1, T0.date() + dt.timedelta(days=2))]
    assert got[0].ratio_before == pytest.approx(1.0) and got[0].ratio_after == pytest.approx(1.2)


def test_risks_solve_the_penalised_model(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(6000):
        operator, route = f"o{rng.integers(8)}", f"r{rng.integers(4)}"
        rate = 0.02 * (3 if operator == "o1" else 1) * (2 if route == "r2" else 1)
        rows.append((operator, route, f"d{rng.integers(2)}", int(rng.integers(6, 9)), bool(rng.random() < rate)))
    schema = "operator string, route string, utsdepot string, hour_of_the_day int, event boolean"
    got = {r.operator: r for r in adjusted_risks(driven_conditions(spark.createDataFrame(rows, schema))).collect()}
    names = sorted({("b",)} | {(i, r[i]) for r in rows for i in range(4)}, key=str)
    x = np.array([[n == ("b",) or (n != ("b",) and r[n[0]] == n[1]) for n in names] for r in rows], float)
    y, effects = np.array([r[4] for r in rows], float), np.zeros(len(names))
    penalty = np.array([n != ("b",) for n in names], float)
    effects[names.index(("b",))] = np.log(y.sum() / len(y) * 3600)
    for _ in range(50):
        mean = np.exp(x @ effects) / 3600
        effects += np.linalg.solve((x.T * mean) @ x + np.diag(penalty), x.T @ (y - mean) - penalty * effects)
    for operator, r in got.items():
        assert r.risk == pytest.approx(np.exp(effects[names.index((0, operator))]), rel=1e-8)
        assert r.events == sum(row[4] for row in rows if row[0] == operator)
    assert max(got, key=lambda o: got[o].risk) == "o1" and sum(np.log(r.risk) for r in got.values()) == pytest.approx(0, abs=1e-8)
    calm = spark.createDataFrame([(*r[:4], False) for r in rows[:50]], schema)
    assert {r.risk for r in adjusted_risks(driven_conditions(calm)).collect()} == {1.0}


def test_speed_summaries_join_days_and_replace_one(spark, scratch):
    rng = random.Random(5)
    rows = [(rng.choice(("A", "B")), T0 + dt.timedelta(days=rng.randrange(4), seconds=i), float(rng.randrange(60)), rng.randrange(300))
            for i in range(20000)]
    schema = "route string, datetime timestamp_ntz, speed double, bus_id int"
    table = os.path.join(scratch, "summaries")
    store_summaries(daily_summaries(spark.createDataFrame(rows, schema)), table)
    second = T0.date() + dt.timedelta(days=1)
    again = [(r, t, s / 2, b) for r, t, s, b in rows if t.date() == second]
    store_summaries(daily_summaries(spark.createDataFrame(again, schema)), table)
    rows = [r for r in rows if r[1].date() not in (second, T0.date() + dt.timedelta(days=3))] + again
    got = speeds_between(spark, table, "2024-04-24", "2024-04-26").collect()
    assert len(got) == 2
    for r in got:
        speeds = sorted(s for route, _, s, _ in rows if route == r.route and s > 0)
        buses = len({b for route, _, s, b in rows if route == r.route and s > 0})
        assert r.moving_rows == len(speeds) and abs(r.buses - buses) <= 0.05 * buses
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = sum(s < value for s in speeds) + 1, sum(s <= value for s in speeds)
            assert low - 0.01 * len(speeds) <= share * len(speeds) <= high + 0.01 * len(speeds)
