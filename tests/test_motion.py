"""Kinematics, geodesic speeds, harsh flags and onsets."""

import math
from dataclasses import replace

import numpy as np
from fleetspark.config import CURRENT
from fleetspark.functions.geo import vincenty_m_arrays
from fleetspark.operators import motion
from helpers import trace


def test_kinematics_example(spark):
    out = motion.kinematics(trace(spark, [10, 17])).orderBy("ts").collect()
    assert (out[0].acceleration, out[0].g_force, out[0].g_force_g) == (0.0, 0.0, 0.0)
    assert (out[1].acceleration, out[1].g_force, out[1].g_force_g) == (7.0, 3.129272222, 0.318987994)


def test_speed_to_mph(spark):
    df = spark.createDataFrame([(22.0,)], "speed double")
    assert motion.speed_to_mph(df).first().speed_mph == 15.0


def test_haversine_example(spark):
    df = trace(spark, [5, 5], lats=[40.0, 40.0001], longs=[-73.9, -73.9])
    out = motion.haversine_speed(df).orderBy("ts").collect()
    assert out[0].haversine == 0.0
    assert abs(out[1].haversine - 24.874) < 0.01


def test_vincenty_matches_known_distance():
    # Flinders Peak to Buninyong, Vincenty (1975): 54972.271 m
    d = vincenty_m_arrays(np.array([-37.95103341667]), np.array([144.42486788889]),
                          np.array([-37.65282113889]), np.array([143.92649552778]))
    assert abs(d[0] - 54972.271) < 0.01
    same = vincenty_m_arrays(np.array([40.0]), np.array([-73.0]), np.array([40.0]), np.array([-73.0]))
    assert same[0] == 0.0
    anti = vincenty_m_arrays(np.array([0.0]), np.array([0.0]), np.array([0.5]), np.array([179.7]))
    assert math.isnan(anti[0])


def test_harsh_flags_and_onsets(spark):
    df = trace(spark, [20] * 3, extra={"gps_speed": [20.0] * 3, "g_force_g": [0.32, 0.5, -0.5],
                                       "gps_g_force_g": [0.30, 0.31, -0.41]})
    df = motion.harsh_braking(motion.harsh_acceleration(df))
    got = [(r.harsh_acceleration, r.harsh_braking) for r in df.orderBy("ts").collect()]
    assert got == [(False, False), (True, False), (False, True)]
    stop = trace(spark, [0.0], extra={"gps_speed": [0.0], "g_force_g": [-0.7], "gps_g_force_g": [-0.7]})
    assert not motion.harsh_braking(stop).first().harsh_braking


def test_onsets(spark):
    def run(flags):
        n = len(flags)
        df = trace(spark, [1] * n, extra={"harsh_acceleration": flags, "harsh_braking": [False] * n})
        return [r.harsh_acceleration_unique for r in motion.event_onsets(df).orderBy("ts").collect()]

    assert run([False, True, True, False, True]) == [False, True, False, False, True]
    assert run([True, True, True]) == [False, True, False]


def test_speed_cap(spark):
    df = spark.createDataFrame([(b, 50.0) for b in (1526, 1527, 2716, 2717)], "bus_id int, speed_mph double")
    assert sorted(r.bus_id for r in motion.speed_cap(df).collect()) == [1527, 2716]


def test_measure_first_row_zero(spark):
    out = motion.measure(trace(spark, [10, 20, 30])).orderBy("ts").collect()
    assert out[0].gps_speed == 0.0 and out[0].vincenty == 0.0 and out[0].gps_acceleration == 0.0
    assert out[1].gps_speed > 0


def test_fused_measure_equals_stepwise(spark):
    df = trace(spark, [0, 5, 12, 20, 20, 8, 0, 3], lats=[40.0, 40.0, 40.0001, 40.0003, 40.0006, 40.0008, 40.0008, 40.0009])
    a, b = motion.measure(df), motion.measure_stepwise(df)
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_rules_for_the_speed_sensor_alone(spark):
    rules = replace(CURRENT, gps_must_agree=False, accel_g=0.15, brake_g=-0.2, brake_min_mph=CURRENT.accel_min_mph)
    df = trace(spark, [20, 20, 6], extra={"gps_speed": [0.0] * 3, "g_force_g": [0.2, -0.3, -0.3], "gps_g_force_g": [0.0] * 3})
    got = motion.harsh_braking(motion.harsh_acceleration(df, rules), rules).orderBy("ts").collect()
    assert [(r.harsh_acceleration, r.harsh_braking) for r in got] == [(True, False), (False, True), (False, False)]
