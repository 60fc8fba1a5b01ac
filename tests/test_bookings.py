"""Double bookings against a statement that judges every piece of time by itself."""

import datetime as dt
import random

import duckdb

from fleetspark.operators.bookings import DOUBLE_BOOKINGS_SQL, double_bookings

T0 = dt.datetime(2024, 4, 24, 10, 0, 0)


def test_double_bookings(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        start = rng.randrange(0, 3000, 5)
        rows.append((rng.choice(("1", "2", "01", None)), rng.choice((1, 2, 3, 4, 5, None)), T0 + dt.timedelta(minutes=start),
                     rng.choice((None, T0 + dt.timedelta(minutes=start + rng.randrange(-10, 120, 5))))))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "operator string, bus_id int, po timestamp_ntz, pi timestamp_ntz")
    shifts = df.distinct().toPandas()
    expected = duckdb.connect().execute("SET TimeZone='UTC'").sql(DOUBLE_BOOKINGS_SQL).fetchall() if len(shifts) else []
    assert len(expected) > 10 and sorted(tuple(r) for r in double_bookings(df).collect()) == sorted(expected)


def test_handovers_and_one_bus_are_no_clash(spark):
    def at(hour):
        return T0 + dt.timedelta(hours=hour)

    rows = [("1", 1, at(0), at(2)), ("1", 1, at(1), at(3)), ("1", 2, at(3), at(5)),  # one bus, then a handover
            ("2", 1, at(0), at(4)), ("2", 2, at(1), at(2)), ("2", 3, at(2), at(3)), ("2", 1, at(2), at(9))]
    df = spark.createDataFrame(rows, "operator string, bus_id int, po timestamp_ntz, pi timestamp_ntz")
    assert [tuple(r) for r in double_bookings(df).collect()] == [("2", at(1), at(3), [1, 2, 3], 2)]
