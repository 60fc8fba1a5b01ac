"""Fault cleaners against the hand-traced cases and against sequential models of their rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetspark.operators import cleaning
from helpers import kept_positions, trace


def dropped(df_in, df_out):
    return sorted(set(kept_positions(df_in)) - set(kept_positions(df_out)))


# Row classes of the false-zero cleaner realised as (speed, lat, long) steps.
def build_classes(spark, classes):
    speeds, lats, lat = [], [], 40.0
    for i, c in enumerate(classes):
        if c == "M":
            speeds.append(5.0)
        else:
            speeds.append(0.0)
            if c == "J":
                lat += 0.001
            elif c == "d":
                lat += 0.00005
        lats.append(lat)
    return trace(spark, speeds, lats=lats)


def false_zero_model(classes):
    """The cleaner's state machine, row by row (CLEAR / ARMED / OPEN)."""
    state, opened, drop = "CLEAR", None, set()
    for i, c in enumerate(classes):
        if state == "CLEAR":
            if c == "J":
                state, opened = "OPEN", i
            elif c == "d":
                state = "ARMED"
        elif state == "ARMED":
            if c != "M":
                state, opened = "OPEN", i
        elif state == "OPEN":
            if c == "M":
                drop.update(range(opened, i))
                state = "CLEAR"
    return sorted(drop)


def test_false_zeros_examples(spark):
    for classes, expected in [("MJzM", [1, 2]), ("MdzzM", [2, 3]), ("MdMzzzM", [3, 4, 5]),
                              ("MdMdMzM", [3]), ("MJz", [])]:
        df = build_classes(spark, classes)
        assert dropped(df, cleaning.drop_false_zeros(df)) == expected, classes


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet="MJdz", min_size=1, max_size=12))
def test_false_zeros_match_state_machine(spark, body):
    classes = "M" + body  # row 0 is M or z; start moving
    df = build_classes(spark, classes)
    assert dropped(df, cleaning.drop_false_zeros(df)) == false_zero_model(classes)


def test_short_zeros_examples(spark):
    for speeds, expected in [([5, 5, 0, 0, 5], [2, 3]), ([5, 5, 0, 0, 0, 5], []), ([5, 0, 5], [])]:
        df = trace(spark, speeds)
        assert dropped(df, cleaning.drop_short_zeros(df)) == expected, speeds


def spike_model(speeds, eligible, delta=3, span=3):
    """The rule as a state machine: an eligible jump opens; the next jump within ``span`` closes
    (dropping the opener up to the closer) and cannot open itself."""
    jumps = [i for i in range(2, len(speeds)) if abs(speeds[i] - speeds[i - 1]) >= delta]
    drop, open_at = set(), None
    for j in jumps:
        if open_at is not None and j - open_at <= span:
            drop.update(range(open_at, j))
            open_at = None
            continue
        open_at = j if eligible[j] else None
    return sorted(drop)


def test_spikes_examples(spark):
    cases = [([10, 10, 20, 10, 10], [2]), ([10, 20, 10, 10], []), ([10, 10, 20, 20, 20, 10], [2, 3, 4]),
             ([10, 10, 20, 20, 20, 20, 10], []), ([0, 0, 4, 8, 12, 16], [2, 4])]
    for speeds, expected in cases:
        df = trace(spark, speeds)
        assert dropped(df, cleaning.drop_speed_spikes(df, gated=False)) == expected, speeds
        flagged = trace(spark, speeds, extra={"harsh_acceleration": [False] * len(speeds),
                                               "harsh_braking": [False] * len(speeds)})
        assert dropped(flagged, cleaning.drop_speed_spikes(flagged, gated=True)) == [], speeds


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([0, 2, 5, 10, 20]), st.booleans()), min_size=1, max_size=12))
def test_spikes_match_sequential_model(spark, rows):
    speeds = [s for s, _ in rows]
    flags = [f for _, f in rows]
    df = trace(spark, speeds, extra={"harsh_acceleration": flags, "harsh_braking": [False] * len(rows)})
    assert dropped(df, cleaning.drop_speed_spikes(df, gated=True)) == spike_model(speeds, flags)
    assert dropped(df, cleaning.drop_speed_spikes(df, gated=False)) == spike_model(speeds, [True] * len(rows))


def test_stale_fixes(spark):
    a, b = 40.0, 41.0
    for lats, expected in [([a, a, b], [1]), ([a, a, a, b], []), ([b, a, a], [])]:
        df = trace(spark, [5] * len(lats), lats=lats)
        assert dropped(df, cleaning.drop_stale_fixes(df)) == expected, lats


def test_gps_outliers(spark):
    def run(speeds, gps):
        n = len(speeds)
        df = trace(spark, speeds, extra={"gps_speed": [float(g) for g in gps], "harsh_acceleration": [True] * n,
                                         "harsh_braking": [False] * n})
        return dropped(df, cleaning.drop_gps_outliers(df))

    assert 1 in run([10, 10, 10], [10, 18, 10])
    assert run([30, 30, 30], [5, 30, 5]) == [1]
    assert run([30, 30, 30], [10, 30, 10]) == []


def test_gps_outliers_at_braking_only(spark):
    extra = {"gps_speed": [5.0, 30.0, 5.0, 30.0, 5.0, 90.0], "harsh_acceleration": [True] * 6,
             "harsh_braking": [False, False, False, True, False, True]}
    df = trace(spark, [30] * 6, extra=extra)
    assert dropped(df, cleaning.drop_gps_outliers(df, braking_only=True)) == [3]


def test_cleaners_sort_a_trace_once(spark, capsys):
    for cleaner in (cleaning.drop_false_zeros, cleaning.drop_speed_spikes):
        cleaner(trace(spark, [5.0] * 4)).explain()
        assert capsys.readouterr().out.count("Sort [") == 1
