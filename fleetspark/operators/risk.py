"""Harsh event rates of operators, freed of the effects of where and when they drive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import stored

CONDITIONS = ("route", "utsdepot", "hour_of_the_day")
MOST_STEPS = 100
CLOSE = 1e-10


def driven_conditions(seconds: DataFrame) -> DataFrame:
    """One row per operator: the conditions driven in, each with its hours and events.

    ``seconds`` holds each driven second once: ``operator``, the ``CONDITIONS`` and ``event``.
    """
    counts = seconds.groupBy("operator", *CONDITIONS).agg(
        (F.count(F.lit(1)) / 3600).alias("hours"), F.count_if("event").alias("events"))
    return counts.groupBy("operator").agg(
        F.sum("hours").alias("driven_hours"), F.sum("events").alias("events"),
        F.collect_list(F.struct(*CONDITIONS, "hours", "events")).alias("cells"))


def own_effect(events: float, expected: float) -> float:
    """The effect ``a`` at which ``events = expected * exp(a) + a``: the most likely one under its penalty."""
    effect = 0.0
    for _ in range(MOST_STEPS):
        share = expected * np.exp(effect)
        step = np.clip((events - share - effect) / (share + 1), -2, 2)
        effect += step
        if abs(step) < 1e-14:
            break
    return effect


def adjusted_risks(driven: DataFrame) -> DataFrame:
    """``operator, driven_hours, events, events_per_hour, risk`` from :func:`driven_conditions`.

    Events are taken as Poisson counts whose rate is a product of a common
    rate and one effect each of the operator, route, depot and hour; squared
    effects are penalised.  ``risk`` is the operator's effect: 1 is average.

    An operator's effect follows from the common ones, so only the latter
    (one per route, depot and hour) are searched, by Newton's method.  Every
    step is one pass over the operators, whose sums meet on the Spark driver;
    the operators themselves stay distributed, however many there are.
    """
    driven = stored(driven)
    cells = driven.select(F.explode("cells").alias("c")).select("c.*")
    levels = {name: {row[0]: i for i, row in enumerate(cells.select(name).distinct().collect())} for name in CONDITIONS}
    offsets = np.cumsum([1, *map(len, levels.values())])
    hours, events = cells.agg(F.sum("hours"), F.sum("events")).first()
    answer = "operator string, driven_hours double, events long, events_per_hour double, risk double"
    rate = F.col("events") / F.col("driven_hours")
    if not events:
        return driven.select("operator", "driven_hours", "events", rate.alias("events_per_hour"), F.lit(1.0).alias("risk"))

    def judged(row, effects: np.ndarray) -> tuple:
        """An operator's effect, and what its cells say: their effects' places, expected events and events."""
        places = np.array([[0, *(o + levels[n][c[n]] for o, n in zip(offsets, CONDITIONS))] for c in row.cells])
        count = np.array([c["events"] for c in row.cells], float)
        expected = np.array([c["hours"] for c in row.cells]) * np.exp(effects[places].sum(1))
        effect = own_effect(count.sum(), expected.sum())
        return effect, places, expected * np.exp(effect), count

    def sums(effects: np.ndarray):
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            size, value = len(effects), 0.0
            slope, curve = np.zeros(size), np.zeros((size, size))
            for row in (r for batch in batches for r in batch.itertuples()):
                effect, places, expected, count = judged(row, effects)
                value += (count * (effects[places].sum(1) + effect) - expected).sum() - effect ** 2 / 2
                own = np.zeros(size)
                np.add.at(own, places, expected[:, None])
                np.add.at(slope, places, (count - expected)[:, None])
                np.add.at(curve, (places[:, :, None], places[:, None, :]), expected[:, None, None])
                curve -= np.outer(own, own) / (1 + expected.sum())
            yield pd.DataFrame({"value": [value], "slope": [slope.tobytes()], "curve": [curve.tobytes()]})

        parts = driven.mapInPandas(add_up, "value double, slope binary, curve binary").collect()
        penalty = np.append(0.0, effects[1:])
        slope = sum(np.frombuffer(p.slope) for p in parts) - penalty
        curve = sum(np.frombuffer(p.curve) for p in parts).reshape(len(effects), -1) + np.diag(np.append(0.0, np.ones(len(effects) - 1)))
        return sum(p.value for p in parts) - penalty @ penalty / 2, slope, curve

    effects = np.zeros(offsets[-1])
    effects[0] = np.log(events / hours)
    value, slope, curve = sums(effects)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curve, slope)
        while abs(step).max() > CLOSE:
            new_value, new_slope, new_curve = sums(effects + step)
            if new_value >= value - 1e-9 * abs(value):
                break
            step = step / 2
        effects = effects + step
        if abs(step).max() <= CLOSE:
            break
        value, slope, curve = new_value, new_slope, new_curve

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            risk = [np.exp(judged(row, effects)[0]) for row in batch.itertuples()]
            yield batch[["operator", "driven_hours", "events"]].assign(
                events_per_hour=batch["events"] / batch["driven_hours"], risk=risk)

    return driven.mapInPandas(answers, answer)
