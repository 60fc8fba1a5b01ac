"""Days on which a bus's speed sensor began to read differently against GPS."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(values: Sequence[float], penalty: float) -> list[int]:
    """Where to cut ``values`` into runs so that squared differences from the runs' means plus ``penalty`` a cut are least.

    Returns the positions at which new runs start; ties go to fewer cuts, then
    to earlier ones.  Starts that can no longer be part of a best division are
    dropped as the days go by, so long histories stay cheap.
    """
    sums, squares = [0.0], [0.0]
    for v in values:
        sums.append(sums[-1] + v - values[0])
        squares.append(squares[-1] + (v - values[0]) ** 2)

    def spread(start: int, end: int) -> float:
        return max(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start), 0.0)

    best: list[tuple[float, list[int]]] = [(-penalty, [])]  # least cost up to each day, and its cuts
    starts = [0]
    for end in range(1, len(values) + 1):
        costs = [(best[s][0] + spread(s, end) + penalty, best[s][1] + [s] * (s > 0)) for s in starts]
        least = min(cost for cost, _ in costs)
        ties = [c for c in costs if c[0] <= least + 1e-12]
        best.append((least, min((cuts for _, cuts in ties), key=lambda cuts: (len(cuts), cuts))))
        starts = [s for s, (cost, _) in zip(starts, costs) if cost - penalty <= least + 1e-12] + [end]
    return best[-1][1]


def sensor_ratios(curated: DataFrame) -> DataFrame:
    """``bus_id, day, ratio``: the median of sensor speed over GPS speed; a second held by several logs counts once."""
    moving = curated.where("speed > 0 AND gps_speed > 0")
    seconds = moving.groupBy("bus_id", "datetime").agg(
        F.min_by(F.col("speed") / F.col("gps_speed"), F.struct("source_file", "shift_id")).alias("ratio"))
    return seconds.groupBy("bus_id", F.to_date("datetime").alias("day")).agg(F.median("ratio").alias("ratio"))


def change_points(ratios: DataFrame, penalty: float = 0.001) -> DataFrame:
    """``bus_id, changed_on, ratio_before, ratio_after``: one row per day on which a bus's ratio changed for longer."""
    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        cuts = best_cuts(days["ratio"].tolist(), penalty)
        edges = [0, *cuts, len(days)]
        means = [days["ratio"][a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"bus_id": days["bus_id"][:1].repeat(len(cuts)).to_numpy(), "changed_on": days["day"][cuts].to_numpy(),
                             "ratio_before": means[:-1], "ratio_after": means[1:]})

    return ratios.groupBy("bus_id").applyInPandas(
        cut, "bus_id int, changed_on date, ratio_before double, ratio_after double")
