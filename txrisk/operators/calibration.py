"""Scores mapped to the fraud share observed at them: isotonic regression.

The best non-decreasing fit pools neighbouring scores until the fraud share grows
from pool to pool.  Pools can be made range by range and pooled again afterwards,
with the same result.  As shares grow and are ratios of whole numbers, a run with n
observations and f frauds has at most about 3 (n f)^(1/3) pools, however many
distinct scores it has; that bounds what one task merges and what all tasks receive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.metrics import score_counts

_POOLS = "run_id string, low double, observations long, frauds long"


def pooled(parts: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Pools (lowest score, observations, frauds) of ascending parts, their shares growing."""
    pools: list[tuple[float, int, int]] = []
    for low, n, frauds in parts:
        low, n, frauds = float(low), int(n), int(frauds)
        while pools and pools[-1][2] * n >= frauds * pools[-1][1]:
            low, earlier_n, earlier_frauds = pools.pop()
            n, frauds = n + earlier_n, frauds + earlier_frauds
        pools.append((low, n, frauds))
    return pools


def _pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools of each run within one range of scores, which arrives in order."""
    pools: dict[str, list] = {}
    for batch in batches:
        for run, part in batch.groupby("run_id", sort=False):
            columns = (part[c] for c in ("score", "observations", "frauds"))
            pools[run] = pooled([*pools.get(run, []), *zip(*columns)])
    for run, found in pools.items():
        yield pd.DataFrame([(run, *pool) for pool in found], columns=["run_id", "low", "observations", "frauds"])


def _pool_runs(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values("low")
    found = pooled(zip(parts["low"], parts["observations"], parts["frauds"]))
    return pd.DataFrame([(parts["run_id"].iloc[0], *pool) for pool in found], columns=parts.columns)


def calibrate_scores(obs: DataFrame) -> DataFrame:
    """Per run and distinct score: observations, frauds and the calibrated probability.

    ``calibrated`` is the non-decreasing function of the score with the smallest sum
    of squared distances from the labels of the run.  ``obs`` holds run_id,
    probability and tx_fraud, one row per observation; rows without a score or a
    label are left out.
    """
    counts = score_counts(obs, ["run_id"]).select(
        "run_id", F.col("probability").alias("score"), (F.col("pos") + F.col("neg")).alias("observations"),
        F.col("pos").alias("frauds"),
    )
    ranges = counts.repartitionByRange("run_id", "score").sortWithinPartitions("run_id", "score")
    pools = ranges.mapInPandas(_pool_ranges, _POOLS).groupBy("run_id").applyInPandas(_pool_runs, _POOLS)
    found = {}
    for run, part in pools.toPandas().groupby("run_id"):
        part = part.sort_values("low")
        found[run] = part["low"].to_numpy(), (part["frauds"] / part["observations"]).to_numpy()

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run, part in batch.groupby("run_id", sort=False):
                low, share = found[run]
                yield part.assign(calibrated=share[np.searchsorted(low, part["score"], side="right") - 1])

    return counts.mapInPandas(
        look_up, "run_id string, score double, observations long, frauds long, calibrated double"
    )
