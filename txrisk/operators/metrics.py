"""Model quality on scored observations: ROC AUC, bootstrap AUC, precision/recall.

An observation is one (run_id, transaction_id) with a score ``probability``
and a label ``tx_fraud``.  Every metric first collapses observations to one
row per distinct (group, score) with fraud and non-fraud totals (map-side
partial aggregation), then walks scores in order with the skew-safe
``running_totals`` operator.  Sums of pair counts use DECIMAL(38, 0), so AUC
is exact and does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.uniform import POISSON1_CDF, poisson1_of_digest, uniform
from txrisk.operators.ranking import running_totals
from txrisk.session import materialize

DEFAULT_BOOTSTRAPS = 100
PRECISION_FLOOR = 0.95
_DEC = "decimal(38,0)"


def observations(scores: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (run_id, transaction_id): exact delivered copies counted once."""
    cols = ["run_id", "transaction_id", "probability", "tx_fraud", *(extra or [])]
    return scores.select(*cols).dropDuplicates(["run_id", "transaction_id"])


def score_counts(obs: DataFrame, group_cols: list[str], weight: str | None = None) -> DataFrame:
    """Fraud (``pos``) and non-fraud (``neg``) totals per group and distinct score."""
    w = F.col(weight) if weight else F.lit(1)
    label = F.col("tx_fraud")
    return (
        obs.where(label.isNotNull() & F.col("probability").isNotNull())
        .groupBy(*group_cols, "probability")
        .agg(
            F.sum(F.when(label == 1, w).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(label != 1, w).otherwise(0)).cast("long").alias("neg"),
        )
    )


def auc_from_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact AUC per group from ``score_counts``: ties count half.

    AUC = sum_s pos(s) * (negatives below s + neg(s) / 2) / (P * N); null when
    either class is absent.
    """
    cum = running_totals(counts, group_cols, "probability", ["neg"])
    pos, neg = F.col("pos").cast(_DEC), F.col("neg").cast(_DEC)
    below = F.col("neg_cum").cast(_DEC) - neg
    per_group = cum.groupBy(*group_cols).agg(
        F.sum(pos * (below * 2 + neg)).alias("_twice"),
        F.sum("pos").alias("n_fraud"),
        F.sum("neg").alias("n_other"),
    )
    denom = F.col("n_fraud").cast("double") * F.col("n_other").cast("double") * 2
    auc = F.when(
        (F.col("n_fraud") > 0) & (F.col("n_other") > 0), F.col("_twice").cast("double") / denom
    )
    return per_group.select(
        *group_cols,
        F.col("n_fraud").cast("long").alias("n_fraud"),
        F.col("n_other").cast("long").alias("n_other"),
        auc.alias("auc"),
    )


def roc_auc(obs: DataFrame) -> DataFrame:
    """run_id, n_fraud, n_other, exact auc."""
    return auc_from_counts(score_counts(obs, ["run_id"]), ["run_id"])


def roc_auc_binned(obs: DataFrame, bins: int = 1000) -> DataFrame:
    """Approximate AUC per run over about ``bins`` equal-frequency score bins.

    Distinct scores are walked in order once; consecutive scores are merged
    into bins of about n/bins observations, and pairs inside one bin count
    half.  Ties are never split across bins, and a score with as many observations
    as a bin has one to itself.
    """
    counts = score_counts(obs, ["run_id"]).withColumn("n", F.col("pos") + F.col("neg"))
    cum = running_totals(counts, ["run_id"], "probability", ["neg", "n"])
    totals = cum.groupBy("run_id").agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.sum("n").alias("_T")
    )
    # Even numbers are shared bins, odd ones belong to one score.
    before, after = ((x * bins / F.col("_T")).cast("long") for x in (F.col("n_cum") - F.col("n"), F.col("n_cum")))
    alone = F.col("n") * bins >= F.col("_T")
    with_bins = cum.join(totals, "run_id").withColumn("bin", F.when(alone, 2 * after - 1).otherwise(2 * before))
    per_bin = with_bins.groupBy("run_id", "bin").agg(
        F.sum("pos").cast(_DEC).alias("pos_b"),
        F.sum("neg").cast(_DEC).alias("neg_b"),
        F.min(F.col("neg_cum") - F.col("neg")).cast(_DEC).alias("below_b"),
        F.first("_P").alias("_P"),
        F.first("_N").alias("_N"),
    )
    per_run = per_bin.groupBy("run_id").agg(
        F.sum(F.col("pos_b") * (F.col("below_b") * 2 + F.col("neg_b"))).alias("_twice"),
        F.first("_P").alias("_P"),
        F.first("_N").alias("_N"),
    )
    denom = F.col("_P").cast("double") * F.col("_N").cast("double") * 2
    return per_run.select(
        "run_id",
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_twice").cast("double") / denom).alias(
            "auc"
        ),
    )


def bootstrap_weights(
    obs: DataFrame, replicates: int = DEFAULT_BOOTSTRAPS, keep: list[str] | None = None, drop_zero: bool = True
) -> DataFrame:
    """Per-row repeat counts of ``replicates`` Poisson(1) bootstrap resamples.

    Weight of an observation in replicate b is the Poisson(1) inverse of
    u('boot:' + run_id + ':' + b, transaction_id); rows with weight 0 are
    left out.  Salting by run keeps runs' resamples independent, and weights
    depend only on the keys, so they are reproducible on any partitioning.
    """
    cols = keep or []
    # The fan-out multiplies rows by ``replicates``; spread the observations
    # over the session's shuffle partitions first, since adaptive execution
    # may have merged the (small) de-duplicated input into few partitions.
    # The key is a hash expression so the exchange is not taken for the
    # de-duplication's own partitioning and dropped.
    parts = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = obs.repartition(parts, F.xxhash64("run_id", "transaction_id"))
    # The generator hands on finished digests: a filter on the weight cannot be pushed
    # below it, where each digest would be computed again for every comparison.
    salt = F.concat(F.lit("boot:"), F.col("run_id"), F.lit(":"))
    key = F.concat(F.lit(":"), F.col("transaction_id").cast("string"))
    digests = F.transform(
        F.sequence(F.lit(0), F.lit(replicates - 1)), lambda b: F.md5(F.concat(salt, b.cast("string"), key))
    )
    drawn = spread.select("run_id", "transaction_id", *cols, F.posexplode(digests).alias("replicate", "digest"))
    weighted = drawn.withColumn("weight", poisson1_of_digest(F.col("digest")))
    if drop_zero:
        weighted = weighted.where(F.col("weight") > 0)
    return weighted.select(
        "run_id", F.col("replicate").cast("int").alias("replicate"), "transaction_id", *cols, "weight"
    )


def _range_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per run of one score range: weight of frauds and others, and twice the pairs ranked right.

    Rows come in score order with their uniform draws, one for each replicate.  The last
    score of a batch is held back, as the next batch may go on with it.
    """
    totals: dict[str, list] = {}
    held: dict[str, tuple] = {}

    def add(run: str, pos: np.ndarray, neg: np.ndarray) -> None:
        total = totals[run]
        below = total[2] + np.cumsum(neg, axis=0) - neg
        total[3] = total[3] + (pos * (2 * below + neg)).sum(axis=0)
        total[1], total[2] = total[1] + pos.sum(axis=0), total[2] + neg.sum(axis=0)

    for batch in batches:
        for run, part in batch.groupby("run_id", sort=False, dropna=False):
            score = part["probability"].to_numpy()
            weight = np.searchsorted(POISSON1_CDF, np.stack(list(part["draws"])), side="right")
            begin = np.flatnonzero(np.append(True, score[1:] != score[:-1]))
            pos, neg = (np.add.reduceat(weight * part[c].to_numpy()[:, None], begin) for c in ("fraud", "other"))
            totals.setdefault(run, [score[0], 0, 0, 0])
            if run in held:
                last, held_pos, held_neg = held[run]
                if last == score[0]:
                    pos[0], neg[0] = pos[0] + held_pos, neg[0] + held_neg
                else:
                    pos, neg = np.vstack([held_pos, pos]), np.vstack([held_neg, neg])
            add(run, pos[:-1], neg[:-1])
            held[run] = score[-1], pos[-1], neg[-1]
    for run, (_, pos, neg) in held.items():
        add(run, pos[None], neg[None])
    for run, (low, pos, neg, twice) in totals.items():
        yield pd.DataFrame({"run_id": [run], "low": [low], "pos": [pos], "neg": [neg], "twice": [twice]})


def bootstrap_auc(obs: DataFrame, replicates: int = DEFAULT_BOOTSTRAPS) -> DataFrame:
    """run_id, replicate 0..B-1, weighted AUC of each bootstrap resample.

    Weights are those of ``bootstrap_weights``.  Each observation is shuffled once,
    into its range of scores, and its B weights are drawn and used there.  What leaves
    a range is three totals per run and replicate; pairs from two ranges follow from
    the totals of both.
    """
    salt = F.concat(F.lit("boot:"), F.col("run_id"), F.lit(":"))
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(replicates - 1)),
        lambda b: uniform(F.concat(salt, b.cast("string")), F.col("transaction_id")),
    )
    label = F.col("tx_fraud")
    ranges = (
        obs.where(F.col("probability").isNotNull())
        .select("run_id", "transaction_id", "probability", "tx_fraud")
        .repartitionByRange("run_id", "probability")
        .sortWithinPartitions("run_id", "probability")
        .select(
            "run_id", "probability", draws.alias("draws"),
            F.coalesce((label == 1).cast("int"), F.lit(0)).alias("fraud"),
            F.coalesce((label != 1).cast("int"), F.lit(0)).alias("other"),
        )
    )
    parts = ranges.mapInPandas(
        _range_totals, "run_id string, low double, pos array<long>, neg array<long>, twice array<long>"
    )
    rows = parts.select("run_id", "low", F.posexplode(F.arrays_zip("pos", "neg", "twice")).alias("replicate", "t"))
    before = Window.partitionBy("run_id", "replicate").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    pos, neg, twice = (F.col(f"t.{c}").cast(_DEC) for c in ("pos", "neg", "twice"))
    below = F.coalesce(F.sum("t.neg").over(before), F.lit(0)).cast(_DEC)
    pairs = rows.select("run_id", "replicate", pos.alias("pos"), neg.alias("neg"), (twice + pos * below * 2).alias("twice"))
    summed = pairs.groupBy("run_id", "replicate").agg(*[F.sum(c).cast("double").alias(c) for c in ("pos", "neg", "twice")])
    both = F.col("pos") * F.col("neg")
    return summed.select("run_id", "replicate", F.when(both > 0, F.col("twice") / (both * 2)).alias("auc"))


def bootstrap_mean(boot: DataFrame) -> DataFrame:
    """run_id, replicates (non-null AUCs) and their mean."""
    a = F.col("auc")
    valid = F.when(a.isNotNull() & ~F.isnan(a), a)
    return boot.groupBy("run_id").agg(
        F.count(valid).cast("long").alias("replicates"), F.avg(valid).alias("mean_auc")
    )


def confusion_at_threshold(obs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision and recall per run when flagging probability >= t."""
    flagged = F.col("probability") >= F.lit(threshold)
    fraud = F.col("tx_fraud") == 1
    other = F.col("tx_fraud") == 0
    agg = obs.groupBy("run_id").agg(
        F.count(F.when(flagged & fraud, 1)).alias("tp"),
        F.count(F.when(flagged & other, 1)).alias("fp"),
        F.count(F.when(~flagged & fraud, 1)).alias("fn"),
        F.count(F.when(~flagged & other, 1)).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        "run_id",
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def curve_from_counts(counts: DataFrame) -> DataFrame:
    """Precision/recall at every distinct score, from ``score_counts`` by run."""
    counts = counts.withColumn("n", F.col("pos") + F.col("neg"))
    cum = running_totals(counts, ["run_id"], "probability", ["n", "pos"], descending=True)
    frauds = cum.groupBy("run_id").agg(F.sum("pos").alias("_frauds"))
    flagged, tp = F.col("n_cum"), F.col("pos_cum")
    return cum.join(frauds, "run_id").select(
        "run_id",
        F.col("probability").alias("threshold"),
        flagged.cast("long").alias("flagged"),
        tp.cast("long").alias("tp"),
        (tp / flagged).alias("precision"),
        F.when(F.col("_frauds") > 0, tp / F.col("_frauds")).alias("recall"),
    )


def precision_recall_curve(obs: DataFrame) -> DataFrame:
    """run_id, threshold, flagged, tp, precision, recall at every distinct score."""
    return curve_from_counts(score_counts(obs, ["run_id"]))


def best_threshold(curve: DataFrame, precision_floor: float = PRECISION_FLOOR) -> DataFrame:
    """Per run, the cut-off with the highest recall at precision >= the floor.

    Equal recall goes to the higher cut-off.  The pick is a per-run ``max``
    over a struct, a partial aggregation with no ordering of a whole run.
    """
    ok = curve.where((F.col("precision") >= precision_floor) & F.col("recall").isNotNull())
    best = ok.groupBy("run_id").agg(
        F.max(F.struct("recall", "threshold", "tp", "flagged", "precision")).alias("b")
    )
    return best.select(
        "run_id",
        F.col("b.threshold").alias("threshold"),
        F.col("b.tp").cast("long").alias("tp"),
        (F.col("b.flagged") - F.col("b.tp")).cast("long").alias("fp"),
        F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"),
    )


def threshold_at_precision(obs: DataFrame, precision_floor: float = PRECISION_FLOOR) -> DataFrame:
    """Per run, the best cut-off at the precision floor; runs without one have no row."""
    return best_threshold(precision_recall_curve(obs), precision_floor)


def evaluate_holdout(obs: DataFrame, precision_floor: float = PRECISION_FLOOR) -> DataFrame:
    """Per run: n, n_fraud, exact auc, and the threshold chosen at the precision floor.

    The per-score counts are written once and serve the counts, the AUC and
    the precision/recall walk, so the observations are read one time.
    """
    counts = materialize(score_counts(obs, ["run_id"]))
    sizes = counts.groupBy("run_id").agg(
        (F.sum("pos") + F.sum("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("n_fraud"),
    )
    auc = auc_from_counts(counts, ["run_id"]).select("run_id", "auc")
    thr = best_threshold(curve_from_counts(counts), precision_floor).select(
        "run_id", "threshold", "precision", "recall"
    )
    return (
        sizes.join(auc, "run_id", "left")
        .join(thr, "run_id", "left")
        .select("run_id", "n", "n_fraud", "auc", "threshold", "precision", "recall")
    )
