"""Selection of good documents by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
documents labelled good (the target), one over all documents (the raw text).
The mean logarithm of their ratio over a document's n-grams is its log weight.
A labelled document is weighed by a target counted without it, as if it had no
label, so the cut taken from the labelled ones holds for all others.
Gumbel noise on the log weights and a top-k selection draw documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import materialize

BUCKETS = 1 << 15
LABELLED_ROWS = 50_000  # most labelled documents used for the target model and the share to keep
SHARPNESS = 200.0  # a log weight counts as that of so many n-grams, whatever the document's length
FOLDS = 5  # parts of the labelled documents, each weighed by the target of the others
SEED = 23
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_CACHED = 1 << 20
_STEP = 1 << 16
_KEY_BITS = 48


class _Hashes(dict):
    """Hashes of tokens, remembered while there are not too many."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _CACHED:
            self.clear()
        value = self[token] = xxhash.xxh64_intdigest(token.encode("utf-8", "replace"), SEED) >> 1
        return value


def ngrams(text: str | None, hashes: _Hashes) -> np.ndarray:
    """Buckets of the words, marks and their pairs in the whole text."""
    tokens = _TOKEN.findall(text or "")
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ h[1:]
    return (np.concatenate([h, pairs ^ (pairs >> np.uint64(29))]) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, counts = _Hashes(), np.zeros((1 + FOLDS, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, good, fold in zip(batch["text"], batch["good"], batch["fold"]):
            found = np.bincount(ngrams(text, hashes), minlength=BUCKETS)
            counts[0] += found
            if good == 1:
                counts[1 + fold] += found
    yield pd.DataFrame({"bucket": np.arange(BUCKETS)} | {f"n{i}": n for i, n in enumerate(counts)})


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Logarithm of target over raw probability per bucket, from ``text``, ``good`` and ``fold``.

    Row ``i`` leaves the good documents of fold ``i`` out of the target; the last row has them all.
    """
    names = [f"n{i}" for i in range(1 + FOLDS)]
    counted = docs.select("text", "good", "fold").mapInPandas(_count, ", ".join(f"{n} long" for n in ["bucket", *names]))
    totals = np.zeros((1 + FOLDS, BUCKETS))
    for bucket, *counts in counted.groupBy("bucket").agg(*map(F.sum, names)).collect():
        totals[:, bucket] = counts
    # The raw model smooths the target, so a bucket the target lacks says little
    # where it is rare and much where it is frequent.
    raw = (totals[0] + 1) / (totals[0].sum() + BUCKETS)
    targets = totals[1:].sum(axis=0) - np.vstack([totals[1:], np.zeros(BUCKETS)])
    # Scaled to one size, all targets are smoothed alike and their log weights compare.
    targets *= targets[-1].sum() / np.maximum(targets.sum(axis=1, keepdims=True), 1)
    targets = (targets + 2 * BUCKETS * raw) / (targets.sum(axis=1, keepdims=True) + 2 * BUCKETS)
    return np.log(targets / raw)


def _kth_largest(keys: DataFrame, k: int) -> int:
    """The ``k``-th largest ``key``, found digit by digit from counts of at most _STEP values."""
    prefix, shift = 0, _KEY_BITS
    while shift:
        shift -= 16
        digits = keys.where(F.shiftright("key", shift + 16) == prefix)
        counts = digits.groupBy((F.shiftright("key", shift) % _STEP).alias("digit")).count().collect()
        for digit, count in sorted(counts, reverse=True):
            if count >= k:
                break
            k -= count
        prefix = prefix * _STEP + digit
    return prefix


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 for good).  As many documents
    are kept as have a log weight above the cut that best separates the labelled
    ones.  Rows whose perturbed weights tie with the last one kept are kept too.
    Null and empty texts have log weight 0 and, as they hold nothing bad, take
    part like others; repeated rows are drawn together; without labels of both
    kinds every document is kept.  Columns of those two names are replaced.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    # The limit bounds what is broadcast.
    known = F.broadcast(materialize(known).withColumnRenamed("doc_id", "labelled_id"))
    rows = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled_id"), "left")
    # Copies of a text share its fold, so none of them is weighed by a target that holds it.
    fold = F.pmod(F.xxhash64("text", F.lit(SEED)), F.lit(FOLDS))
    rows = rows.withColumn("fold", F.when(F.col("good").isNull(), FOLDS).otherwise(fold).cast("int"))
    ratios = log_ratios(rows)

    @F.pandas_udf("double")
    def log_weight(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for texts, folds in batches:
            found = (ratios[i, ngrams(t, hashes)] for t, i in zip(texts, folds))
            yield pd.Series([SHARPNESS * float(r.mean()) if len(r) else 0.0 for r in found], dtype=float)

    digest = F.xxhash64("text")
    scored = rows.select("doc_id", digest.alias("digest"), "good", log_weight("text", "fold").alias("log_weight"))
    uniform = (F.pmod(F.xxhash64("doc_id", "digest", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    gumbel = F.col("log_weight") - F.log(-F.log(uniform))
    key = F.floor((F.least(F.greatest(gumbel, F.lit(-4000.0)), F.lit(4000.0)) + 4096) * (1 << 34)).cast("long")
    scored = materialize(scored.withColumn("key", key))
    sample = scored.where("good is not null").select("good", "log_weight").limit(2 * LABELLED_ROWS).toPandas()
    cut = best_cut(sample["log_weight"].to_numpy(float), sample["good"].to_numpy() == 1)
    k = scored.where(F.col("log_weight") >= cut).count()
    last = _kth_largest(scored.select("key"), k) if k else 1 << 62
    drawn = scored.groupBy("doc_id", "digest").agg(F.first("log_weight").alias("w"), (F.max("key") >= last).alias("k"))
    drawn = drawn.withColumnsRenamed({"doc_id": "drawn_id", "digest": "drawn_digest"})
    same = F.col("doc_id").eqNullSafe(F.col("drawn_id")) & (digest == F.col("drawn_digest"))
    plain = docs.drop("log_weight", "kept")
    return plain.join(drawn, same).select(*[plain[c] for c in plain.columns], F.col("w").alias("log_weight"), F.col("k").alias("kept"))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that separates good from bad with the fewest errors, midway in its gap."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    w, g = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(g)]) + np.concatenate([np.cumsum(~g[::-1])[::-1], [0]])
    ends = np.concatenate([[w[0] - 1], w, [w[-1] + 1]])
    errors[1:-1][w[1:] == w[:-1]] = len(w) + 1  # equal weights cannot be separated
    best = int(np.argmin(errors))
    return float((ends[best] + ends[best + 1]) / 2)


def select_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log weight and selection of every stored document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return resample(docs, labels).select("doc_id", "log_weight", "kept")
