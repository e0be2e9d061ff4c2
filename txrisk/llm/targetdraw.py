"""Importance resampling of documents towards a target, with hashed word features.

Features are words and pairs of neighbouring words, hashed by CRC-32 into a
fixed number of buckets.  A bucket gains where the target uses it more than the
documents do.  A document weighs its mean gain, and Gumbel noise made from its
id turns the highest scores into a draw in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import bytespans
from txrisk.llm.positioncrc import crc32
from txrisk.operators.ranking import running_totals
from txrisk.session import materialize

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7


def features(texts: pa.BinaryArray) -> tuple[bytespans.Words, np.ndarray, np.ndarray]:
    """The lower-cased words of the texts, and for each feature its text and its bucket."""
    found = bytespans.words(texts, bytespans.ALPHANUMERIC, bytespans.LOWER)
    paired = np.flatnonzero(found.text[1:] == found.text[:-1])
    start = np.concatenate([found.start, found.start[paired]])
    length = np.concatenate([found.length, found.length[paired] + 1 + found.length[paired + 1]])
    return found, np.concatenate([found.text, found.text[paired]]), crc32(found.joined, start, length) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for chunk in bytespans.chunks(batches):
        counts += np.bincount(features(chunk["text"])[2], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket; every task adds up its own part first."""
    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "bucket long, n long")
    counts = np.zeros(BUCKETS)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to raw frequency, one added to each bucket."""
    all_raw, all_target = raw.sum() + BUCKETS, target.sum() + BUCKETS
    ratios = (target + 1) * all_raw / ((raw + 1) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Weight, score and place in the draw of each document.

    Of the documents with ``min_words`` or more, ``percent`` in a hundred are drawn
    (rounded down): those with the highest scores, ties to the smaller ``doc_id``.
    ``rank`` counts them from 1 and is null for all others.  Documents with null or
    empty texts have no features and weigh 0.  A null id gets the noise of an empty
    one.  Rows with the same id and score take successive ranks.  Columns other than
    ``doc_id`` and ``text`` are ignored, and an empty table gives no rows.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in bytespans.chunks(batches):
            found, text, bucket = features(chunk["text"])
            n = np.bincount(text, minlength=len(chunk))
            # Sums stay far below 2**53, so adding them up as doubles is exact.
            total = np.bincount(text, weights=gain[bucket], minlength=len(chunk)).astype(np.int64)
            columns = [chunk["doc_id"], np.diff(found.first), n, total // np.maximum(n, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    weighed = texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = materialize(
        weighed.select(
            "doc_id",
            "n_features",
            "weight",
            (F.col("weight") + noise).alias("score"),
            (F.col("n_words") >= min_words).cast("long").alias("entered"),
        )
    )
    places = scored.agg(F.coalesce(F.sum("entered"), F.lit(0))).first()[0] * percent // 100
    ordered = scored.withColumn("order", F.struct(-F.col("score"), F.col("doc_id")))
    rank = F.col("entered_cum").cast("long")
    return running_totals(ordered, [], "order", ["entered"]).select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        F.when((F.col("entered") == 1) & (rank <= places), rank).alias("rank"),
    )


def draw_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents drawn towards the stored benchmark texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw(docs, target)
