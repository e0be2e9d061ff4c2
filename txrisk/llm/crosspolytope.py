"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the signed axis nearest to the result.  Two hashes make a bucket key in each of
several tables, and every vector also looks into the bucket of its second
choice.  Pairs that share a bucket are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.simhash import smallest_reachable
from txrisk.llm.vectors import usable_vector
from txrisk.session import materialize

TABLES = 12
MIN_COSINE = 0.95


def hadamard(x: np.ndarray) -> np.ndarray:
    """The unnormalised Walsh-Hadamard transform of each row."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        step *= 2
    return x


def _axes(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second signed axis of each rotated row, and the gap between them."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for row in signs:
        x = hadamard(x * row) / np.sqrt(x.shape[1])
    order = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    top = np.take_along_axis(x, order, axis=1)
    axes = 2 * order + (top > 0)
    return axes[:, 0], axes[:, 1], np.abs(top[:, 0]) - np.abs(top[:, 1])


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        x = np.stack(list(batch["unit"]))
        size = max(2, 1 << (x.shape[1] - 1).bit_length())
        x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
        for t in range(TABLES):
            (a, a2, gap_a), (b, b2, gap_b) = _axes(x, 2 * t), _axes(x, 2 * t + 1)
            second = np.where(gap_a < gap_b, a2 * 2 * size + b, a * 2 * size + b2)
            for key, own in ((a * 2 * size + b, True), (second, False)):
                yield pd.DataFrame({"bits": batch["bits"], "unit": batch["unit"], "key": key * TABLES + t, "own": own})


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """Links and groups of vectors with a cosine of MIN_COSINE or more, one row per input row.

    Unusable vectors (see ``usable_vector``) link with nothing and keep their
    own id as group.  Equal vectors are hashed once and counted, also where
    rows repeat an id; extra columns are ignored; an empty table gives no rows.
    """
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))
    vectors = rows.select("vec_id", usable_vector().alias("vec")).withColumn("norm", norm)
    vectors = vectors.select("vec_id", F.transform("vec", lambda x: x / F.col("norm")).alias("unit"))
    same = vectors.where("unit IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("bits"), F.count("*").alias("copies"))
    same = materialize(same)
    keyed = materialize(same.select("bits", "unit").mapInPandas(_buckets, "bits long, unit array<double>, key long, own boolean"))
    left = keyed.select("key", F.col("bits").alias("a"), F.col("unit").alias("unit_a"))
    right = keyed.where("own").select("key", F.col("bits").alias("b"), F.col("unit").alias("unit_b"))
    cosine = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    found = left.join(right, "key").where(F.col("a") != F.col("b")).where(cosine >= MIN_COSINE)
    pairs = materialize(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = smallest_reachable(same.select("bits", F.struct("bits").alias("label")), pairs)
    groups = groups.select("bits", F.col("label.bits").alias("label"))
    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = (
        ends.join(same.select(F.col("bits").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    )
    classes = (
        same.join(groups, "bits")
        .join(others.withColumnRenamed("a", "bits"), "bits", "left")
        .select("unit", "label", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    )
    group = F.coalesce("label", "vec_id")
    return vectors.join(classes, "unit", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        group.alias("component_id"),
        group.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
