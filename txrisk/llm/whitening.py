"""Embeddings turned into uncorrelated components of variance one.

Entries are first rounded to whole steps, so that sums over any number of rows
are exact.  Tasks add up their own rows' part of the covariance; the matrix,
whose size depends on the width of a vector alone, is decomposed once and the
components come back to the tasks as a small matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.feast import leading

COMPONENTS = 32
STEPS = 64  # to a unit
OFFSET = 1_000_000
LEAST_VARIANCE = 1e-10  # of the largest; a component below it is rounding noise


def stepped(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch in whole steps, one row each."""
    flat = batch["embedding"].flatten().to_numpy()
    return np.floor(STEPS * flat.reshape(len(batch), -1)).astype(np.int64) + OFFSET


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over blocks of rows, which every task adds up for itself first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(stepped(b)) for b in batches if len(b))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"part": [total]})

    parts = vectors.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])


def whitened(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``components`` directions of largest variance, one row for each.

    ``deviation`` is the squared distance of the vector from the mean, times the
    squared number of vectors: exact, or null where it does not fit 64 bits.
    ``explained`` is the component's share of all variance.  ``identity_error`` is how
    far the covariance of all whitened vectors is from the identity.

    Vectors that are null, empty or hold a null or non-finite entry are left out; the
    others need one length.  Repeated rows and null ids count like any other.
    Directions without variance are no components, so equal vectors, a single one and
    an empty table give no rows.  Columns other than ``vec_id`` and ``embedding`` are
    ignored.
    """
    vec = F.col("embedding").cast("array<double>")
    finite = F.forall(vec, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    vectors = rows.where(finite & (F.size(vec) > 0)).select("vec_id", vec.alias("embedding"))

    sums = added_up(vectors.select("embedding"), lambda x: np.append(len(x), x.sum(axis=0)), "long")
    n, totals = int(sums[:1].sum()), sums[1:]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - totals) / n

    def products(x: np.ndarray) -> np.ndarray:
        return (centred(x).T @ centred(x)).ravel() / n

    width = len(totals)
    covariance = added_up(vectors.select("embedding"), products, "double").reshape(width, width)
    variance, axes = leading(covariance, components)
    held = variance > LEAST_VARIANCE * variance[:1].sum()
    variance, axes = variance[held], axes[:, held]
    turn = axes / np.sqrt(variance)

    def turned_products(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ turn
        return (y.T @ y).ravel() / n

    found = len(variance)
    turned = added_up(vectors.select("embedding"), turned_products, "double") if found else np.zeros(0)
    error = float(np.abs(turned.reshape(found, found) - np.eye(found)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found and len(batch):
                x = stepped(batch)
                exact = ((n * x - totals) ** 2).sum(axis=1)
                fits = n * n * (centred(x) ** 2).sum(axis=1) < 2.0**63
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch["vec_id"],
                        "deviation": pa.array(exact, mask=~fits),
                        "values": list(centred(x) @ turn),
                    }
                )

    places = vectors.mapInArrow(project, "vec_id long, deviation long, values array<double>")
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variance]).cast("array<double>")
    return places.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_stored_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored embeddings along their leading components."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
