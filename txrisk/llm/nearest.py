"""Nearest neighbours by an adaptive dimension scan of probed lists.

Each vector is stored in the list of its nearest centroid, in blocks of bounded
size.  A query first scans its nearest list, which gives it a distance to beat,
then the other lists it probes.  Vectors are rotated at random, so that a few
leading columns estimate a whole distance: the scan goes through blocks of
columns and abandons a candidate as soon as its partial distance makes a place
among the best unlikely.  What remains is measured on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.vectors import usable
from txrisk.session import materialize

SAMPLE_ROWS = 20_000  # most rows the lists are fitted on; every row is stored in one
ROWS_PER_LIST = 32  # fewest sampled rows for each centroid
TRIALS = 500  # sampled rows whose neighbours decide how many lists are probed
COVERED = 0.97  # share of those neighbours that must lie in the probed lists
COLUMNS = 16
# Width of the abandoning test in standard errors of a partial distance.
CONFIDENCE = 3.0
BLOCK_ROWS = 4096
QUERY_ROWS = 512
SPARSE = 0.1  # share of candidates left from which on they are followed one by one


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each row of ``b``."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def fit_lists(sample: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, int]:
    """Centroids for a table of ``rows`` vectors and the number of lists to probe.

    The number of lists grows as the root of the table, as far as the sample
    has rows to fit them.
    """
    centres = sample[: max(1, min(int(np.sqrt(rows)), len(sample) // ROWS_PER_LIST))].copy()
    for _ in range(10):
        nearest = np.argmin(squared_distances(sample, centres), axis=1)
        for i in np.unique(nearest):
            centres[i] = sample[nearest == i].mean(axis=0)
    nearest = np.argmin(squared_distances(sample, centres), axis=1)
    trials = sample[:TRIALS]
    distances = squared_distances(trials, sample)
    distances[np.arange(len(trials)), np.arange(len(trials))] = np.inf
    found = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    turn = np.argsort(np.argsort(squared_distances(trials, centres), axis=1), axis=1)
    turns = np.take_along_axis(turn, nearest[found], axis=1)
    return centres, int(np.quantile(turns, COVERED, method="higher")) + 1 if turns.size else 1


def scan(x: np.ndarray, q: np.ndarray, limits: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``q``, row of ``x``) that may be among the ``k`` nearest and within ``limits``."""
    turned, asked, width = x @ rotation, q @ rotation, x.shape[1]
    # Room for the rounding of sums whose terms are as large as the vectors' squares.
    room = 1e-9 * ((q**2).sum(axis=1) + (x**2).sum(axis=1).max())
    partial, pairs = np.zeros((len(q), len(x))), None
    for at in range(0, width, COLUMNS):
        seen = min(at + COLUMNS, width)
        slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < width else 1.0
        most = limits**2 * slack * seen / width + room
        if pairs is None:
            partial += squared_distances(asked[:, at:seen], turned[:, at:seen])
            if seen == width and len(x) > k:
                most = np.minimum(most, np.partition(partial, k - 1, axis=1)[:, k - 1] + room)
            stay = partial <= most[:, None]
            if seen == width or np.count_nonzero(stay) <= SPARSE * stay.size:
                pairs = np.nonzero(stay)
                partial = partial[pairs]
        else:
            partial += ((turned[pairs[1], at:seen] - asked[pairs[0], at:seen]) ** 2).sum(axis=1)
            stay = partial <= most[pairs[0]]
            pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
    return pairs


def _blocks(groups: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per group of ``keys`` with each of ``columns`` as the bytes of an array."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.stack(list(group[c])) if c.endswith("vec") else group[c].to_numpy() for c in columns]
        return pd.DataFrame([[*group[keys].iloc[0], *[a.tobytes() for a in arrays]]], columns=[*keys, *columns])

    return groups.groupBy(*keys).applyInPandas(pack, ", ".join([f"{k} long" for k in keys] + [f"{c} binary" for c in columns]))


def nearest_neighbours(rows: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each row whose ``vec_id`` is divisible by ``every``.

    Rows that cannot be compared (see ``usable_vector``) take no part; ties go to the
    smaller id; with fewer candidates than ``k`` all are returned; extra
    columns are ignored; an empty table gives no rows.  Repeated rows count
    once.  An id with several vectors is a candidate at each of them and asks
    with the smallest; its own rows are never its neighbours.
    """
    vectors = usable(rows)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    ids = Window.partitionBy("vec").orderBy("vec_id")
    stored = vectors.withColumn("nth", F.dense_rank().over(ids)).where(F.col("nth") <= k + 1)
    stored = materialize(stored.select("vec_id", "vec").distinct())
    asking = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vec").alias("vec"))
    asking = materialize(asking)
    n_stored, n_asking = stored.count(), asking.count()
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id", "vec").limit(SAMPLE_ROWS).select("vec").toPandas()["vec"]
    sample = np.stack(list(sample)) if n_stored else np.zeros((1, 1))
    centres, probes = fit_lists(sample, n_stored, k)
    width = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]

    def nearest_lists(most: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    order = np.argsort(squared_distances(np.stack(list(batch["vec"])), centres), axis=1, kind="stable")
                    yield batch.assign(lists=list(order[:, :most].astype(np.int64)))

        return run

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vecs, query_ids, query_vecs, limits in batch.itertuples(index=False):
                ids, query_ids, limits = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64), np.frombuffer(limits)
                x, q = np.frombuffer(vecs).reshape(-1, width), np.frombuffer(query_vecs).reshape(-1, width)
                # One more than k, as a query may meet itself.
                a, b = scan(x, q, limits, rotation, k + 1)
                score = np.sqrt(((x[b] - q[a]) ** 2).sum(axis=1))
                found = pd.DataFrame({"query_id": query_ids[a], "vec_id": ids[b], "score": score})
                yield found[found["query_id"] != found["vec_id"]]

    n_lists, listed = len(centres), "vec_id long, vec array<double>, lists array<long>"
    placed = stored.mapInPandas(nearest_lists(1), listed).withColumn("list", F.col("lists")[0])
    sizes = dict(placed.groupBy("list").count().collect())
    parts = F.array(*[F.lit(-(-sizes.get(i, 1) // BLOCK_ROWS)) for i in range(n_lists)])
    part = F.pmod(F.xxhash64("vec_id", "vec"), F.element_at(parts, (F.col("list") + 1).cast("int")))
    lists = materialize(_blocks(placed.withColumn("part", part), ["list", "part"], ["vec_id", "vec"]))

    def scanned(queries: DataFrame) -> DataFrame:
        share = F.pmod(F.xxhash64("query_id"), F.lit(-(-n_asking // QUERY_ROWS) or 1))
        packed = _blocks(queries.withColumn("share", share), ["list", "share"], ["query_id", "query_vec", "most"])
        both = lists.join(packed, "list").select("vec_id", "vec", "query_id", "query_vec", "most")
        return both.mapInPandas(search, "query_id long, vec_id long, score double")

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = materialize(asking.mapInPandas(nearest_lists(probes), listed).toDF("query_id", "query_vec", "lists"))
    nothing = F.lit(float("inf"))
    first = materialize(best(scanned(queries.select("query_id", "query_vec", nothing.alias("most"), F.col("lists")[0].alias("list")))))
    limits = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("limit"))
    others = F.explode(F.slice("lists", F.lit(2), F.size("lists"))).alias("list")
    rest = queries.join(limits, "query_id", "left").select("query_id", "query_vec", F.coalesce("limit", nothing).alias("most"), others)
    return best(first.drop("rank").unionByName(scanned(rest))).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every hundredth stored embedding among all of them."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
