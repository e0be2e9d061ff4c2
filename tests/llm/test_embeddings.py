"""Neighbours and duplicate groups of embeddings against all pairs."""

import numpy as np

from txrisk.llm.crosspolytope import near_duplicate_vectors
from txrisk.llm.nearest import fit_lists, nearest_neighbours


def table(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 16)) * 0.1, base[:40], base[:40]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(1000, None, "x"), (1001, [0.0] * 16, "x"), (1002, [float("nan")] + [1.0] * 15, "x"), (1003, [None] + [1.0] * 15, None)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, unit string")


def test_duplicates_match_all_pairs(spark):
    x, rows = table(spark)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    group = np.arange(len(x))
    for _ in range(50):
        group = np.array([group[r].min() for r in near])
    got = {r.vec_id: r for r in near_duplicate_vectors(rows).collect()}
    assert len(got) == len(x) + 4
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1004))
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert sum(got[i].n_links for i in range(len(x))) >= 0.99 * (near.sum() - len(x))


def test_neighbours_match_all_pairs(spark):
    x, rows = table(spark)
    got = nearest_neighbours(rows, every=10).collect()
    hits = 0
    for q in range(0, len(x), 10):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        hits += len(set(np.lexsort((np.arange(len(x)), d))[:10]) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 10 * len(range(0, len(x), 10))
    assert all(abs(r.score - np.linalg.norm(x[r.vec_id] - x[r.query_id])) < 1e-9 for r in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(none).count() == 0
    assert nearest_neighbours(none).count() == 0


def test_repeated_rows_stay_single(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30, 16))
    rows = [(0, vectors[0].tolist())] * 50 + [(i, v.tolist()) for i, v in enumerate(vectors)][1:]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = near_duplicate_vectors(table).collect()
    assert len(links) == len(rows)
    assert [r.n_links for r in links if r.vec_id == 0] == [49] * 50
    found = [r.vec_id for r in sorted(nearest_neighbours(table).collect(), key=lambda r: r["rank"])]
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    assert found == np.argsort(distances)[1:11].tolist()


def test_many_equal_vectors_give_the_smallest_ids(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(3000)] + [(3000, [1.0, 2.0, 4.0]), (3001, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == list(range(1, 11)) and got[2900] == list(range(10)) and got[3000] == list(range(10))


def test_lists_hold_the_neighbours_of_clustered_rows_in_few_probes():
    rng = np.random.default_rng(9)
    sample = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + 0.01 * rng.normal(size=(4000, 32))
    centres, probes = fit_lists(rng.permutation(sample), 1_000_000, 10)
    assert len(centres) == 125 and probes < 20
