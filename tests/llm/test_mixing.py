"""Source targets against step-by-step sharing, and words taken against the targets."""

from collections import defaultdict

from txrisk.llm.mixing import _numbered, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, taken string"


def shared(sizes):
    """Targets by repeated sharing of the excess."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    stopped = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in stopped)
        free = sum(weight[s] for s in names if s not in stopped)
        target = {s: 2.0 * sizes[s] if s in stopped else left * weight[s] / free for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s] + 1e-9}
        if not above:
            return target
        stopped |= above


def corpus():
    rows = [(i, "w " * (i * 7919 % 90 + 1), f"s{min(i % 13, 5)}", 1, "x") for i in range(3000)]
    rows += [(7, "same words here", "s1", 1, "x")] * 3
    return rows + [(None, "a b", None, None, None), (5000, None, "s2", None, None), (5001, "", "empty", 0, None)]


def test_words_meet_the_targets(spark):
    rows = corpus()
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    want = shared(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, len((r[1] or "").split())) for r in rows)
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words, longest = defaultdict(int), defaultdict(int)
    stored = {(r[0], r[1], r[2]) for r in rows}
    for _, text, source, *_ in rows:
        longest[source] = max(longest[source], len((text or "").split()))
    for r in mixed.collect():
        assert (r.doc_id, r.text, r.source) in stored
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - taken[s]) <= longest[s] for s in sizes)


def test_equal_rows_are_rounded_in_small_groups(spark):
    docs = spark.range(100_000).selectExpr("CAST(NULL AS long) AS doc_id", "'a b c' AS text", "'s' AS source")
    other = spark.range(50_000).selectExpr("id AS doc_id", "'a b' AS text", "'t' AS source")
    got = mix_sources(docs.unionByName(other)).groupBy("source").agg({"*": "count", "taken": "sum", "target": "max"})
    for r in got.collect():
        assert r["count(1)"] == {"s": 100_000, "t": 50_000}[r.source]
        assert abs(r["sum(taken)"] - r["max(target)"]) <= 1
    sizes = spark.range(100_000).selectExpr("CAST(NULL AS long) AS doc_id", "'s' AS source", "3L AS size")
    numbers = _numbered(sizes).agg({"nth": "max", "*": "count"}).first()
    assert (numbers["max(nth)"], numbers["count(1)"]) == (100_000, 100_000)


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
