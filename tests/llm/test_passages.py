"""Repeated passages against a comparison of all windows."""

import numpy as np
import pyarrow as pa

from txrisk.llm import bytespans, recompression
from txrisk.llm.passages import without_repeats


def plain(docs, size):
    """Kept words of each document by a dictionary of all windows."""
    words = [(i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for i, w in words:
        for a in range(len(w) - size + 1):
            key = tuple(w[a : a + size])
            first[key] = min(first.get(key, i), i)
    rows = []
    for i, w in words:
        gone = {b for a in range(len(w) - size + 1) if first[tuple(w[a : a + size])] < i for b in range(a, a + size)}
        kept = b" ".join(x for b, x in enumerate(w) if b not in gone).decode()
        rows.append((i, len(w), len(gone), kept))
    return sorted(rows)


def table(spark, docs):
    return spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string")


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeats_match_all_windows(spark):
    rng = np.random.default_rng(8)
    few, many = ["a", "b", "ü\x00"], [f"w{i}" for i in range(40)] + ["y" * 100 + c for c in "12"]
    passages = [list(rng.choice(v, n)) for v in (few, many) for n in (5, 13, 14, 30, 80)] + [["a"] * 60, ["a", "b"] * 20]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.integers(1, 5)):
            parts += passages[rng.integers(len(passages))][rng.integers(0, 9) :] + list(rng.choice(many, rng.integers(0, 20)))
        texts.append("  ".join(parts) + "\n")
    texts += [None, "", "short", " \t", texts[0], texts[0], "long " * 50000, "a " * 20]
    docs = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    assert result(without_repeats(table(spark, docs).repartition(7))) == plain(docs, 13)
    assert result(without_repeats(table(spark, docs), size=4)) == plain(docs, 4)


def test_repeated_and_missing_ids(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = [(5, passage + " x"), (5, "y " + passage), (5, passage + " x"), (7, "z " + passage), (7, "only this"), (None, passage), (None, None)]
    got = sorted((r.doc_id or 0, r.kept) for r in without_repeats(table(spark, docs)).collect())
    assert got == sorted([(5, passage + " x"), (5, "y " + passage), (5, passage + " x"), (7, "z"), (7, "only this"), (0, passage), (0, "")])


def test_no_rows(spark):
    assert without_repeats(table(spark, [])).count() == 0


def test_equal_windows_have_equal_names():
    rng = np.random.default_rng(2)
    passage = list(rng.choice(["a", "b", "c", "d"], 200))
    texts = [" ".join(list(rng.choice(["a", "b", "c"], 9)) + passage + list(rng.choice(["a", "d"], 9))) for _ in range(30)]
    words = bytespans.words(pa.array([t.encode() for t in texts]), bytespans.NOT_BLANK)
    names = recompression.window_names(words, recompression.word_names(words), 13).reshape(30, -1)
    assert (names[:, 9 : 9 + 188] == names[0, 9 : 9 + 188]).all()
