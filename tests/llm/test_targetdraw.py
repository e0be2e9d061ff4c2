"""CRC-32 by table and the draw towards a target, each against a plain loop."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from txrisk.llm import bytespans
from txrisk.llm.positioncrc import crc32
from txrisk.llm.targetdraw import draw


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_buckets(text):
    words = plain_words(text)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_draw(docs, target):
    raw = Counter(b for _, t in docs for b in plain_buckets(t))
    aim = Counter(b for t in target for b in plain_buckets(t))
    s_all, t_all = sum(raw.values()), sum(aim.values())

    def gain(b):
        return math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10000) / ((raw[b] + 1) * (t_all + 10000))))

    rows = {}
    for doc_id, text in docs:
        found = plain_buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
    entered = [d for d, t in docs if len(plain_words(t)) >= 20]
    for rank, d in enumerate(sorted(entered, key=lambda d: (-rows[d][2], d))[: len(entered) * 25 // 100], 1):
        rows[d][3] = rank
    return rows


def test_checksums_of_short_and_long_words():
    texts = [b"one", None, b"", "Wörter, 漢字".encode(), b"a" * 64 + b" " + b"b" * 65 + b" " + b"c" * 1000, b"end"]
    found = bytespans.words(pa.array(texts, pa.binary()), bytespans.NOT_BLANK)
    expected = [zlib.crc32(w) for t in texts for w in (t or b"").split()]
    assert crc32(found.joined, found.start, found.length).tolist() == expected


def test_draw_matches_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["Über", "law", "court", "1st", "x" * 90, "zeta", "a", "b", "漢字", "the"]
    texts = [" ".join(rng.choice(vocabulary, n)) + ".\n" for n in rng.integers(1, 60, 80)]
    texts += [None, "", "the the", texts[0], "word\x00word, " * 30000]
    docs = list(enumerate(texts))
    target = ["the court of law", None, "1st law-court", ""]
    got = draw(
        spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, rank long").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
    ).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == plain_draw(docs, target)


def test_draw_without_rows_ids_or_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw(none, none).count() == 0
    rows = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (3, None), (3, None)], none.schema)
    got = draw(rows, none, percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got) == [(0, 1), (0, 2), (3, 0), (3, 0)]
