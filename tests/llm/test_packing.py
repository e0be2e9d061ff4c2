"""Packed sequences put back together into the documents' ids."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from txrisk.llm.packing import byte_level_encoding, combinations, default_tokenizer, encoder, pack, repeat_counts


def test_pieces_give_the_documents_back(spark):
    texts = ["word " * (i * 7919 % 700) for i in range(600)] + [None, "", "long text " * 9000, "same"] + ["same"] * 40
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(7)
    pieces = pack(docs, default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert all(p.doc_tokens == len(ids) for p in parts)
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts) <= 2048
    assert sum(p.length for p in pieces) > 0.97 * 2048 * (len(by_sequence) - 1)


def test_counts_use_up_a_histogram_that_fits():
    parts = combinations(16)
    histogram = np.zeros(17, dtype=int)
    for combination in parts[::3]:
        np.add.at(histogram, combination[combination > 0], 50)
    counts = repeat_counts(histogram, parts)
    used = sum(np.bincount(p, minlength=17) * n for p, n in zip(parts, counts))
    assert (used[1:] <= histogram[1:]).all() and used[1:].sum() >= 0.95 * histogram.sum()


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_fast_encoding_gives_the_tokenizers_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    every = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b1{c} {c}.{c}{c} x" for c in every[at : at + 4096]) for at in range(0, len(every), 4096)]
    texts += ["", "it's <|endoftext|> <|endoftext", " " * 1_000_000 + "x", "ab" * 50_000, "\r\n\t \n"]
    assert byte_level_encoding(default_tokenizer()) is not None
    assert encoder(default_tokenizer())(texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_other_tokenizers_encode_for_themselves():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert byte_level_encoding(path) is None
    tokenizer = Tokenizer.from_file(path)
    assert encoder(path)(["Two Words"]) == [tokenizer.encode("Two Words", add_special_tokens=False).ids]
