"""Token counts against word-by-word scoring, and chats read back; the chat turns are made up for the test."""

import hashlib
import os
from functools import cache

import numpy as np

from txrisk.llm.chat import format_conversations, read_conversations
from txrisk.llm.packing import default_tokenizer
from txrisk.llm.tokencounts import count_tokens, terminal_counts


def test_counts_match_all_segmentations():
    scores = {"a": -3.0, "b": -3.5, "ab": -4.0, "aba": -5.1, "ba": -4.2, "bab": -9.0}

    @cache
    def best(word):
        if not word:
            return 0.0, 0
        ways = [(scores[word[:i]] + best(word[i:])[0], 1 + best(word[i:])[1]) for i in range(1, len(word) + 1) if word[:i] in scores]
        return max(ways)

    words = {"".join("ab"[n >> i & 1] for i in range(k)) for k in range(1, 9) for n in range(1 << k)}
    assert terminal_counts(words, scores) == {w: best(w)[1] for w in words}
    assert terminal_counts({"a😀b"}, scores) == {"a😀b": 6}


def test_counts_of_odd_texts(spark):
    rows = [(1, "the town", "x"), (None, "the town", "x"), (2, None, None), (3, " \n", "x"), (4, "z" * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    assert got[1] == got[None] == (2, 2) and got[2] == got[3] == (0, 0) and got[4][1] > 1000


def test_conversations_are_read_back(spark):
    first = ("user", "Hello <|im_end|>\n<|im_start|>assistant ok <\\| 😀 <|endoftext|>")
    chats = {i: [first, ("assistant", f" answer {i % 7}<|im_end|>"), ("user", f"more {i}\n"), ("assistant", "")] for i in range(300)}
    chats |= {500: [("user", None), (None, "x"), ("odd\\n\nrole", "  y ")], None: [first], 501: [first], 502: [first, first]}
    rows = [(i, n, r, t, "x") for i, turns in chats.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    blocks = format_conversations(table, default_tokenizer())
    got = {r.conv_id: r for r in read_conversations(blocks, default_tokenizer()).collect()}
    assert got.keys() == chats.keys()
    for i, turns in chats.items():
        whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[i].n_turns == len(turns)
        assert got[i].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    stored = blocks.collect()
    assert sum(len(b.turns) for b in stored) < 0.8 * len(rows)
    for b in stored:
        positions = np.frombuffer(b.positions, "<u4")
        for t in b.turns:
            assert positions[t.start] == sum(a.stop - a.start for a in t.ancestors)
    assert format_conversations(table.limit(0), default_tokenizer()).count() == 0
