"""Chat conversations as prefix trees of tokens.

Conversations are sorted by their turns, so those that share initial turns are
neighbours.  Each block of neighbours is written as one token sequence in which
a shared turn stands once, depth first.  A turn's tokens carry position ids that
continue its parent's, and the intervals of its ancestors, which are all that it
may attend to besides itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_TOKENS = 1 << 16  # a block ends with the conversation that reaches this
BLOCK_CONVERSATIONS = 2048
TRAINED_ROLE = "assistant"
_SPAN = "struct<start:int,stop:int>"
BLOCKS = (
    "ids binary, positions binary,"
    f" turns array<struct<start:int,stop:int,loss:{_SPAN},ancestors:array<{_SPAN}>>>,"
    " conversations array<struct<conv_id:bigint,turn:int>>"
)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside, as do those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Block:
    """Turns of neighbouring conversations, written depth first."""

    def __init__(self) -> None:
        self.ids, self.positions, self.turns, self.conversations = [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # open turns and their numbers

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encode) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            above = [self.turns[i] for _, i in self.path]
            depth = sum(t["stop"] - t["start"] for t in above)
            head, body, tail = (encode(s) for s in (f"<|im_start|>{_role(role)}\n", escape(text), "<|im_end|>\n"))
            start = len(self.ids)
            self.ids += head + body + tail
            self.positions += range(depth, depth + len(self.ids) - start)
            first = start + len(head)
            loss = {"start": first, "stop": first + len(body) if role == TRAINED_ROLE else first}
            ancestors = [{"start": t["start"], "stop": t["stop"]} for t in above]
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "stop": len(self.ids), "loss": loss, "ancestors": ancestors})
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_TOKENS or len(self.conversations) >= BLOCK_CONVERSATIONS

    def row(self) -> pd.DataFrame:
        ids, positions = (np.array(v, dtype="<u4").tobytes() for v in (self.ids, self.positions))
        return pd.DataFrame({"ids": [ids], "positions": [positions], "turns": [self.turns], "conversations": [self.conversations]})


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Blocks of all conversations in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Null texts and roles count as empty; rows with a null ``conv_id`` form one
    conversation; repeated rows are repeated turns, and ties in ``turn`` go by role
    and text; extra columns are ignored; an empty table gives no rows.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.array_sort(F.collect_list(F.struct("turn", *texts)))
    whole = rows.groupBy("conv_id").agg(turns.alias("turns"))
    key = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    # The id in the key lets copies of one conversation spread over many tasks.
    near = whole.withColumn("key", key).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool, block = Tokenizer.from_file(tokenizer), _Block()

        def encode(text: str) -> list[int]:
            return tool.encode(text, add_special_tokens=False).ids

        for batch in batches:
            for conv_id, found in zip(batch["conv_id"], batch["turns"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                block.add(conv_id, [(t["role"], t["text"]) for t in found], encode)
                if block.full():
                    yield block.row()
                    block = _Block()
        if block.conversations:
            yield block.row()

    # Ids travel as text: a column with nulls would turn them into floating point.
    return near.select(F.col("conv_id").cast("string"), "turns").mapInPandas(write, BLOCKS)


def read_conversations(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """Digest of every conversation, decoded from the tokens its last turn attends to."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = Tokenizer.from_file(tokenizer)
        for batch in batches:
            for ids, turns, conversations in zip(batch["ids"], batch["turns"], batch["conversations"]):
                ids = np.frombuffer(ids, "<u4")

                def decode(span) -> str:
                    return tool.decode(ids[span["start"] : span["stop"]].tolist(), skip_special_tokens=False)

                by_start, digests, out = {t["start"]: t for t in turns}, {}, []
                for c in conversations:
                    if c["turn"] not in digests:
                        last = turns[c["turn"]]
                        path = [by_start[a["start"]] for a in last["ancestors"]] + [last]
                        text = "".join(map(decode, path))
                        found = [(_read_role(r), unescape(t)) for r, t in _TURN.findall(text)]
                        loss = "".join(unescape(decode(t["loss"])) for t in path)
                        whole = "".join(f"{r}\n{t}\n" for r, t in found)
                        hashes = [hashlib.sha256(s.encode()).hexdigest() for s in (whole, loss)]
                        digests[c["turn"]] = (len(found), hashes[0], len(loss), hashes[1], len(text))
                    out.append((c["conv_id"], *digests[c["turn"]]))
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return blocks.select("ids", "turns", "conversations").mapInPandas(read, schema)
