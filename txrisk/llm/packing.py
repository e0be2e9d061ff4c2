"""Packing of tokenized documents into training sequences.

A document's full windows become sequences of their own.  What remains is
rounded up to length bins; combinations of up to three bins that fill a window
are enumerated, and non-negative least squares finds how often to repeat each
so that together they use up the histogram of bins.  The counts are rounded,
filled up greedily, and the documents left over are laid end to end and cut at
the window's length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.session import new_work_dir

WINDOW = 2048
BIN = 8
END_ID = 1
# How byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TEXTS = 64  # tokenized at once


def combinations(units: int) -> np.ndarray:
    """One row per multiset of up to three bins that fill ``units``; unused places hold 0."""
    parts = [(a, b, units - a - b) for a in range(units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    return np.array([p for p in parts if p[2] > 0])


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x`` >= 0 with the smallest ``|a x - b|``, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(2 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, b.max()):
            break
        used[best] = True
        while used.any():
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            x += np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300)) * (trial - x)
            used &= x > 1e-12
            x[~used] = 0.0
    return x


def repeat_counts(histogram: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """How often to repeat each combination without using a bin more often than it occurs."""
    bins = len(histogram)
    uses = np.zeros((bins, len(parts)))
    for place in parts.T:
        np.add.at(uses, (place, np.arange(len(parts))), 1)
    uses[0] = 0
    solved = least_squares(uses[1:], histogram[1:].astype(float))
    left, counts = histogram.astype(np.int64), np.zeros(len(parts), dtype=np.int64)
    # First the rounded solution, then whatever more the rest of the histogram allows.
    for wish in (np.rint(solved), np.full(len(parts), np.inf)):
        for c in np.argsort(-solved, kind="stable"):
            need = uses[:, c]
            n = int(min(wish[c], (left[need > 0] // need[need > 0]).min()))
            counts[c] += n
            left -= (n * need).astype(np.int64)
    return counts


def _byte_of_character() -> dict[str, int]:
    """The bytes behind the printable characters that byte-level vocabularies are written in."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(path: str) -> tiktoken.Encoding | None:
    """The tokenizer of ``path`` as a table of byte ranks, which encodes several times faster.

    None unless it is plain byte-level BPE whose ids follow the order of its merges.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    plain = (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not (spec.get("normalizer") or spec.get("truncation") or spec.get("padding"))
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        return None
    special = {t["content"]: t["id"] for t in added}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in merges]
    byte = _byte_of_character()
    words = {w: i for w, i in model["vocab"].items() if w not in special}
    if merged != sorted(set(merged)) or len(words) != len(byte) + len(merged) or not byte.keys() <= words.keys():
        return None
    ranks = {bytes(byte[c] for c in w): i for w, i in words.items()}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to their ids under the tokenizer of ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, fast = Tokenizer.from_file(path), byte_level_encoding(path)

    def plain(texts: list[str]) -> list[list[int]]:
        return [c.ids for c in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ranked(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern matcher
            return plain([text])[0]

    return (lambda texts: [ranked(t) for t in texts]) if fast else plain


def _tokenize(path: str, end_id: int, stored: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.iloc[at : at + _TEXTS]
                ids = [np.array([*i, end_id], dtype=stored) for i in encode([t or "" for t in part["text"]])]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].astype("Int64"), "ids": [i.tobytes() for i in ids], "n": [len(i) for i in ids]}
                )

    return run


def _before(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the earlier rows of the same ``group``.

    Sums run within the stored parts of the table; a part's start comes from
    the totals of the parts before it, one small row each.
    """
    part = F.shiftright("row", 33)
    rows = rows.withColumn("part", part)
    totals = rows.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("g", "p", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begins"))
    within = Window.partitionBy("part", group).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    both = rows.join(starts, (F.col(group) == F.col("g")) & (F.col("part") == F.col("p")))
    return both.withColumn(name, F.col("begins") + F.col("inside")).drop("g", "p", "part", "begins", "inside")


def _slots(parts: np.ndarray, counts: np.ndarray, bins: int):
    """A function from bins and ranks in them to sequences (-1 where none is left) and places."""
    base = np.cumsum(counts) - counts
    table = []
    for b in range(bins):
        combo, place = np.nonzero((parts == b) & (counts > 0)[:, None] & (b > 0))
        table.append((np.cumsum(counts[combo]), base[combo], counts[combo], place))

    def find(b: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends, first, size, place = table[b]
        if not len(ends):
            return np.full(len(rank), -1), np.zeros(len(rank), dtype=np.int64)
        k = np.searchsorted(ends, rank, side="right")
        some = np.minimum(k, len(ends) - 1)
        return np.where(k < len(ends), first[some] + rank - (ends - size)[some], -1), place[some]

    return find


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents with their ``ids`` (unsigned 32-bit, little-endian) and places.

    Each document is its text's ids and ``end_id``; a null text counts as
    empty.  Repeated rows and null ids are documents of their own, extra columns
    are ignored, and an empty table gives no rows.  ``tokenizer`` is the path of
    a tokenizer file that the driver and every executor can read.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")
    # Ids are kept in 16 bits until the output where the vocabulary allows it.
    largest = max([end_id, *Tokenizer.from_file(tokenizer).get_vocab().values()])
    stored = "<u2" if largest < 1 << 16 else "<u4"
    tokens = docs.select("doc_id", "text").mapInPandas(_tokenize(tokenizer, end_id, stored), "doc_id long, ids binary, n long")
    tokens.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")

    rest = F.col("n") % window
    lengths = tokens.select("row", F.floor(F.col("n") / window).alias("full"), rest.alias("rest"), F.ceil(rest / BIN).alias("bin"))
    histogram = np.zeros(window // BIN + 1, dtype=np.int64)
    n_full = 0
    for bin_, count, full in lengths.groupBy("bin").agg(F.count("*"), F.sum("full")).collect():
        histogram[bin_] = count if bin_ else 0
        n_full += full
    parts = combinations(window // BIN)
    counts = repeat_counts(histogram, parts)
    find, n_windows = _slots(parts, counts, len(histogram)), int(counts.sum())

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b, rows in batch.groupby("bin"):
                sequence, place = find(int(b), rows["rank"].to_numpy())
                yield rows.drop(columns=["bin", "rank"]).assign(sequence=sequence, place=place)

    ranked = _before(lengths.withColumn("one", F.lit(1)), "bin", "one", "rank").drop("one")
    assigned = ranked.mapInPandas(assign, "row long, full long, rest long, sequence long, place long")
    assigned.write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")

    def piece(start: Column, length: Column, sequence: Column, offset: Column) -> Column:
        columns = {"start": start, "length": length, "sequence_id": sequence, "offset": offset}
        return F.struct(*[c.cast("long").alias(n) for n, c in columns.items()])

    cut_at = F.col("full") * window
    ahead = Window.partitionBy("sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    fitted = assigned.where("sequence >= 0").withColumn("offset", F.coalesce(F.sum("rest").over(ahead), F.lit(0)))
    fitted = fitted.select("row", "full", F.array(piece(cut_at, F.col("rest"), F.col("sequence"), F.col("offset"))).alias("pieces"))
    loose = _before(assigned.where("sequence < 0").withColumn("all", F.lit(0)), "all", "rest", "at")
    room = F.least(F.col("rest"), window - F.col("at") % window)
    sequence = n_windows + n_full + F.floor(F.col("at") / window)
    laid = F.array(
        piece(cut_at, room, sequence, F.col("at") % window),
        piece(cut_at + room, F.col("rest") - room, sequence + 1, F.lit(0)),
    )
    loose = loose.select("row", "full", F.filter(laid, lambda p: p["length"] > 0).alias("pieces"))
    whole = _before(lengths.where("full > 0").withColumn("all", F.lit(0)), "all", "full", "first")
    whole = whole.select(F.col("row").alias("r"), "first")
    placed = fitted.unionByName(loose).join(whole, F.col("row") == F.col("r"), "left").drop("r")
    windows = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("full") - 1),
        lambda i: piece(i * window, F.lit(window), n_windows + F.col("first") + i, F.lit(0)),
    )
    pieces = F.when(F.col("full") > 0, F.concat(windows, "pieces")).otherwise(F.col("pieces"))
    both = tokens.join(placed.select("row", pieces.alias("pieces")), "row")

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            out = []
            for doc_id, ids, n, found in zip(batch["doc_id"].astype("Int64"), batch["ids"], batch["n"], batch["pieces"]):
                ids = np.frombuffer(ids, stored).astype("<u4")
                for p in found:
                    cut = ids[p["start"] : p["start"] + p["length"]].tobytes()
                    out.append((doc_id, p["start"], p["length"], n, p["sequence_id"], p["offset"], cut))
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return both.select("doc_id", "ids", "n", "pieces").mapInPandas(slices, schema)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all stored documents, with a checksum in place of their ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
