"""Removal of long passages that an earlier document already holds.

Words are named in rounds (see ``recompression``), so that equal passages share
names, and names are compared instead of texts, the long ones first:

1. Symbols of many words.  Where a smaller document holds the same symbol, every
   window of words inside it is a repeat, whatever its number.
2. The other windows take the name of their longest interior symbol.  Neighbouring
   windows mostly share a name, so far fewer names than words are shuffled.
3. Only windows whose name occurs in several documents are compared as a whole.

A passage may stand in a large part of all documents.  Each task therefore settles
what its own texts decide, and sends one document's row of a repeated name onwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import bytespans
from txrisk.llm.recompression import high_symbols, mixed, span_checks, window_names, word_names

WINDOW = 13
HIGH_EXTRA = 3  # words by which a symbol of many words is longer than a window, at least
# A stretch of windows is one number: its document's copy, its first word, and its length less
# one in the last byte.  With the columns in this order, a row of them compresses best.
_FOUND = "one long, doc_id long, stretch long, two long, known boolean"

Batches = Iterator[pa.RecordBatch]


def _marked(chunk: pa.RecordBatch, column: str, words: bytespans.Words) -> np.ndarray:
    """Whether each word begins a window that the stretches in ``column`` list for its own text."""
    text = np.repeat(np.arange(len(chunk)), chunk[column].value_lengths().fill_null(0).to_numpy())
    stretch = chunk[column].flatten().to_numpy()
    mine = stretch >> 40 == chunk["copy"].to_numpy()[text]
    text, stretch = text[mine], stretch[mine]
    at = words.first[text] + (stretch >> 8 & 0xFFFFFFFF)
    end = at + (stretch & 0xFF) + 1
    room = len(words.start) + 1
    return np.cumsum(np.bincount(at, minlength=room) - np.bincount(end, minlength=room))[:-1] > 0


def _grouped(doc: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each row, the smallest and largest document with its two keys, and whether it speaks for them."""
    order = np.lexsort([doc, two, one])
    change = np.ones(len(order), bool)
    change[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    begin = np.flatnonzero(change)
    size = np.diff(np.append(begin, len(order)))
    smallest, largest = np.empty_like(doc), np.empty_like(doc)
    smallest[order] = np.repeat(doc[order][begin], size)
    largest[order] = np.repeat(doc[order][begin + size - 1], size)
    speaks = np.zeros(len(order), bool)
    speaks[order[begin]] = True
    return smallest, largest, speaks


def _rows(chunk, words, one, two, at, count, known, moved) -> pa.RecordBatch:
    """Found stretches as rows; those ``moved`` need no answer and get a key of their own."""
    one = np.where(moved, mixed(one, at.astype(np.uint64)), one)
    pieces = (count + 255) // 256
    row = np.repeat(np.arange(len(at)), pieces)
    skipped = 256 * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    text = words.text[at[row]]
    stretch = chunk["copy"].to_numpy()[text].astype(np.int64) << 40 | (at[row] + skipped - words.first[text]) << 8
    stretch |= np.minimum(count[row] - skipped, 256) - 1
    columns = [one[row].view(np.int64), chunk["doc_id"].to_numpy()[text], stretch, two[row].view(np.int64), known[row]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["one", "doc_id", "stretch", "two", "known"])


def _long_repeats(size: int) -> Callable[[Batches], Batches]:
    """Symbols of many words: ``known`` if a smaller document of the chunk has the same."""

    def find(batches: Batches) -> Batches:
        for chunk in bytespans.chunks(batches):
            words = bytespans.words(chunk["text"], bytespans.NOT_BLANK)
            names = word_names(words)
            name, start, end = high_symbols(words, names, size + HIGH_EXTRA)
            check = span_checks(names, start, end)
            doc = chunk["doc_id"].to_numpy()[words.text[start]]
            known = doc > _grouped(doc, name, check)[0]
            yield _rows(chunk, words, name, check, start, end - start - size + 1, known, known)

    return find


def _named_windows(size: int) -> Callable[[Batches], Batches]:
    """Stretches of windows with one name: ``known`` if another document of the chunk has the name."""

    def find(batches: Batches) -> Batches:
        for chunk in bytespans.chunks(batches):
            words = bytespans.words(chunk["text"], bytespans.NOT_BLANK)
            names = window_names(words, word_names(words), size)
            open_ = np.arange(len(names)) + size <= words.first[words.text + 1]
            open_ &= ~_marked(chunk, "sure", words)
            head = open_.copy()
            head[1:] &= (names[1:] != names[:-1]) | (words.text[1:] != words.text[:-1]) | ~open_[:-1]
            at = np.flatnonzero(head)
            count = np.bincount(np.cumsum(head)[open_] - 1, minlength=len(at))
            name, doc = names[at], chunk["doc_id"].to_numpy()[words.text[at]]
            none = np.zeros(len(at), np.uint64)
            smallest, largest, speaks = _grouped(doc, name, none)
            known = smallest < largest
            yield _rows(chunk, words, name, none, at, count, known, known & ~speaks)

    return find


def _whole_windows(size: int) -> Callable[[Batches], Batches]:
    """Windows by all their words: ``known`` if a smaller document of the chunk has the same."""

    def find(batches: Batches) -> Batches:
        for chunk in bytespans.chunks(batches):
            words = bytespans.words(chunk["text"], bytespans.NOT_BLANK)
            names = word_names(words)
            at = np.flatnonzero(_marked(chunk, "shared", words))
            one = span_checks(names, at, at + size)
            # 32 more bits, from other names for the same words.
            two = span_checks(mixed(names, names), at, at + size) >> np.uint64(32)
            doc = chunk["doc_id"].to_numpy()[words.text[at]]
            known = doc > _grouped(doc, one, two)[0]
            yield _rows(chunk, words, one, two, at, np.ones(len(at), np.int64), known, known)

    return find


def _kept(size: int) -> Callable[[Batches], Batches]:
    """Texts without the words of the listed windows."""

    def cut(batches: Batches) -> Batches:
        for chunk in bytespans.chunks(batches):
            words = bytespans.words(chunk["text"], bytespans.NOT_BLANK)
            at = np.flatnonzero(_marked(chunk, "sure", words) | _marked(chunk, "repeated", words))
            room = len(words.start) + 1
            stays = np.cumsum(np.bincount(at, minlength=room) - np.bincount(at + size, minlength=room))[:-1] == 0
            n, n_kept = np.diff(words.first), np.bincount(words.text[stays], minlength=len(chunk))
            # Each word brings the space behind it, but for the last one of a text.
            held = np.repeat(stays, words.length + 1)
            last = np.flatnonzero(stays)[np.cumsum(n_kept)[n_kept > 0] - 1]
            held[words.start[last] + words.length[last]] = False
            length = np.bincount(words.text[stays], weights=words.length[stays] + 1, minlength=len(chunk))
            offsets = np.append(0, np.cumsum(length.astype(np.int64) - (n_kept > 0)))
            kept = pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(offsets), pa.py_buffer(words.joined[held]))
            columns = [chunk["doc_id"], pa.array(n), pa.array(n - n_kept), kept.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return cut


def _by_document(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list("stretch").alias(name))


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each document without the words that repeat a smaller document's passages.

    A word goes if some ``size`` consecutive words around it also stand, in that
    order, in a document with a smaller ``doc_id``; what is removed elsewhere plays no
    part.  ``kept`` holds the remaining words with a space between them.  Null and
    empty texts have no words.  Rows that share an id never repeat each other, and a
    document with a null id stays whole and repeats nothing.  Columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select("doc_id", "text")
    # The texts are shuffled by id once and serve every step, as long as all steps start from the
    # same plain columns; ``copy`` tells rows with one id apart.
    apart = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    placed = rows.where("doc_id IS NOT NULL").repartition("doc_id").withColumn("copy", F.row_number().over(apart) - 1)

    same = Window.partitionBy("one", "two")
    earlier = F.col("known") | (F.col("doc_id") > F.min("doc_id").over(same))
    several = F.col("known") | (F.max("doc_id").over(same) > F.min("doc_id").over(same))

    symbols = placed.select("doc_id", text, "copy").mapInArrow(_long_repeats(size), _FOUND)
    sure = _by_document(symbols.withColumn("hit", earlier).where("hit"), "sure")
    judged = placed.join(sure, "doc_id", "left")

    named = judged.select("doc_id", text, "copy", "sure").mapInArrow(_named_windows(size), _FOUND)
    shared = _by_document(named.withColumn("hit", several).where("hit"), "shared")

    whole = placed.join(shared, "doc_id", "left").select("doc_id", text, "copy", "shared")
    whole = whole.mapInArrow(_whole_windows(size), _FOUND)
    repeated = _by_document(whole.withColumn("hit", earlier).where("hit"), "repeated")

    listed = F.lit(None).cast("array<long>")
    unnamed = rows.where("doc_id IS NULL").select("*", F.lit(0).alias("copy"), listed.alias("sure"), listed.alias("repeated"))
    return (
        judged.join(repeated, "doc_id", "left")
        .unionByName(unnamed)
        .select("doc_id", text, "copy", "sure", "repeated")
        .mapInArrow(_kept(size), "doc_id long, n_words long, n_removed long, kept string")
    )


def clean_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words kept of each stored document, with a digest of them."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
