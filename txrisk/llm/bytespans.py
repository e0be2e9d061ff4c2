"""Words of UTF-8 texts as spans of one byte buffer, found with array operations.

Texts arrive as Arrow batches, whose bytes lie one after another in memory, so
a whole batch is split at once and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21  # texts handled at once; a longer text is handled alone

_CODES = np.arange(256)
# Anything but a space and the control characters from tab to carriage return.
NOT_BLANK = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
# Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([chr(c).isalnum() or c >= 128 for c in _CODES])
AS_IS = _CODES.astype(np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)


@dataclass
class Words:
    """Words of some texts, written one after another with a space behind each."""

    text: np.ndarray  # for each word, the number of its text
    start: np.ndarray  # its place in ``joined``
    length: np.ndarray
    joined: np.ndarray
    first: np.ndarray  # for each text, the number of its first word, and the end of the last


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches, cut so that the texts of a piece stay within CHUNK_BYTES."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def words(texts: pa.BinaryArray, word_bytes: np.ndarray, written: np.ndarray = AS_IS) -> Words:
    """Longest runs of ``word_bytes`` in each text, their bytes replaced as ``written`` says.

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    length = ends - starts
    after = np.cumsum(length + 1)
    joined = np.full(after[-1] if len(after) else 0, 32, np.uint8)
    place = np.ones(len(joined), bool)
    place[after - 1] = False
    joined[place] = written[data[inside]]
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(text, after - length - 1, length, joined, first)


def span_bytes(joined: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all spans in a row, the distance of each from its span's end, and where spans begin."""
    begin = np.cumsum(length) - length
    total = int(length.sum())
    place = np.arange(total) + np.repeat(start - begin, length)
    distance = np.repeat(start + length - 1, length) - place
    return joined[place], distance, begin
