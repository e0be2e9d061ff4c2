"""CRC-32 of many spans at once from a table of byte contributions.

CRC-32 is linear: the checksum of a span is the XOR of what each byte adds,
which depends only on the byte and its distance from the end, and of a constant
for the length.  Contributions come from a table and are combined with
``bitwise_xor.reduceat``; spans longer than the table are folded block by block.
"""

from __future__ import annotations

import numpy as np

from txrisk.llm.bytespans import span_bytes

BLOCK = 64
_ONES = np.uint32(0xFFFFFFFF)


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


_TABLE = _byte_table()


def _next_byte(register: np.ndarray) -> np.ndarray:
    """The register after one more zero byte."""
    return (register >> np.uint32(8)) ^ _TABLE[register & np.uint32(0xFF)]


def _repeated(register: np.ndarray, times: int) -> np.ndarray:
    rows = [register]
    for _ in range(times):
        rows.append(_next_byte(rows[-1]))
    return np.stack(rows)


# What a byte adds at each distance from the end, flattened: [distance * 256 + byte].
_ADDED = _repeated(_TABLE, BLOCK - 1).ravel()
# The starting register after 0 to BLOCK zero bytes.
_STARTED = _repeated(np.array([_ONES]), BLOCK)[:, 0]
# The register after BLOCK zero bytes, for each value of each of its four bytes.
_MOVED = np.stack([_repeated(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), BLOCK)[-1] for i in range(4)])


def _sums(joined: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XOR of the contributions in each span, which has 1 to BLOCK bytes."""
    if not len(start):
        return np.zeros(0, np.uint32)
    values, distance, begin = span_bytes(joined, start, length)
    return np.bitwise_xor.reduceat(_ADDED[distance * 256 + values], begin)


def crc32(joined: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each span of ``joined``; no span is empty."""
    head = (length - 1) % BLOCK + 1
    register = _STARTED[head] ^ _sums(joined, start, head)
    long = np.flatnonzero(length > BLOCK)
    at = start[long] + head[long]
    end = start[long] + length[long]
    while len(long):
        old = register[long]
        moved = np.bitwise_xor.reduce([_MOVED[i][(old >> np.uint32(8 * i)) & np.uint32(0xFF)] for i in range(4)])
        register[long] = moved ^ _sums(joined, at, np.full(len(at), BLOCK))
        at = at + BLOCK
        more = at < end
        long, at, end = long[more], at[more], end[more]
    return register ^ _ONES
