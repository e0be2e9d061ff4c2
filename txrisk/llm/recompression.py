"""Names for runs and pairs of words that equal passages share.

Words are first replaced by 64-bit names.  A round then gives runs of one name,
or pairs of neighbouring names, a name of their own, made from its parts alone,
so every task of a job names equal things alike.  In each round one bit of a name
says whether it may begin or end a pair, so pairs never overlap and need no
knowledge of the rest of the text.  Equal passages thus get equal names, but for
a few at their ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from txrisk.llm.bytespans import Words, span_bytes

ROUNDS = 3  # of pairs, for names inside one window
HIGH_ROUNDS = (13, 17, 21, 25, 29)  # after these a symbol covers some 30 to 3000 words
_NEAR = 64  # bytes of a word that are looked up in the table; longer words are hashed one by one
_RANDOM = np.random.default_rng(29)
_TABLE = _RANDOM.integers(0, 2**64, _NEAR * 256, dtype=np.uint64)
_ODD = _RANDOM.integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit name for each ordered pair."""
    h = (a * _ODD[0]) ^ (b + _ODD[1])
    for odd in (_ODD[1], _ODD[2]):
        h = (h ^ (h >> np.uint64(32))) * odd
    return h ^ (h >> np.uint64(29))


def word_names(words: Words) -> np.ndarray:
    """A 64-bit name for each word, made of its bytes."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    values, distance, begin = span_bytes(words.joined, words.start, np.minimum(words.length, _NEAR))
    names = np.bitwise_xor.reduceat(_TABLE[distance * 256 + values], begin)
    for i in np.flatnonzero(words.length > _NEAR):
        names[i] = xxhash.xxh3_64_intdigest(words.joined[words.start[i] : words.start[i] + words.length[i]].tobytes())
    return names


@dataclass
class Symbols:
    """Names in text order, the places each covers, and the places that it was decided by."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def neighbours(self) -> tuple[np.ndarray, ...]:
        """What decided the symbol before each one, and the one behind it."""
        far = np.iinfo(np.int64).max // 4
        before = [np.concatenate([[-far], x[:-1]]) for x in (self.low, self.high)]
        behind = [np.concatenate([x[1:], [far]]) for x in (self.low, self.high)]
        return before[0], before[1], behind[0], behind[1]


def name_runs(s: Symbols) -> tuple[Symbols, np.ndarray]:
    """Runs of one name as one symbol each; also which symbols are new."""
    same = (s.name[1:] == s.name[:-1]) & (s.start[1:] == s.end[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~same]))
    count = np.diff(np.append(head, len(s.name)))
    last = head + count - 1
    name = np.where(count > 1, mixed(s.name[head], count.astype(np.uint64)), s.name[head])
    low, _, _, high = s.neighbours()
    return Symbols(name, s.start[head], s.end[last], low[head], high[last]), count > 1


def name_pairs(s: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    """Pairs of a name with the bit and one without it as one symbol each; also which are new."""
    opens = (s.name >> np.uint64(bit)) & np.uint64(1) == 1
    first = np.flatnonzero(opens[:-1] & ~opens[1:] & (s.start[1:] == s.end[:-1]))
    # A symbol stays single because of the neighbour it might have joined.
    low_before, high_before, low_behind, high_behind = s.neighbours()
    low = np.minimum(s.low, np.where(opens, low_behind, low_before))
    high = np.maximum(s.high, np.where(opens, high_behind, high_before))
    name, end = s.name.copy(), s.end.copy()
    name[first], end[first] = mixed(s.name[first], s.name[first + 1]), s.end[first + 1]
    low[first] = np.minimum(s.low[first], s.low[first + 1])
    high[first] = np.maximum(s.high[first], s.high[first + 1])
    new, kept = np.zeros(len(name), bool), np.ones(len(name), bool)
    new[first], kept[first + 1] = True, False
    return Symbols(*(x[kept] for x in (name, s.start, end, low, high))), new[kept]


def high_symbols(words: Words, names: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and end of the symbols of ``least`` or more words after each of HIGH_ROUNDS."""
    place = np.arange(len(names)) + words.text  # a gap between texts keeps their words apart
    symbols, found = Symbols(names, place, place + 1, place, place + 1), []
    for i in range(HIGH_ROUNDS[-1] if len(names) else 0):
        symbols, _ = name_runs(symbols)
        symbols, _ = name_pairs(symbols, i)
        if i + 1 in HIGH_ROUNDS:
            long = symbols.end - symbols.start >= least
            found.append([x[long] for x in (symbols.name, symbols.start, symbols.end)])
    name, start, end = (np.concatenate(x) for x in zip(*found)) if found else (names, place, place)
    gaps = words.text[np.searchsorted(place, start)] if len(start) else start
    return name, start - gaps, end - gaps


def span_checks(names: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words from ``start`` to ``end``, from running totals over all words."""
    with_powers = []
    for factor in (_ODD[0], np.uint64(pow(int(_ODD[0]), -1, 2**64))):
        powers = np.full(len(names) + 1, factor, np.uint64)
        powers[0] = 1
        with_powers.append(np.multiply.accumulate(powers))
    rising, falling = with_powers
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(names * rising[:-1], dtype=np.uint64)])
    return (totals[end] - totals[start]) * falling[start]


def window_names(words: Words, names: np.ndarray, size: int) -> np.ndarray:
    """For each word, the name of the longest symbol inside the ``size`` words from there.

    Only symbols decided by those words alone count, so equal windows have equal
    names wherever they stand.  Windows that run past their text have no meaning.
    """
    if not len(names):
        return names
    # Texts lie ``size`` places apart, so that no window and no pair spans two.
    place = np.arange(len(names)) + words.text * size
    best = np.zeros(place[-1] + 1 + size, np.uint64)

    def offer(s: Symbols, new: np.ndarray) -> None:
        new = new & (s.high - s.low <= size)
        low, width = s.low[new], (s.high - s.low)[new]
        length = np.minimum(s.end - s.start, 15)[new].astype(np.uint64)
        rank = (length << np.uint64(60)) | (s.name[new] >> np.uint64(4))
        for back in range(size):
            held = (width + back <= size) & (low >= back)
            np.maximum.at(best, low[held] - back, rank[held])

    symbols = Symbols(names, place, place + 1, place, place + 1)
    offer(symbols, np.ones(len(names), bool))
    symbols, new = name_runs(symbols)
    offer(symbols, new)
    for bit in range(ROUNDS):
        symbols, new = name_pairs(symbols, bit)
        offer(symbols, new)
    return best[place]
