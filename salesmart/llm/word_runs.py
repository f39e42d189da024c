"""Periodic runs of words: stretches that repeat the same few words three times or more.

Such stretches come from stuck generators, broken exports and pasted tables. A run is a
stretch with smallest period ``q`` that no neighbouring word continues, at least ``3 * q``
and ``least`` words long.

Candidate periods come from pattern matching inside the text itself. The words are cut
into blocks of 1, 2, 4... words. A run of period ``q`` holds a block of length ``b`` with
``b <= q < 2 * b`` that occurs again ``q`` words later, so each block asks for its
occurrences in the window of ``b`` positions that begins ``b`` words after it. They form a
range of the suffix array, in which a wavelet tree finds the next position from a given
one on. Two occurrences are candidates themselves. Three or more form a progression whose
difference is a period of the block; the candidate is then how far that smaller
periodicity's beginning or end has moved. Every candidate is extended both ways and kept
only if it holds, so there are about two for each word and none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.session import ship_package

GRAM = 8  # words that must occur twice in a text before it is searched
TOGETHER = 1 << 15  # words searched at once, unless one text has more
RESULT = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For ``k`` = 0, 1...: numbers in sorted order of the ``2**k`` words from each position on.

    Equal numbers mean equal words. A block that the text's end cuts off equals no other.
    The last numbers all differ and thus order the suffixes.
    """
    names = [np.unique(words, return_inverse=True)[1]]
    while names[-1].max() + 1 < len(words):
        width, last = 1 << (len(names) - 1), names[-1]
        after = np.zeros(len(words), np.int64)
        after[:-width] = last[width:] + 1
        names.append(np.unique(last * (len(words) + 1) + after, return_inverse=True)[1])
    return names


class Successors:
    """A wavelet tree over a permutation that finds the smallest value from ``least`` on in a range."""

    def __init__(self, values: np.ndarray):
        self.ones = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            high = (values >> bit & 1).astype(bool)
            self.ones.append((bit, np.r_[0, np.cumsum(high)]))
            values = np.r_[values[~high], values[high]]

    def find(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of ``[low, high)`` that is at least ``least``, or ``none``."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, ones in self.ones:
            x, y = ones[a], ones[b]
            up = (least >> bit & 1).astype(bool)
            smaller += np.where(up, (b - y) - (a - x), 0)
            zeros = len(ones) - 1 - ones[-1]
            a, b = np.where(up, zeros + x, a - x), np.where(up, zeros + y, b - y)
        found = smaller < high - low
        a, b, rank, value = low, high, smaller, np.zeros(len(low), np.int64)
        for bit, ones in self.ones:
            x, y = ones[a], ones[b]
            left = (b - y) - (a - x)
            up = rank >= left
            zeros = len(ones) - 1 - ones[-1]
            value |= up.astype(np.int64) << bit
            rank = np.where(up, rank - left, rank)
            a, b = np.where(up, zeros + x, a - x), np.where(up, zeros + y, b - y)
            b = np.maximum(a, b)
        return np.where(found, value, none)


def _reach(names: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before, and from, positions ``i`` and ``j`` on are the same."""
    n = len(names[0])
    back, ahead = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    for k in reversed(range(len(names))):
        width, name = 1 << k, names[k]
        a, b = i - back - width, j - back - width
        back += width * ((a >= 0) & (b >= 0) & (name[np.maximum(a, 0)] == name[np.maximum(b, 0)]))
        a, b = i + ahead, j + ahead
        fits = np.maximum(a, b) + width <= n
        ahead += width * (fits & (name[np.where(fits, a, 0)] == name[np.where(fits, b, 0)]))
    return back, ahead


def periodic_runs(words: np.ndarray, least: int = 24) -> np.ndarray:
    """``(start, length, period)`` rows of all runs in a sequence of word numbers, by start and then period."""
    n = len(words)
    if n < max(least, 3):
        return np.empty((0, 3), np.int64)
    names = block_names(words)
    suffixes = np.argsort(names[-1])
    tree = Successors(suffixes)
    at, period = [], []
    for k, name in enumerate(names):
        width = 1 << k
        if 3 * width > n:
            break
        block = np.arange(0, n - width + 1, width)
        sorted_names = name[suffixes]
        low, high = (np.searchsorted(sorted_names, name[block], side) for side in ("left", "right"))
        end = block + 2 * width
        first = tree.find(low, high, np.minimum(block + width, n), n)
        one = first < np.minimum(end, n)
        block, low, high, end, first = (x[one] for x in (block, low, high, end, first))
        at.append(block)
        period.append(first - block)
        second = tree.find(low, high, first + 1, n)
        two = second < np.minimum(end, n)
        block, first, second = (x[two] for x in (block, first, second))
        # With more than two occurrences the block is periodic itself, by the distance between them.
        step = second - first
        back, ahead = _reach(names, block, block + step)
        back_after, ahead_after = _reach(names, first, second)
        at += [block, block, block]
        period += [second - block, first - back_after - block + back, first + ahead_after - block - ahead]
    at, period = np.concatenate(at), np.concatenate(period)
    fits = (period > 0) & (at + period < n)
    at, period = at[fits], period[fits]
    back, ahead = _reach(names, at, at + period)
    start, length = at - back, back + period + ahead
    long = length >= np.maximum(least, 3 * period)
    found = np.unique(np.c_[start, length, period][long], axis=0)
    # A multiple of a run's period spans the same words and sorts behind it.
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)]] if len(found) else found


def _repeated_stretches(words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
    """Where every few neighbouring words occur twice; all runs lie within such stretches.

    Different words with equal hashes can only add stretches.
    """
    gram = min(GRAM, max(1, least // 3))
    count = len(words) - gram + 1
    if len(words) < least:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(count, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return
    twice = np.zeros(count + 2, bool)
    twice[order[1:][same] + 1] = twice[order[:-1][same] + 1] = True
    for a, b in np.flatnonzero(twice[1:] != twice[:-1]).reshape(-1, 2).tolist():
        if b + gram - 1 - a >= least:
            yield a, b + gram - 1


def text_runs(texts: list[list[bytes]], least: int = 24) -> list[np.ndarray]:
    """The runs of each list of words, as ``periodic_runs`` returns them.

    Stretches of many texts are searched together, each with numbers of its own for its
    words and parted by a number that occurs once.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    numbers: list[int] = []
    places: list[tuple[int, int, int]] = []  # where a stretch begins here, its text, and where it begins there

    def search() -> None:
        runs = periodic_runs(np.array(numbers), least)
        begins = [p[0] for p in places]
        cuts = np.searchsorted(runs[:, 0], [*begins, len(numbers)])
        for (begin, text, start), a, b in zip(places, cuts[:-1], cuts[1:]):
            if b > a:
                found[text].append(runs[a:b] + [start - begin, 0, 0])
        numbers.clear()
        places.clear()

    used = 0
    for text, words in enumerate(texts):
        for a, b in _repeated_stretches(words, least):
            places.append((len(numbers), text, a))
            own: dict[bytes, int] = {}
            numbers += [own.setdefault(w, used + len(own)) for w in words[a:b]]
            used += len(own) + 1
            numbers.append(used - 1)
            if len(numbers) >= TOGETHER:
                search()
    if places:
        search()
    return [np.concatenate(f) if f else np.empty((0, 3), np.int64) for f in found]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run repeats after its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def _texts(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def collapse_runs(df: DataFrame, text: str = "text", least: int = 24) -> DataFrame:
    """``df`` with each text's words joined by one space, every run cut to its first period.

    A NULL text stays NULL.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index(text)
            texts = list(map(bytes.split, _texts(batch.column(i))))
            kept = [b" ".join(collapse(words, runs)) for words, runs in zip(texts, text_runs(texts, least))]
            column = pa.array(kept, pa.binary(), mask=batch.column(i).is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            yield batch.set_column(i, text, column)

    return df.mapInArrow(run, df.schema)


def describe_runs(df: DataFrame, key: str = "doc_id", text: str = "text", least: int = 24) -> DataFrame:
    """One row for every row of ``df``: its key, how many runs its text has, and the run that repeats most often.

    ``start`` (a word number from 0), ``length``, ``period`` and ``exponent_milli``, a
    thousandth of length / period, are NULL without a run; among equals the first start
    counts, then the smallest period. ``runs_sha256`` is a digest of all runs, one
    ``start,length,period`` a line, and ``collapsed_sha256`` one of the text that
    ``collapse_runs`` leaves. A NULL text has no words. Words are parted by the six ASCII
    white-space characters. Other columns of ``df`` are ignored.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts = list(map(bytes.split, _texts(batch.column(1))))
            for words, runs in zip(texts, text_runs(texts, least)):
                lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs.tolist())
                best = max(runs.tolist(), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
                out.append((len(runs), *best, best[1] * 1000 // best[2] if len(runs) else None,
                            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(collapse(words, runs))).hexdigest()))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            columns = [pa.array(x, t) for x, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", *(f.split()[0] for f in RESULT.split(", "))])

    rows = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, {RESULT}").withColumnRenamed("key", key)
