"""Licence statements in documents, by the Dice coefficient of word bigrams.

Text is normalised to lower-case words of letters and digits. Every run of words that
begins and ends with a bigram of a licence template is compared with that template; it
matches if its bigrams and the template's have a Dice coefficient of at least ``least``.
Bounds spare nearly all comparisons and no match: the coefficient limits a run's length
and asks for a least number of the template's bigrams in it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.flat_text import HashTable, blocks, mix, span_hashes
from salesmart.session import ship_package

TEXTS = os.path.join(os.path.dirname(__file__), "license_texts.txt")

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BYTE = mix(_LOWER + np.uint64(1))
# Bytes of other scripts count as letters, so their words stay whole.
_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def read_templates(path: str = TEXTS) -> list[tuple[str, str]]:
    """``(identifier, text)`` of each template in a file with ``== identifier`` lines."""
    with open(path, encoding="utf-8") as file:
        parts = ("\n" + file.read()).split("\n== ")[1:]
    return [tuple(x.strip() for x in part.split("\n", 1)) for part in parts]


def word_bigrams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's pairs of neighbouring words, and where the first and the second word begin."""
    word = np.r_[False, _WORD[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    hashes = span_hashes(_BYTE[data], starts, ends)
    text = np.searchsorted(offsets, starts, side="right")
    same = np.flatnonzero(text[1:] == text[:-1])
    return mix(hashes[same] * np.uint64(3) + hashes[same + 1]), starts[same], starts[same + 1]


class Templates:
    """The templates' bigrams, as bags of small numbers."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.names, self.least = [n for n, _ in templates], least
        raw = [text.encode() for _, text in templates]
        found = [word_bigrams(np.array([0, len(r)]), np.frombuffer(r, np.uint8))[0] for r in raw]
        known = np.unique(np.concatenate(found))
        self.table = HashTable(known, np.arange(len(known), dtype=np.int32))
        self.bags = [np.bincount(np.searchsorted(known, f), minlength=len(known)) for f in found]

    def _runs(self, bag: np.ndarray, known: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """First and last position, gain and coefficient of all runs that match one template."""
        size = int(bag.sum())
        longest = int(size * (2 - self.least) / self.least + 1e-9)
        fewest = max(1, int(np.ceil(size * self.least / (2 - self.least) - 1e-9)))
        hit = np.flatnonzero(bag[known])
        at, known = at[hit], known[hit]
        begins = np.flatnonzero(at[fewest - 1:] - at[:max(0, len(at) - fewest + 1)] < longest)
        if not size or not len(begins):
            return
        # Only hits within reach of a possible beginning matter.
        reach = np.zeros(len(at) + 1, np.int64)
        np.add.at(reach, begins, 1)
        np.add.at(reach, np.searchsorted(at, at[begins] + longest), -1)
        near = np.cumsum(reach[:-1]) > 0
        begins = (np.cumsum(near) - 1)[begins]
        at, known = at[near], known[near]
        # A hit counts in a run unless the run already holds its bigram as often as the template.
        order = np.argsort(known, kind="stable")
        earlier = np.arange(len(order)) - bag[known[order]]
        full = (earlier >= 0) & (known[order[earlier]] == known[order])
        spent = np.full(len(order), -1)
        spent[order[full]] = order[earlier[full]]
        ends = np.searchsorted(at, at[begins] + longest)
        width = int((ends - begins).max())
        rows = max(1, (1 << 20) // width)
        for a in range(0, len(begins), rows):
            begin = begins[a:a + rows, None]
            end = begin + np.arange(width)
            inside = end < ends[a:a + rows, None]
            end = np.minimum(end, len(at) - 1)
            counts = inside & (spent[end] < begin)
            shared = np.cumsum(counts, axis=1)
            both = at[end] - at[begin] + 1 + size
            i, j = np.nonzero(counts & (2 * shared >= self.least * both))
            yield at[begin[i, 0]], at[end[i, j]], 3 * shared[i, j] - both[i, j], 2 * shared[i, j] / both[i, j]

    def scan(self, known: np.ndarray, text: np.ndarray) -> list[tuple[int, int, str, float]]:
        """``(first bigram, last bigram, licence, coefficient)`` of the best runs, none of which overlap.

        ``known`` has the number of each bigram, -1 for one in no template, and ``text`` its text's number.
        The best run has the most shared bigrams after those that differ are taken off, so a longer
        licence with a name filled in goes before a shorter one that it contains word for word.
        """
        hit = np.flatnonzero(known >= 0)
        # Texts lie so far apart that no run reaches from one into the next.
        apart = len(known) + int(2 / self.least * max(map(np.sum, self.bags))) + 1
        found = [(*run, np.full(len(run[0]), n)) for n, bag in enumerate(self.bags) for run in self._runs(bag, known[hit], hit + text[hit] * apart)]
        if not found:
            return []
        first, last, gain, dice, name = (np.concatenate(x) for x in zip(*found))
        first, last = first % apart, last % apart
        order = np.lexsort((name, last, first, -dice, -gain))
        out, taken = [], bytearray(len(known))
        for i, j, n, d in zip(*(x[order].tolist() for x in (first, last, name, dice))):
            if taken.find(1, i, j + 1) < 0:
                taken[i:j + 1] = b"\1" * (j + 1 - i)
                out.append((i, j, self.names[n], d))
        return sorted(out)


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """``(key, licenses, matches)`` for every row of ``df``.

    ``licenses`` lists the identifiers found, once each and sorted; ``matches`` has for every
    place the first and last line, from 1, the identifier and the coefficient. Both are
    empty for a text without a licence, an empty or a NULL one.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(Templates(templates or read_templates(), least))
    match = pa.struct([("first_line", pa.int32()), ("last_line", pa.int32()), ("license", pa.string()), ("dice", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, offsets, data in blocks(batch.column(1)):
                found: list[list[dict]] = [[] for _ in range(stop - row)]
                hashes, first, second = word_bigrams(offsets, data)
                doc = np.searchsorted(offsets, first, side="right") - 1
                breaks = np.flatnonzero(data == 10)
                for i, j, name, dice in shared.value.scan(shared.value.table.get(hashes), doc):
                    before = np.searchsorted(breaks, offsets[doc[i]]) - 1
                    lines = np.searchsorted(breaks, [first[i], second[j]]) - before
                    found[doc[i]].append({"first_line": int(lines[0]), "last_line": int(lines[1]), "license": name, "dice": dice})
                names = [sorted({m["license"] for m in matches}) for matches in found]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:stop], pa.array(names, pa.list_(pa.string())), pa.array(found, pa.list_(match))],
                                                 ["key", "licenses", "matches"])

    schema = (f"key {df.schema[key].dataType.simpleString()}, licenses array<string>, "
              "matches array<struct<first_line: int, last_line: int, license: string, dice: double>>")
    return df.select(df[key].alias("key"), df[text].cast("string").alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)
