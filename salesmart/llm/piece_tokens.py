"""Encoding to and decoding from the pieces of a SentencePiece BPE model, vectorised.

Texts are cut where no piece of the vocabulary spans two neighbouring characters.
Each distinct stretch of a block is then encoded once: symbols of all stretches
lie in one flat array, every round finds each stretch's best-ranked pair by a
segmented minimum, merges it in all stretches at once, leftmost first, and
compacts the array until no pair is left.

Supported are BPE models with byte fallback that keep the text as it is, except
for a leading space and ``▁`` for spaces; any other model is refused.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.flat_text import SMALL_BLOCK, HashTable, blocks, gather_spans, span_hashes
from salesmart.session import ship_package

SPACE = "▁"
NO_RANK = np.int32(2**31 - 1)
# Piece types of the model format: normal text and single bytes.
LONGEST_SPACES = 16


class PieceModel:
    """The lookup tables of one model; small, picklable and shared by all tasks."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        if model.Normalize(" A  ﬁ ") != f"{SPACE}{SPACE}A {SPACE}ﬁ{SPACE}":
            raise ValueError(f"{model_path}: only models without text normalisation are supported")
        size = model.get_piece_size()
        self.size, self.end_id = size, model.eos_id()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = {p: i for i, p in enumerate(pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(model.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError(f"{model_path}: the model has no byte fallback")

        self.text = [p.replace(SPACE, " ").encode() if p in plain else b"" for p in pieces]
        for b, i in enumerate(self.byte_ids):
            self.text[i] = bytes([b])
        scores = np.array([model.get_score(i) for i in range(size)])
        # Equal scores share a rank: the pair further left goes first.
        _, rank = np.unique(-scores, return_inverse=True)
        self.rank = rank.astype(np.int32)

        pairs, inner = {}, set()
        # A pair of this rank may be merged everywhere at once, unless a merge can
        # give rise to a pair that has to go before the rest, or ranks are tied.
        together = np.bincount(rank)[rank] == 1
        for piece, i in plain.items():
            inner.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                a, b = plain.get(piece[:cut]), plain.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * size + b] = i
                    for part in (a, b):
                        together[part] &= rank[part] < rank[i]
        self.together = together
        self.pairs = HashTable(np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32))
        self.chars = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.inner = HashTable(np.array([ord(a) << 21 | ord(b) for a, b in inner], np.uint64),
                               np.ones(len(inner), np.int32))

    @cached_property
    def decimals(self) -> np.ndarray:
        return np.array([str(i).encode() for i in range(self.size)], object)

    @cached_property
    def texts(self) -> np.ndarray:
        return np.array(self.text, object)

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts whose UTF-8 bytes lie between the offsets, and each text's first id."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
        full = np.flatnonzero(np.diff(at))
        # Every text that has characters begins with one more space.
        codes = np.insert(np.where(codes == 32, ord(SPACE), codes), at[full], ord(SPACE))
        at = at + np.r_[0, np.cumsum(np.diff(at) > 0)]

        starts = self._stretches(codes, at[full])
        ends = np.r_[starts[1:], len(codes)]
        distinct, which = _distinct(codes, starts, ends)
        ids, first = self._merge(codes, starts[distinct], ends[distinct])
        lengths = np.diff(first)[which]
        out = ids[gather_spans(first[which], lengths)]
        return out, np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, at)]

    def _stretches(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where a stretch begins: no piece holds this character and the one before it."""
        if not len(codes):
            return np.empty(0, np.int64)
        begins = np.ones(len(codes), bool)
        begins[1:] = self.inner.get(codes[:-1].astype(np.uint64) << np.uint64(21) | codes[1:]) < 0
        space = codes == ord(SPACE)
        begins[texts] = True
        run = space & np.r_[True, ~space[:-1] | begins[1:]]
        begins |= run
        # Spaces merge from the left into the longest piece of spaces there is.
        where = np.flatnonzero(space & ~run)
        first = np.flatnonzero(run)
        if len(where):
            begins[where] |= (where - first[np.searchsorted(first, where) - 1]) % LONGEST_SPACES == 0
        return np.flatnonzero(begins)

    def _merge(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each stretch, and where each stretch's ids begin."""
        word = np.repeat(np.arange(len(starts)), ends - starts)
        raw = codes[gather_spans(starts, ends - starts)]
        symbol = self.chars[raw]
        # A character outside the vocabulary stands for itself and joins no pair.
        symbol = np.where(symbol < 0, raw.astype(np.int64) + self.size, symbol)
        merged, rank = self._pairs_at(symbol, word, np.arange(len(symbol)))
        done = []
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.r_[first, len(symbol)])
            open_words = best < NO_RANK
            if not open_words.all():
                keep = np.repeat(open_words, sizes)
                done.append((word[~keep], symbol[~keep]))
                word, symbol, merged, rank = word[keep], symbol[keep], merged[keep], rank[keep]
                best, sizes = best[open_words], sizes[open_words]
                if not len(symbol):
                    break
            chosen = np.flatnonzero(rank == np.repeat(best, sizes))
            same = np.r_[False, word[chosen[1:]] == word[chosen[:-1]]]
            # In a run of overlapping pairs every second one merges.
            run = np.r_[True, chosen[1:] != chosen[:-1] + 1] | ~same
            begin = np.flatnonzero(run)
            odd = (np.arange(len(chosen)) - np.repeat(begin, np.diff(np.r_[begin, len(chosen)]))) % 2 == 1
            chosen = chosen[~odd & (~same | self.together[merged[chosen]])]
            symbol[chosen] = merged[chosen]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            now = np.cumsum(keep)[chosen] - 1
            word, symbol, merged, rank = word[keep], symbol[keep], merged[keep], rank[keep]
            for near in (now, now[now > 0] - 1):
                merged[near], rank[near] = self._pairs_at(symbol, word, near)
        if not done:
            return np.empty(0, np.int32), np.zeros(1, np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol = self._fall_back(word[order], symbol[order])
        return symbol.astype(np.int32), np.r_[0, np.cumsum(np.bincount(word, minlength=len(starts)))]

    def _pairs_at(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and rank of the piece that each symbol makes with the next one."""
        after = np.minimum(at + 1, len(symbol) - 1)
        a, b = symbol[at], symbol[after]
        fits = (after > at) & (word[at] == word[after]) & (a < self.size) & (b < self.size)
        merged = np.full(len(at), -1, np.int32)
        merged[fits] = self.pairs.get((a[fits] * self.size + b[fits]).astype(np.uint64))
        return merged, np.where(merged < 0, NO_RANK, self.rank[merged])

    def _fall_back(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as byte pieces."""
        odd = symbol >= self.size
        if not odd.any():
            return word, symbol
        code = np.where(odd, symbol - self.size, 0)
        count = np.where(odd, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        out = np.repeat(symbol, count)
        raw = np.frombuffer("".join(map(chr, code[odd].tolist())).encode(), np.uint8)
        out[np.repeat(odd, count)] = self.byte_ids[raw]
        return np.repeat(word, count), out

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids in UTF-8, without the leading space; the end id has no text."""
        text = b"".join(self.texts[ids].tolist())
        return text[1:] if text[:1] == b" " else text


def _distinct(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each distinct stretch, and the distinct stretch of each occurrence."""
    which, keys = pd.factorize(span_hashes(codes.astype(np.uint64), starts, ends))
    distinct = np.empty(len(keys), np.int64)
    distinct[which[::-1]] = np.arange(len(which))[::-1]
    same = distinct[which]
    if np.array_equal(ends - starts, (ends - starts)[same]) and np.array_equal(
            codes, codes[gather_spans(starts[same], ends - starts)]):
        return distinct, which
    return np.arange(len(starts)), np.arange(len(starts))  # two stretches share a hash


def _encoded(batch: pa.RecordBatch, text: str, model: PieceModel, end: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, offsets) by blocks of a batch."""
    column = batch.column(batch.schema.get_field_index(text))
    for row, stop, offsets, data in blocks(column, SMALL_BLOCK):
        ids, first = model.encode(offsets, data)
        if end:
            ids = np.insert(ids, first[1:], model.end_id)
            first = first + np.arange(len(first))
        yield row, stop, ids, first


def encode_texts(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", end: bool = True) -> DataFrame:
    """``(key, ids)``: each text's piece ids; a NULL or empty text has only the end id, if asked for."""
    ship_package(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, ids, first in _encoded(batch, "text", model.value, end):
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:stop], lists], ["key", "ids"])

    kind = df.schema[key].dataType.simpleString()
    picked = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    return picked.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(df: DataFrame, model_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(key, text)``: the text of each list of piece ids; NULL ids give an empty text."""
    ship_package(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.value.decode(np.array(x or [], np.int64)).decode("utf-8", "replace")
                     for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = df.schema[key].dataType.simpleString()
    picked = df.select(df[key].alias("key"), df[ids].cast("array<int>").alias("ids"))
    return picked.mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def round_trip_digests(df: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: encode each text, decode its ids, digest both.

    The ids are digested as decimals joined by one space, the decoded text as
    UTF-8. Repeated keys give repeated rows; a NULL text counts as empty.
    """
    ship_package(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def digests(ids: np.ndarray) -> tuple[int, str, str]:
        written = b" ".join(model.value.decimals[ids].tolist())
        return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(model.value.decode(ids)).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [digests(ids[a:b]) for _, _, ids, first in _encoded(batch, "text", model.value, True)
                    for a, b in zip(first[:-1], first[1:])]
            if rows:
                counts, written, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(written), pa.array(decoded)],
                    ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[key].dataType.simpleString()
    picked = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    return picked.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)
