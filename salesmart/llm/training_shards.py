"""Tokenised documents as binary shards in training order.

Documents become token ids, packed end to end into sequences of one length. A keyed
Feistel permutation gives every sequence its slot in the training order, walking its
cycle until the slot is within range; nothing is sorted by random numbers, and any
slot's place can be recomputed from the key. Sequences are then range-partitioned by
slot, and each shard is a file of equal strides that a trainer reads from front to
back and resumes at ``slot * stride``.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.llm.vectors import sorted_groups
from salesmart.session import scratch_dir, ship_package

# How the rank files' vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


ZSTD_LEVEL = 9  # for token ids on disk between the steps
PACKED = ["task", "number", "n_tokens", "doc_ids", "tokens"]
PLACED = ["slot", "shard", "n_tokens", "doc_ids", "tokens"]
# Splitting keeps a place for every character of a run of white space and fails at about a million.
LONG_SPACES = r"\s{100000,}"


class ByteEncoding:
    """A byte-level BPE from the content of a rank file, for texts with white space of any length."""

    def __init__(self, ranks: bytes):
        import regex
        import tiktoken

        pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self._texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=pairs, special_tokens={})
        self._long_spaces = regex.compile(LONG_SPACES)
        self.end = self._texts.n_vocab  # the first free id ends a document

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in self._long_spaces.finditer(text):
            # The last character of white space goes with what follows.
            stop = run.end() - (run.end() < len(text))
            ids += self._texts.encode_ordinary(text[at:run.start()]) + self.encode_piece(text[run.start():stop])
            at = stop
        return ids + self._texts.encode_ordinary(text[at:])

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of a text that is not to be split."""
        return self._pieces.encode_ordinary(piece)


def training_slots(index: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0 to ``count - 1``, fixed by ``key``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, rounds, np.uint64)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            x = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (x >> np.uint64(64) - half)
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def write_training_shards(df: DataFrame, rank_file: str, folder: str | None = None, key: str = "doc_id", text: str = "text",
                          length: int = 1024, per_shard: int = 16384, seed: int = 1) -> DataFrame:
    """``(slot, shard, position, n_tokens, doc_ids, path)``: one row for each sequence written.

    A document with NULL or no text is only its end id. Texts may be of any length. The last sequence of a task is
    filled up with end ids, which ``n_tokens`` leaves out. ``doc_ids`` lists the documents in
    a sequence, in order; a long document goes on in the next one. ``folder`` must be
    shared by the cluster; by default it is a new one under its shared folder. A shard
    appears under its name only when complete, so a repeated task does no harm.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = folder or scratch_dir(spark, "training-shards")
    with open(rank_file, "rb") as file:
        content = file.read()
    ranks = spark.sparkContext.broadcast(content)
    end = ByteEncoding(content).end
    kind = np.uint16 if end < 1 << 16 else np.uint32
    stride = length * np.dtype(kind).itemsize

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ByteEncoding(ranks.value)
        task, number = TaskContext.get().partitionId(), 0
        tokens, ids, sizes = [], [], []

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal tokens, ids, sizes, number
            flat = np.concatenate(tokens)
            whole = -(-len(flat) // length) if last else len(flat) // length
            begin = np.cumsum(sizes) - sizes
            rows, counts, docs = [], [], []
            for a in range(0, whole * length, length):
                part = flat[a:a + length]
                counts.append(len(part))
                rows.append(np.pad(part, (0, length - len(part)), constant_values=end).tobytes())
                docs.append(ids[np.searchsorted(begin, a, "right") - 1:np.searchsorted(begin, a + len(part))])
            out = pa.RecordBatch.from_arrays(
                [pa.array([task] * whole, pa.int64()), pa.array(range(number, number + whole), pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(docs, pa.list_(id_kind)), pa.array(rows, pa.binary())], PACKED)
            number += whole
            at = int(np.searchsorted(begin, whole * length, "right")) - 1
            rest = flat[whole * length:]
            tokens, ids, sizes = ([rest], ids[at:], [len(rest) - sum(sizes[at + 1:]), *sizes[at + 1:]]) if len(rest) else ([], [], [])
            return out

        for batch in batches:
            id_kind = batch.column(0).type
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.array([*encoding.encode(t.as_py() or ""), end], kind)
                tokens.append(found)
                ids.append(i)
                sizes.append(len(found))
                if len(tokens) >= 512:
                    yield cut(False)
        if tokens:
            yield cut(True)

    id_type = df.schema[key].dataType.simpleString()
    packed_kind = f"task long, number long, n_tokens long, doc_ids array<{id_type}>, tokens binary"
    packed = stored(df.select(key, F.col(text).cast("string")).mapInArrow(pack, packed_kind), "sequences", zstd_level=ZSTD_LEVEL)
    # One number for each task that packed; it places the task's sequences in a common count.
    counts = sorted((r["task"], r["n"]) for r in packed.groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect())
    tasks, total = np.array([t for t, _ in counts], np.int64), sum(n for _, n in counts)
    before = np.cumsum([0, *(n for _, n in counts)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd", ZSTD_LEVEL)  # sequences travel compressed
        for batch in batches:
            index = before[np.searchsorted(tasks, batch.column(0).to_numpy())] + batch.column(1).to_numpy()
            slots = training_slots(index, total, seed)
            tokens = pa.array([zstd.compress(t.as_buffer(), asbytes=True) for t in batch.column(4)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(slots // per_shard), batch.column(2), batch.column(3), tokens], PLACED)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        zstd = pa.Codec("zstd")
        for group in sorted_groups(batches, ["shard"]):
            shard = group["shard"][0].as_py()
            path = f"{root}/shard-{shard:08d}.bin"
            part = f"{path}.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                for tokens in group["tokens"]:
                    out.write(zstd.decompress(tokens.as_buffer(), stride))
            store.move(part, path)
            for rows in group.drop_columns(["tokens"]).to_batches():
                slots = rows.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(slots - shard * per_shard), rows.column(2), rows.column(3), pa.array([path] * len(rows))],
                    ["slot", "shard", "position", "n_tokens", "doc_ids", "path"])

    shards = max(1, -(-total // per_shard))
    placed = packed.select(*PACKED).mapInArrow(place, f"slot long, shard long, n_tokens long, doc_ids array<{id_type}>, tokens binary")
    # Shards are equal ranges of slots, so their bounds need no sampling.
    ordered = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    return stored(ordered.mapInArrow(write, f"slot long, shard long, position long, n_tokens long, doc_ids array<{id_type}>, path string"), "shard-index")
