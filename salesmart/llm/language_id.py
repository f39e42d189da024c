"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways. Each
language has a probability for every piece; a word's likelihood is the sum over
all of its segmentations, computed by the forward algorithm for many words at once.
The piece probabilities are learned from labelled texts by expectation maximisation.

Only letters count, in lower case: digits, punctuation and white space separate
words. A run of more than ``LONGEST`` letters is scored in stretches of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.flat_text import SMALL_BLOCK, HashTable, blocks, gather_spans, span_hashes
from salesmart.session import ship_package

LONGEST = 48
UNDETERMINED = "und"
WORD_START = ord("▁")
# Expected pieces fewer than this count as this many, so no piece is impossible.
SMOOTHING = 0.05
UNKNOWN_LETTER = 1e-7
# A word whose letters have a smaller chance than this on average, under every language, is likely none.
WORD_LETTER = 1e-3


class Vocabulary:
    """A trie over the vocabulary's pieces of lower-case letters, and letter tables."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        words = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        self.pieces = sorted(w for w in words if w.lstrip("▁").isalpha() and "▁" not in w[1:])
        nodes, ends = {}, [-1]
        for i, piece in enumerate(self.pieces):
            node = 0
            for letter in piece:
                node = nodes.setdefault(node << 21 | ord(letter), len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = i
        self.ends = np.array(ends, np.int32)
        self.longest = max(map(len, self.pieces))
        self.trie = HashTable(np.array(list(nodes), np.uint64), np.array(list(nodes.values()), np.int32))
        characters = [chr(i) for i in range(0x110000)]
        self.letter = np.array([c.isalpha() for c in characters])
        self.lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(characters)], np.uint32)

    def words(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-case code points, each word's start and end, and each text's first word."""
        codes = self.lower[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        at = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
        letter = np.r_[False, self.letter[codes], False]
        change = np.zeros(len(codes) + 1, bool)
        change[at] = True
        starts = np.flatnonzero(letter[1:] & (~letter[:-1] | change))
        ends = np.flatnonzero(letter[:-1] & (~letter[1:] | change))
        parts = -((starts - ends) // LONGEST)
        if len(parts) and parts.max() > 1:
            which = np.repeat(np.arange(len(starts)), parts)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
            starts, ends = starts[which] + nth * LONGEST, np.minimum(ends[which], starts[which] + (nth + 1) * LONGEST)
        return codes, starts, ends, np.searchsorted(starts, at)


@dataclass
class Lattice:
    """All pieces that fit into some words, as steps between positions of one flat array."""

    first: np.ndarray  # each word's first position
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    depth: np.ndarray  # of each position in its word


def lattice(vocabulary: Vocabulary, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
    lengths = ends - starts + 1  # with the mark of a word's start
    first = np.cumsum(lengths + 1) - (lengths + 1)
    letters = np.zeros(int((lengths + 1).sum()), np.uint32)
    letters[gather_spans(first + 1, lengths - 1)] = codes[gather_spans(starts, lengths - 1)]
    letters[first] = WORD_START
    depth = np.arange(len(letters)) - np.repeat(first, lengths + 1)
    origin = np.flatnonzero(letters)
    node, steps = np.zeros(len(origin), np.int64), []
    known = np.zeros(len(letters), bool)
    for length in range(1, vocabulary.longest + 1):
        node = vocabulary.trie.get(node.astype(np.uint64) << np.uint64(21) | letters[origin + length - 1])
        alive = node >= 0
        origin, node = origin[alive], node[alive]
        piece = vocabulary.ends[node]
        hit = piece >= 0
        steps.append((origin[hit], origin[hit] + length, piece[hit]))
        if length == 1:
            known[origin[hit]] = True
    unknown = np.flatnonzero((letters > 0) & ~known)
    steps.append((unknown, unknown + 1, np.full(len(unknown), len(vocabulary.pieces))))
    start, end, piece = (np.concatenate(x) for x in zip(*steps))
    return Lattice(first, first + lengths, start, end, piece, depth)


def _sweep(at: np.ndarray, came: np.ndarray, piece: np.ndarray, level: np.ndarray, begin: np.ndarray, size: int, logs: np.ndarray) -> np.ndarray:
    """Logarithms of the summed ways to reach each position, level by level.

    Plain products would vanish in long words of letters that a language never uses.
    """
    order = np.lexsort((at, level))
    at, came, piece = at[order], came[order], piece[order]
    ways = np.full((size, logs.shape[1]), -np.inf)
    ways[begin] = 0
    bounds = np.r_[0, np.cumsum(np.bincount(level))]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if a < b:
            new = np.flatnonzero(np.r_[True, at[a + 1:b] != at[a:b - 1]])
            steps = ways[came[a:b]] + logs[piece[a:b]]
            most = np.maximum.reduceat(steps, new, axis=0)
            steps -= np.repeat(most, np.diff(np.r_[new, b - a]), axis=0)
            ways[at[a:b][new]] = most + np.log(np.add.reduceat(np.exp(steps, out=steps), new, axis=0))
    return ways


def forward(x: Lattice, logs: np.ndarray) -> np.ndarray:
    return _sweep(x.end, x.start, x.piece, x.depth[x.end], x.first, len(x.depth), logs)


def backward(x: Lattice, logs: np.ndarray) -> np.ndarray:
    lengths = np.repeat(x.depth[x.last], x.depth[x.last] + 1)
    return _sweep(x.start, x.end, x.piece, (lengths - x.depth)[x.start], x.last, len(x.depth), logs)


def learn_pieces(vocabulary: Vocabulary, words: list[str], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities under which the words, each seen ``counts`` times, are likely."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(w) for w in words])
    x = lattice(vocabulary, codes, np.r_[0, ends[:-1]].astype(np.int64), ends)
    word = np.repeat(np.arange(len(words)), x.depth[x.last] + 1)
    size = len(vocabulary.pieces)
    chances = np.full((size + 1, 1), 1 / size)
    for _ in range(rounds):
        chances[size] = UNKNOWN_LETTER
        logs = np.log(chances)
        to, back = forward(x, logs)[:, 0], backward(x, logs)[:, 0]
        share = np.exp(to[x.start] + logs[x.piece, 0] + back[x.end] - to[x.last][word[x.start]])
        expected = np.bincount(x.piece, share * counts[word[x.start]], minlength=size + 1)[:size] + SMOOTHING
        chances = np.r_[expected / expected.sum(), UNKNOWN_LETTER][:, None]
    return chances[:, 0]


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    chances: np.ndarray  # pieces by languages

    def score(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each text's likeliest language, -1 without a letter, its posterior, and the share of likely words."""
        codes, starts, ends, first = self.vocabulary.words(offsets, data)
        texts = len(offsets) - 1
        best, score, likely = np.full(texts, -1), np.zeros(texts), np.zeros(texts)
        some = np.flatnonzero(np.diff(first))
        if not len(some) or not self.languages:
            return best, score, likely
        which, keys = pd.factorize(span_hashes(codes.astype(np.uint64), starts, ends))
        distinct = np.empty(len(keys), np.int64)
        distinct[which] = np.arange(len(which))
        x = lattice(self.vocabulary, codes, starts[distinct], ends[distinct])
        words = forward(x, np.log(self.chances))[x.last]
        total = np.add.reduceat(words[which], first[some], axis=0)
        best[some] = total.argmax(axis=1)
        score[some] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        fits = words.max(axis=1) >= np.log(WORD_LETTER) * x.depth[x.last]
        likely[some] = np.add.reduceat(fits[which].astype(float), first[some]) / np.diff(first)[some]
        return best, score, likely


def train(labelled: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", lang: str = "lang",
          rows_per_language: int = 2000) -> LanguageModel:
    """Learn every language that occurs in ``lang`` from at most ``rows_per_language`` whole texts of it.

    The texts are the first by a hash of their key, or of the text if that is NULL. Rows without a label or text are left out.
    """
    ship_package(labelled.sparkSession)
    vocabulary = Vocabulary(model_path)
    shared = labelled.sparkSession.sparkContext.broadcast(vocabulary)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.coalesce(F.col(key).cast("string"), F.sha2(F.col(text).cast("string"), 256)).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    # Count the keys of each language by the length of their hash: few are short, and the shortest
    # lengths that hold enough keys leave little more than rows_per_language of them to rank.
    keys = rows.select("key", "lang", F.shiftrightunsigned(F.xxhash64("key"), 1).alias("hash")).withColumn("size", F.length(F.bin("hash")))
    shorter = F.sum("n").over(Window.partitionBy("lang").orderBy("size")) - F.col("n")
    sizes = keys.groupBy("lang", "size").agg(F.count(F.lit(1)).alias("n")).withColumn("shorter", shorter)
    # At most 63 rows for each language.
    few = keys.join(F.broadcast(sizes.where(F.col("shorter") < rows_per_language).select("lang", "size")), ["lang", "size"])
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "key"))
    chosen = few.withColumn("turn", turn).where(F.col("turn") <= rows_per_language).select("key", "lang").distinct()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for row, stop, offsets, data in blocks(batch.column(1), SMALL_BLOCK):
                codes, starts, ends, first = shared.value.words(offsets, data)
                whole = codes.tobytes().decode("utf-32-le")
                frame = pd.DataFrame({"lang": np.repeat(np.array(langs[row:stop], object), np.diff(first)),
                                      "word": [whole[a:b] for a, b in zip(starts, ends)]})
                counts = frame.value_counts().rename("n").reset_index()
                yield pa.RecordBatch.from_pandas(counts.astype({"n": "int64", "lang": "str", "word": "str"}), preserve_index=False,
                                                 schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    def fit(table: pa.Table) -> pa.Table:
        order = table.sort_by("word")
        chances = learn_pieces(shared.value, order["word"].to_pylist(), order["n"].to_numpy())
        return pa.table({"lang": order["lang"][:1], "chances": pa.array([chances], pa.list_(pa.float64()))})

    # The chosen keys are at most rows_per_language for each language.
    words = rows.join(F.broadcast(chosen), ["key", "lang"]).select("lang", "text").mapInArrow(count_words, "lang string, word string, n long")
    learned = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).groupBy("lang").applyInArrow(fit, "lang string, chances array<double>")
    found = sorted((r["lang"], r["chances"]) for r in learned.collect())
    return LanguageModel(vocabulary, [k for k, _ in found], np.array([v for _, v in found]).T)


def predict(df: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, ...] = ("lang_pred", "score")) -> DataFrame:
    """``df``'s rows and columns with more, ``names``: the language, its posterior probability and, if named, the share of likely words.

    Columns of ``df`` that have these names are replaced.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    if no language was learned. Equal likelihoods go to the first language by name.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    kept = [c for c in df.columns if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            for row, stop, offsets, data in blocks(batch.column(len(kept)), SMALL_BLOCK):
                best, score, likely = shared.value.score(offsets, data)
                found = [pa.array(labels[best], pa.string()), pa.array(score), pa.array(likely)][:len(names)]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, stop - row).columns[:-1], *found], [*kept, *names])

    kinds = dict(zip(names, ("string", "double", "double")))
    schema = df.select(*[df[c] for c in kept], *[F.lit(None).cast(t).alias(n) for n, t in kinds.items()]).schema
    return df.select(*[df[c] for c in kept], df[text].cast("string").alias("_text_to_score")).mapInArrow(run, schema)


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by key, that a model never learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
