"""Token counts that follow edits without encoding whole texts again.

A text is cut into the pre-tokens between which its tokenizer never merges. A segment
tree holds, for runs of pre-tokens, their characters and tokens. An edit encodes anew
from the last cut that it can't have moved to the first old cut that turns up again
behind it, and updates the sums above the leaves it touched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.training_shards import SPLIT, ByteEncoding
from salesmart.session import ship_package

LEAF = 32  # pre-tokens
# How far behind its end a pre-token's pattern can look.
LOOKAHEAD = 2


class TokenCounter:
    """Counts the tokens of pre-tokens; frequent ones are remembered."""

    def __init__(self, ranks: bytes):
        import regex

        encoding = ByteEncoding(ranks)
        self.split = regex.compile(SPLIT)
        self.count = lru_cache(1 << 17)(lambda piece: len(encoding.encode_piece(piece)))


class CountTree:
    """A segment tree over a text's leaves: characters and tokens below every node."""

    def __init__(self, text: str, counter: TokenCounter):
        self.text, self.counter, self.encoded = text, counter, 0
        pieces = counter.split.findall(text)
        counts = list(map(counter.count, pieces))
        leaves = range(0, len(pieces), LEAF)
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        for leaf, a in enumerate(leaves):
            self.chars[self.width + leaf] = sum(map(len, pieces[a:a + LEAF]))
            self.tokens[self.width + leaf] = sum(counts[a:a + LEAF])
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if position - begin >= self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end``."""
        leaf, begin = self._leaf_at(max(0, start - LOOKAHEAD))
        self.text = self.text[:start] + replacement + self.text[end:]
        moved = len(replacement) - (end - start)
        last, old_end = leaf, begin + self.chars[leaf]
        tokens, at = 0, begin
        for match in self.counter.split.finditer(self.text, begin):
            # Old cuts behind the edit hold again as soon as a new one meets them.
            while last < 2 * self.width - 1 and (old_end < end or old_end + moved < at):
                last += 1
                old_end += self.chars[last]
            if old_end >= end and old_end + moved == at and at > begin:
                break
            tokens += self.counter.count(match[0])
            self.encoded += len(match[0])
            at = match.end()
        else:
            last = 2 * self.width - 1
        self.chars[leaf], self.tokens[leaf] = at - begin, tokens
        for node in range(leaf + 1, last + 1):
            self.chars[node] = self.tokens[node] = 0
        low, high = leaf // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


def replacements(text: Column, pattern: str, replacement: str) -> Column:
    """Edits ``array<struct<start, end, text>>`` that replace every match of a pattern, in characters of the original."""
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    parts = F.split(text, pattern, -1)
    step = lambda done, i: F.struct(
        (done["at"] + F.char_length(F.get(parts, i)) + F.char_length(F.get(matches, i))).alias("at"),
        F.concat(done["edits"], F.array(F.struct(
            (done["at"] + F.char_length(F.get(parts, i))).alias("start"),
            (done["at"] + F.char_length(F.get(parts, i)) + F.char_length(F.get(matches, i))).alias("end"), F.lit(replacement).alias("text")))).alias("edits"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, end: int, text: string>>)").alias("edits"))
    return F.when(F.size(matches) > 0, F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), empty, step)["edits"])


def count_edited(df: DataFrame, rank_file: str, edits: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_edits, n_tokens_edited, n_chars, n_chars_encoded)`` for every row.

    ``edits`` is an array of ``(start, end, text)`` in characters of the original text,
    which must not overlap; NULL means none. A NULL text counts as empty.
    ``n_chars_encoded`` tells how many characters the edits made it encode again.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks.value)
        for batch in batches:
            rows = []
            for content, changes in zip(batch.column(1), batch.column(2).to_pylist()):
                tree = CountTree(content.as_py() or "", counter)
                before, chars = tree.tokens[1], tree.chars[1]
                # From the back, so that the original positions stay right.
                for change in sorted(changes or [], key=lambda c: -c["start"]):
                    tree.edit(change["start"], change["end"], change["text"] or "")
                rows.append((before, len(changes or []), tree.tokens[1], chars, tree.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["key", "n_tokens", "n_edits", "n_tokens_edited", "n_chars", "n_chars_encoded"]
    schema = f"key {df.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:])
    return df.select(df[key].alias("key"), df[text].cast("string").alias("text"), edits.alias("edits")).mapInArrow(run, schema).withColumnRenamed("key", key)
