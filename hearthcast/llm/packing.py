"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; all other pieces stay whole. How
pieces are combined depends only on how many there are of each length, so the
plan is made once on that histogram, which has at most as many rows as a
sequence has tokens. A sequence starts with the longest piece left. Its gap is
looked up among the sums of one, two and three available lengths; if no sum
fills it exactly, the best fitting piece goes in and the smaller gap is looked
up again. A combination is used as many times as its lengths allow.

Defined results for odd rows: a null or empty text is a piece with the end id
only; repeated rows are packed as separate documents; an empty table gives no
rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm.storage import stored
from hearthcast.llm.tokens import tokenizer_json, word_ids

END_ID = 1
SEQUENCE_TOKENS = 4096
PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id",
           text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces. ``nth`` counts the pieces of a length within their task ``part``."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    end = end_id.to_bytes(4, "little")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = word_ids(file.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(words.encode(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    cut = ids[at:at + 4 * size]
                    length = len(cut) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), part, seen[length]))
                    seen[length] += 1
            yield _batch(rows)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(of_batches, PIECE_FIELDS))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_FIELDS.split(", ")]
    kinds = [pa.int32() if field.endswith(" int") else pa.int64() for field in PIECE_FIELDS.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


class LengthSums:
    """Available lengths, and combinations of up to three of them by their sum."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size = size
        self.left = Counter({n: c for n, c in counts.items() if c > 0})
        self.bits = sum(1 << n for n in self.left)  # bit n: there is a piece of length n
        self.mirror = sum(1 << (size - n) for n in self.left)  # bit size - n: the same
        self.found: dict[int, tuple[int, ...]] = {}

    def take(self, length: int, times: int = 1) -> None:
        self.left[length] -= times
        if not self.left[length]:
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.size - length)

    def put_back(self, length: int, times: int) -> None:
        if not self.left[length]:
            self.bits |= 1 << length
            self.mirror |= 1 << (self.size - length)
        self.left[length] += times

    def longest(self, most: int) -> int:
        """The longest available length of at most ``most``; 0 if there is none."""
        return max((self.bits & ((1 << (most + 1)) - 1)).bit_length() - 1, 0)

    def _pair(self, total: int) -> tuple[int, ...]:
        both = self.bits & (self.mirror >> (self.size - total))  # n and total - n are available
        if total % 2 == 0 and self.left[total // 2] < 2:
            both &= ~(1 << (total // 2))
        longer = both.bit_length() - 1
        return (longer, total - longer) if longer > 0 else ()

    def exactly(self, total: int) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``total``, or nothing."""
        known = self.found.get(total)
        if known and all(self.left[n] >= c for n, c in Counter(known).items()):
            return known
        found = (total,) if self.left[total] else self._pair(total)
        third = total
        while not found and (third := self.longest(third - 1)) * 3 >= total:
            self.take(third)
            pair = self._pair(total - third)
            self.put_back(third, 1)
            found = (third, *pair) if pair else ()
        self.found[total] = found
        return found


@dataclass(frozen=True)
class Pattern:
    """A combination of lengths that fills ``copies`` sequences alike."""

    lengths: tuple[int, ...]
    copies: int


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Combine all pieces, given their number by length, into few sequences of ``size`` tokens."""
    sums, patterns = LengthSums(counts, size), []
    while longest := sums.longest(size):
        lengths, fill = [], (longest,)
        while fill:
            for n in fill:
                sums.take(n)
            lengths += fill
            gap = size - sum(lengths)
            best = sums.longest(gap)
            fill = sums.exactly(gap) or (best,) if best else ()
        uses = Counter(lengths)
        more = min(sums.left[n] // k for n, k in uses.items())
        for n, k in uses.items() if more else ():
            sums.take(n, more * k)
        patterns.append(Pattern(tuple(lengths), 1 + more))
    return patterns


def slots(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """The plan as a table: from which rank on the pieces of a length go where."""
    rows, used, sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, uses in sorted(Counter(pattern.lengths).items(), reverse=True):
            rows.append((length, used[length], uses, sequence, offset))
            used[length] += uses * pattern.copies
            offset += uses * length
        sequence += pattern.copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "uses", "sequence", "offset"), table.T))


def pack(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id",
         text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Every piece with its sequence and its place there."""
    cut = stored(pieces(docs, size, end_id, id_col, text_col, tokenizer), "packing")
    by_part = cut.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = slots(plan(counts, size))
    # One ascending key for length and rank, so that one search finds a piece's slot.
    step = max(counts.values(), default=0) + 1
    keys = table["length"] * step + table["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            at = np.searchsorted(keys, length * step + rank, side="right") - 1
            copy, slot = np.divmod(rank - table["rank"][at], table["uses"][at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(table["sequence"][at] + copy),
                 pa.array(table["offset"][at] + slot * length)], names)

    fields = f"{PIECE_FIELDS.split(', part')[0]}, sequence_id long, offset long"
    names = [field.split()[0] for field in fields.split(", ")]
    ranked = cut.join(before, ["part", "length"]).select(*names[:5], (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, fields).withColumnRenamed("doc_id", id_col)
