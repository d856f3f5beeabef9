"""Benchmark decontamination: find runs of words of benchmark items in documents.

Every ten consecutive words of an item form a test string; a shorter item is one
itself. Documents are searched for all test strings at once with the shift
tables of Wu and Manber, over words instead of characters: the last two words
under the search position tell how far no test string can end, and only where
they end one are the strings of that bucket compared. Test strings of one length
share a table.

The benchmark is searched in blocks of bounded size, each of which every task
can hold, so it may grow beyond memory at the cost of more passes.

Defined results for odd rows: a null text has no words; an item without words
matches nothing; an item without an id marks words but is not listed; repeated
rows are judged one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.storage import stored
from hearthcast.llm.words import plain_words

WINDOW_WORDS = 10
# Benchmark text in one block; its tables take about a hundred times as much memory.
BLOCK_BYTES = 1 << 20

Items = tuple[tuple[int | None, bytes], ...]


class Search:
    """Shift and bucket tables for test strings of one length in words."""

    def __init__(self, strings: dict[tuple[bytes, ...], set[int]]):
        self.length = len(next(iter(strings)))
        self.block = min(2, self.length)
        self.farthest = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(list)
        for string, ids in strings.items():
            for end in range(self.block, self.length + 1):
                ending = string[end - self.block:end]
                self.shifts[ending] = min(self.length - end, self.shifts.get(ending, self.farthest))
            self.buckets[string[-self.block:]].append((list(string), ids))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start of every occurring test string, and the items it belongs to."""
        shifts, block, farthest, length = self.shifts, self.block, self.farthest, self.length
        end = length
        while end <= len(words):
            ending = tuple(words[end - block:end])
            shift = shifts.get(ending, farthest)
            if shift:
                end += shift
                continue
            under = words[end - length:end]
            for string, ids in self.buckets[ending]:
                if string == under:
                    yield end - length, ids
            end += 1


@lru_cache(maxsize=1)
def searches(items: Items, window: int) -> list[Search]:
    """One search for each length of test string."""
    by_length = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(plain_words(text))
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            string = words[start:start + window]
            by_length[len(string)][string].update(() if item_id is None else (item_id,))
    return [Search(strings) for strings in by_length.values()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[tuple[Items, bool]]:
    """The benchmark's rows in at least one block of about ``block_bytes`` of text, and whether it is the last."""
    rows = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    for i in range(n_blocks):
        found = rows.where("text is not null").where(block == i).collect()
        yield tuple((r["id"], bytes(r["text"])) for r in found), i == n_blocks - 1


def marked(docs: DataFrame, benchmark: DataFrame, carry: list[str], text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The benchmark words in every document.

    Returns ``doc`` (a struct of the columns ``carry``), ``n_words``, ``spans``
    (first and last + 1 word of every hit passage) and ``items``.
    """
    context = docs.sparkSession.sparkContext
    spans = "array<struct<first:int,last:int>>"
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                       F.col(text_col).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(spans).alias("spans"), F.array().cast("array<long>").alias("items"))
    schema = rows.schema
    for items, is_last in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes):
        rows = rows.mapInArrow(_search_block(context.broadcast(items), window, not is_last), schema)
        if not is_last:
            rows = stored(rows, "decontamination")
    return rows.drop("text")


def _search_block(items, window: int, keep_text: bool):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches(items.value, window)
        for batch in batches:
            counts, spans, found = [], [], []
            for text, old_spans, old_items in zip(batch["text"], batch["spans"], batch["items"]):
                words = plain_words(text.as_py() or b"")
                hits = [(start, start + table.length, ids) for table in tables
                        for start, ids in table.occurrences(words)]
                known = [(s["first"], s["last"]) for s in old_spans.as_py()]
                counts.append(len(words))
                spans.append([{"first": a, "last": b} for a, b in merged(known + [h[:2] for h in hits])])
                found.append(sorted(set(old_items.as_py()).union(*(h[2] for h in hits))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["text"] if keep_text else pa.nulls(batch.num_rows, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(spans, batch.schema.field("spans").type), pa.array(found, pa.list_(pa.int64()))],
                schema=batch.schema)
    return of_batches


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Number of hit words and matching items of every document."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return (marked(docs, benchmark, [id_col], **options)
            .select(F.col(f"doc.`{id_col}`"), "n_words", hit.alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                    (F.size("spans") > 0).alias("contaminated")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    return marked(docs, benchmark, docs.columns, **options).where(F.size("spans") == 0).select("doc.*")
