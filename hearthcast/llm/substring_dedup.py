"""Removal of passages that an earlier document already has.

A passage is a run of ``window`` consecutive words. Every word covered by a
passage that also starts in a document with a smaller id is removed; passages
are judged on the input.

The passages are the deep nodes of a suffix tree over words, which is built in
parts. A suffix is followed down two edges of half a window each, named by the
hashes of their words. Suffixes are dealt to tasks by these edges and sorted, so
that a walk over the sorted rows visits each part of the tree node by node, in
constant memory. Where a node two edges deep has several documents, all but the
first repeat it.

Two steps keep the tree small. A document that repeats all words of an earlier
one is settled at once. Of all others, only suffixes enter whose smallest short
run of words (``RUN_WORDS``) within the window occurs in two documents, which
holds for every repeated passage. Suffixes that a smaller id of the same batch
already has are settled before the shuffle, so a passage found in very many
documents does not gather in one task.

Defined results for odd rows: a null or empty text has no words; documents
without an id are left whole and make no other one shorter; rows with the same
id are one document, whose passages do not repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from hearthcast.llm.storage import stored

WINDOW_WORDS = 50
RUN_WORDS = 11
BASE = 0x9E3779B97F4A7C15
MAX_WORDS = 1_000_000


class WordHashes(dict):
    """Remembers the 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = xxh64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


HASHES = WordHashes()


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` consecutive words."""
    if n == 1 or len(words) < n:
        return words[:max(len(words) - n + 1, 0)]
    half = run_hashes(words, n // 2)
    size = len(words) - n // 2 * 2 + 1
    whole = half[:size] * np.uint64(pow(BASE, n // 2, 1 << 64)) + half[n // 2:n // 2 + size]
    return whole if n % 2 == 0 else whole[:-1] * np.uint64(BASE) + words[n - 1:]


def smallest_runs(words: np.ndarray, window: int, run: int) -> np.ndarray:
    """For every window, the smallest (mixed) hash of the runs in it."""
    runs = run_hashes(words, run)
    low = (runs ^ (runs >> np.uint64(29))) * np.uint64(BASE)
    span, want = 1, window - run + 1
    while span < want:
        step = min(span, want - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def text_key(text: Column) -> Column:
    """32 bits that tell rows with one id but different texts apart."""
    return F.coalesce(F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(0))


def _summaries(window: int, run: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, runs = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                enough = len(words) >= window
                digests.append(xxh3_128_digest(b" ".join(words)) if enough else None)
                runs.append(np.unique(smallest_runs(HASHES.of(words), window, run)).view(np.int64) if enough else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(digests, pa.binary()),
                 pa.array(runs, pa.list_(pa.int64()))], ["id", "key", "digest", "runs"])
    return of_batches


def _suffixes(window: int, run: int):
    """Suffixes with a shared run. Those that a smaller id of the batch has too are settled: no second edge."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, key, text, shared in zip(batch["id"].to_pylist(), batch["key"].to_pylist(), batch["text"],
                                                 batch["shared"]):
                words = HASHES.of((text.as_py() or b"").split())
                wanted = shared.values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(smallest_runs(words, window, run), wanted))
                edges = run_hashes(words, window // 2)
                rest = edges if window % 2 == 0 else run_hashes(words, window - window // 2)
                parts.append((edges[starts], rest[starts + window // 2], np.full(len(starts), doc_id),
                              starts + (key << 32)))
            if not parts:
                continue
            first, second, ids, places = map(np.concatenate, zip(*parts))
            order = np.lexsort((ids, second, first))
            first, second, ids, places = (a[order] for a in (first, second, ids, places))
            settled = repeats(first, second, ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(settled, places, first.view(np.int64))),
                 pa.array(second.view(np.int64), mask=settled), pa.array(ids), pa.array(places)],
                ["first", "second", "id", "place"])
    return of_batches


def repeats(first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which sorted suffixes lie under a node that a smaller id has too."""
    new = np.ones(len(ids), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    return ids > ids[start]


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Visit the sorted suffixes and return those that repeat an earlier document."""
    node = None  # the last node, with its smallest id
    for batch in batches:
        settled = batch["second"].is_null().to_numpy(zero_copy_only=False)
        first, second, ids, places = (c.fill_null(0).to_numpy() for c in batch.columns)
        found = settled.copy()
        rows = np.flatnonzero(~settled)
        if len(rows):
            columns = [a[rows] for a in (first, second, ids)]
            if node is not None:
                columns = [np.concatenate([[n], c]) for n, c in zip(node, columns)]
            found[rows] = repeats(*columns)[-len(rows):]
            same = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            node = [c[same.argmax()] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(places[found] >> 32),
                                          pa.array((places[found] & 0xFFFFFFFF).astype(np.int32))],
                                         ["id", "key", "start"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Documents with repeated passages: ``id``, ``key`` of the text, and ``starts``, null if all is repeated."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_key(F.col(text_col)).alias("key"),
                        F.col(text_col).cast("binary").alias("text")).where("id is not null")
    long_docs = stored(texts.mapInArrow(_summaries(window, run), "id long, key long, digest binary, runs array<long>")
                       .where("digest is not null"), "substring-runs")
    firsts = stored(long_docs.groupBy("digest").agg(F.min("id").alias("first_id")), "substring-copies")
    marked = long_docs.join(firsts, "digest")
    copies = marked.where("id > first_id").select("id", "key", F.lit(None).cast("array<int>").alias("starts"))

    runs = marked.where("id = first_id").select("id", F.explode("runs").alias("run"))
    shared = (runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("run"))
    with_shared = runs.join(shared, "run").groupBy("id").agg(F.collect_set("run").alias("shared"))
    suffixes = (texts.join(with_shared, "id").select("id", "key", "text", "shared")
                .mapInArrow(_suffixes(window, run), "first long, second long, id long, place long"))
    passages = (suffixes.repartition("first", "second").sortWithinPartitions("first", "second", "id")
                .mapInArrow(_walk, "id long, key long, start int")
                .groupBy("id", "key").agg(F.collect_set("start").alias("starts")))
    return passages.unionByName(copies.distinct())


def without_repeats(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Every document without its repeated passages.

    Returns ``doc`` (a struct of the columns ``carry``), ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces.
    """
    found = stored(repeated_passages(docs, id_col, text_col, window, run), "substring-passages")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                       F.col(id_col).cast("long").alias("id"), text_key(F.col(text_col)).alias("key"),
                       F.col(text_col).cast("binary").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, is_repeated, starts in zip(batch["text"], batch["repeated"].to_pylist(), batch["starts"]):
                words = (text.as_py() or b"").split()
                sizes.append(len(words))
                if is_repeated and starts.is_valid:
                    at = starts.values.to_numpy()
                    steps = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [w for w, n in zip(words, np.cumsum(steps).tolist()) if not n]
                elif is_repeated:
                    words = []
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "kept"])

    kind = rows.schema["doc"].dataType.simpleString()
    return (rows.join(found.withColumn("repeated", F.lit(True)), ["id", "key"], "left")
            .select("doc", "text", F.coalesce("repeated", F.lit(False)).alias("repeated"), "starts")
            .mapInArrow(of_batches, f"doc {kind}, n_words long, n_removed long, kept string"))
