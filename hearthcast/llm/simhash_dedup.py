"""Near-duplicate detection by SimHash fingerprints and pivot distances.

Each text gets a 64-bit fingerprint of its word shingles. Two texts are linked
when their fingerprints differ in at most ``max_bits`` bits, and linked texts
form groups. Distances from every distinct fingerprint to a fixed set of pivot
fingerprints are computed once: by the triangle inequality, two fingerprints
whose distances to any pivot differ by more than ``max_bits`` cannot be linked.
Pairs that pass are verified on the fingerprints themselves.

Pairs are only formed between fingerprints that agree in two of
``max_bits + 2`` blocks of bits, which every linked pair does, and only between
distinct fingerprints: copies of a text share one.

Defined results for odd rows: a null or empty text has fingerprint zero and is
linked like any other; repeated rows are linked by their equal fingerprints;
a row with a null id gets the smallest id of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthcast.llm.components import connected_components
from hearthcast.llm.storage import stored
from hearthcast.llm.words import lower_ascii

BITS = 64
N_PIVOTS = 16
SEED = 42
HASHES_AT_ONCE = 1 << 16


def pivots(n: int = N_PIVOTS) -> list[int]:
    """Reference fingerprints: rows of a Hadamard matrix, 32 bits apart from each other."""
    return [sum((bin(row & bit).count("1") & 1) << bit for bit in range(BITS)) for row in range(1, n + 1)]


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles; a bit is set when over half of the hashes have it."""
    words = lower_ascii(text or b"").split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every document."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(of_batches, "id long, fingerprint long")


def signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def block_keys(value: Column, max_bits: int) -> Column:
    """One key for each pair of blocks: the pair's number and the bits of its two blocks."""
    n = max_bits + 2
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(n)]
    return F.array(*[F.struct(F.lit(i).cast("short").alias("blocks"),
                              value.bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("bits"))
                     for i, (a, b) in enumerate(combinations(range(n), 2))])


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``u``, ``v`` of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one row for each distinct ``fingerprint``.
    """
    value = F.col("fingerprint")
    table = F.array(*[F.bit_count(value.bitwiseXOR(F.lit(signed(p)))).cast("byte") for p in pivots()])
    keyed = (prints.select("fingerprint", table.alias("table"))
             .select("*", F.explode(block_keys(value, max_bits)).alias("key"))
             .select("fingerprint", "table", "key.blocks", "key.bits"))
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.array_max(F.zip_with("a.table", "b.table", lambda x, y: F.abs(x - y)))
    return (a.join(b, (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")))
            .where(apart <= max_bits)
            .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
            .select(F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and group.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    groups = connected_components(links(prints, max_bits)).select(F.col("node").alias("fingerprint"), "component")
    named = (prints.join(groups, "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (rows.join(named.join(first, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, with all their columns.

    Rows that repeat that id all stay: exact deduplication, which comes first, leaves one.
    """
    first = (near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
             .where(F.col(id_col).eqNullSafe(F.col("component_id")))
             .select(F.col(id_col).alias("first_id")).distinct())
    return docs.join(first, docs[id_col].eqNullSafe(first["first_id"]), "left_semi")
