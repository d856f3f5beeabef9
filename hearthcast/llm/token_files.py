"""Token ids of a corpus as compressed files, in ascending order of document ids.

A folder of token files holds ``codebook`` (the code length of every id) and
``blocks``: Parquet files whose rows are independent blocks of whole documents.
Ids are written with one canonical Huffman code made from their counts in the
whole corpus. A block also keeps its documents' ids and lengths and the bit
offset of every 256th token id, from which decoding can start.

Defined results for odd rows: a null or empty text has the end id only;
documents without an id come first; rows with the same id are ordered by text;
an empty table gives files without blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.llm import huffman
from hearthcast.llm.storage import stored
from hearthcast.llm.tokens import tokenizer_json, word_ids

END_ID = 1
BLOCK_IDS = 1 << 20
# ``part`` and ``first`` give a block's place: its task in id order, and the ids before it there.
PLACE = "part int, first long, doc_ids array<long>, lengths array<long>"
PLACE_COLUMNS = ["part", "first", "doc_ids", "lengths"]


def _block(part: int, first: int, doc_ids: list, texts: list[bytes], **more: pa.Array) -> pa.RecordBatch:
    columns = {"part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
               "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
               "lengths": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
               "ids": pa.array([_narrow(b"".join(texts))], pa.binary())}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _narrow(ids: bytes) -> bytes:
    """Ids in two planes of 16 bits: the upper one is mostly zero and compresses away."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    low, high = np.frombuffer(planes, "<u2").reshape(2, -1).astype(np.uint32)
    return low | (high << np.uint32(16))


def tokenised_blocks(docs: DataFrame, end_id: int, id_col: str, text_col: str, tokenizer: str | None,
                     block_ids: int) -> DataFrame:
    """Blocks of whole documents in id order, with plain ids."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    end = end_id.to_bytes(4, "little")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(file.value), TaskContext.get().partitionId()
        doc_ids, texts, size, first = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                if texts and size + len(ids) > 4 * block_ids:
                    yield _block(part, first, doc_ids, texts)
                    first += size // 4
                    doc_ids, texts, size = [], [], 0
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
        if texts:
            yield _block(part, first, doc_ids, texts)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text")
            .mapInArrow(of_batches, f"{PLACE}, ids binary"))


def id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for planes in batch.column(0):
                found = np.bincount(_ids(planes.as_py()), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = blocks.select("ids").mapInArrow(of_batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # one row for each id of the vocabulary
    counts = np.zeros(max(table["id"].to_pylist(), default=0) + 1, np.int64)
    counts[table["id"].to_numpy()] = table["n"].to_numpy()
    return counts


def write(docs: DataFrame, path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
          tokenizer: str | None = None, block_ids: int = BLOCK_IDS) -> None:
    """Encode every document, append ``end_id`` to each, and write token files to the new folder ``path``."""
    spark = docs.sparkSession
    blocks = stored(tokenised_blocks(docs, end_id, id_col, text_col, tokenizer, block_ids), "token-ids",
                    compression="zstd")
    lengths = huffman.code_lengths(id_counts(blocks))
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/codebook")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                data, checkpoints = huffman.encode(_ids(batch["ids"][row].as_py()), lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(row, 1) for c in PLACE_COLUMNS), pa.array([data], pa.binary()),
                     pa.array([checkpoints], pa.list_(pa.int64()))], [*PLACE_COLUMNS, "data", "checkpoints"])

    (blocks.mapInArrow(of_batches, f"{PLACE}, data binary, checkpoints array<long>")
     .write.option("compression", "snappy").parquet(f"{path}/blocks"))


def read(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Every document in the token files: its id, start, length and checksum, and its ids if wanted.

    ``start`` counts the ids of all documents before it.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first()["lengths"], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch["lengths"].slice(row, 1).flatten().to_numpy()
                ids = huffman.decode(batch["data"][row].as_py(),
                                     batch["checkpoints"].slice(row, 1).flatten().to_numpy(), int(sizes.sum()), table)
                ends = np.cumsum(sizes)
                data = memoryview(ids.astype("<u4").tobytes())
                texts = [data[4 * (end - size):4 * end] for end, size in zip(ends.tolist(), sizes.tolist())]
                columns = [pa.array(np.full(len(sizes), batch["part"][row].as_py(), np.int32)),
                           batch["doc_ids"].slice(row, 1).flatten(),
                           pa.array(batch["first"][row].as_py() + ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                columns += [pa.array([np.frombuffer(t, "<u4") for t in texts], pa.list_(pa.int64()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names)

    fields = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(of_batches, fields).join(before, "part")
            .withColumn("start", F.col("start") + F.col("before")).select(*names[1:]))
