"""Alignment of the tokens that two tokenizers cut the same text into.

Every token covers a range of the text's bytes. The tokens of both tokenizers
are sorted by their start, and the running maximum of their ends is taken: where
a token starts at that maximum, a new group begins, so a group is the shortest
stretch that both tokenizers cut out. Within groups, tokens whose ranges overlap
are linked. Links are then weighed by the number of documents that hold a pair
of ids linked.

Both tokenizers always start a new token at a space that follows a word; this is
checked on their vocabularies. Texts are cut there into chunks,
which repeat, so each Python worker remembers the alignment of the chunks it saw.

Defined results for odd rows: null and empty texts have no tokens, and neither
have texts that one of the tokenizers changes; repeated rows and null ids each
keep a row and count as documents; without documents there are no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthcast.llm.storage import stored
from hearthcast.llm.tokens import BYTE_LETTERS

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A chunk begins at every space that follows no white space: ASCII's own (\t-\r too) and the no-break space.
CHUNK = re.compile(rb" [^ ]*(?:(?:(?<=[ \t-\r])|(?<=\xc2\xa0)) [^ ]*)*")
AFTER_WORD = re.compile(rb"[^ \t-\r](?<!\xc2\xa0) ")
SPACE_MARK = "▁"
# Chunks remembered by a worker, about 800 bytes each.
MAX_CHUNKS = 300_000
ROWS_AT_ONCE = 250
# Pairs of ids that are broadcast at most, about 100 MB; more are joined by shuffling.
MAX_BROADCAST = 2_000_000


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two token sequences over the same bytes, given by the ends of the tokens.

    Returns the group of every A token and of every B token, and the positions
    of the linked A and B tokens.
    """
    a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), np.int64)
    new[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(new) - 1

    low = np.searchsorted(b_ends, a_starts, "right")
    sizes = np.searchsorted(b_starts, a_ends, "left") - low
    a_linked = np.repeat(np.arange(len(a_ends)), sizes)
    b_linked = np.arange(len(a_linked)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
    return groups[:len(a_ends)], groups[len(a_ends):], a_linked, b_linked


def cut_only(chunks: list[bytes], ids: list[list[int]], token_bytes: list[bytes], sizes: np.ndarray) -> bool:
    """Whether the tokens' bytes are those of the chunks, for each of them."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    ends = np.append(0, np.cumsum(sizes[flat]))[np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))]
    return (np.array_equal(ends, np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks))))
            and b"".join(map(token_bytes.__getitem__, flat.tolist())) == b"".join(chunks))


class ChunkAlignments(dict):
    """Numbers chunks (bytes) in the order they are met, and keeps the alignment of each.

    ``groups`` holds the groups as text, ``counts`` the numbers of A tokens, B
    tokens, groups and links (all 0 for a chunk that a tokenizer changes), and
    ``pairs`` the linked pairs of all chunks in a row.
    """

    def __init__(self, byte_bpe: Tokenizer, piece_bpe: SentencePieceProcessor):
        super().__init__()
        byte_bpe.encode_special_tokens = True
        self.byte_bpe, self.piece_bpe = byte_bpe, piece_bpe
        letters = {letter: bytes([b]) for b, letter in enumerate(BYTE_LETTERS)}
        names = [byte_bpe.id_to_token(i) for i in range(byte_bpe.get_vocab_size())]
        self.a_bytes = [b"".join([letters.get(c, c.encode()) for c in name]) for name in names]
        pieces = [piece_bpe.id_to_piece(i) for i in range(piece_bpe.vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if piece_bpe.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                        for i, piece in enumerate(pieces)]
        if any(AFTER_WORD.search(token) for token in self.a_bytes + self.b_bytes):
            raise ValueError("a token of the vocabulary holds a space after a word")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.groups: list[str] = []
        self.counts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def __missing__(self, chunk: bytes) -> int:
        self.new.append(chunk)
        self[chunk] = number = len(self)
        return number

    def learn(self) -> None:
        """Align all chunks met since the last call."""
        chunks, self.new = self.new, []
        if not chunks:
            return
        texts = [chunk.decode("utf-8", "replace") for chunk in chunks]
        a_ids = [found.ids for found in self.byte_bpe.encode_batch_fast(texts, add_special_tokens=False)]
        b_ids = self.piece_bpe.encode([text[1:] for text in texts], num_threads=1)  # it puts a space before
        if b" " in chunks:  # but none before an empty text
            b_ids[chunks.index(b" ")] = [self.piece_bpe.piece_to_id(SPACE_MARK)]
        if not (cut_only(chunks, a_ids, self.a_bytes, self.a_sizes) and cut_only(chunks, b_ids, self.b_bytes, self.b_sizes)):
            for i, (chunk, *both) in enumerate(zip(chunks, a_ids, b_ids)):
                if any(b"".join([token_bytes[t] for t in of]) != chunk
                       for of, token_bytes in zip(both, (self.a_bytes, self.b_bytes))):
                    a_ids[i] = b_ids[i] = []

        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
        a_groups, b_groups, a_linked, b_linked = overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        of_chunk = np.repeat(np.arange(len(chunks)), n_a)
        first = np.ones(len(a), bool)
        first[1:] = a_groups[1:] != a_groups[:-1]
        counts = np.stack([n_a, n_b, np.bincount(of_chunk[first], minlength=len(chunks)),
                           np.bincount(of_chunk[a_linked], minlength=len(chunks))], axis=1)
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = np.concatenate([self.pairs, a[a_linked] * len(self.b_bytes) + b[b_linked]])

        groups, is_b = np.concatenate([a_groups, b_groups]), np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(groups * 2 + is_b, kind="stable")
        groups, is_b = groups[order], is_b[order]
        marks = np.where(groups[1:] != groups[:-1], 2, is_b[1:] != is_b[:-1]).tolist()
        ids = map(str, np.concatenate([a, b])[order].tolist())
        written = list(chain.from_iterable(zip(ids, chain(map(",|;".__getitem__, marks), [""]))))
        ends = (2 * np.cumsum(n_a + n_b)).tolist()
        self.groups += ["".join(written[start:end - 1]) for start, end in zip([0, *ends], ends)]

    def align(self, texts: list[bytes]) -> tuple[list[str], list[np.ndarray], pa.Array, pa.Array]:
        """The texts' groups, their four counts, and their distinct pairs with the number of links of each.

        A pair is given as the A id times 2^32 plus the B id.
        """
        if len(self) > MAX_CHUNKS:
            self.forget()
        chunks = [CHUNK.findall(b" " + text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, chunks), np.int64, len(texts))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(chunks)), np.int64, sizes.sum())
        del chunks
        self.learn()
        doc = np.repeat(np.arange(len(texts)), sizes)
        changed = np.bincount(doc[self.counts[numbers, 0] == 0], minlength=len(texts)) > 0
        if changed.any():
            numbers, doc, sizes = numbers[~changed[doc]], doc[~changed[doc]], np.where(changed, 0, sizes)

        groups, listed, start = [], numbers.tolist(), 0
        for size in sizes.tolist():
            groups.append(";".join(map(self.groups.__getitem__, listed[start:start + size])))
            start += size
        counts = [np.bincount(doc, of[numbers], len(texts)).astype(np.int64) for of in self.counts.T]

        n_links = self.counts[numbers, 3]
        places = np.repeat((np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[numbers] - np.cumsum(n_links) + n_links,
                           n_links) + np.arange(n_links.sum())
        n_pairs = len(self.a_bytes) * len(self.b_bytes)
        found, times = np.unique(np.repeat(doc, n_links) * n_pairs + self.pairs[places], return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * n_pairs).astype(np.int32))
        a, b = np.divmod(found % n_pairs, len(self.b_bytes))
        return (groups, counts, pa.ListArray.from_arrays(ends, pa.array((a << 32) | b)),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))))


@lru_cache(maxsize=1)
def chunk_alignments(byte_bpe: str, piece_bpe: bytes) -> ChunkAlignments:
    """The worker's chunk memory for two tokenizers, given as the contents of their files."""
    return ChunkAlignments(Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_proto=piece_bpe))


def align(docs: DataFrame, carry: list[str], text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Align both tokenizers on every text, which is given a leading space.

    ``folder`` holds the tokenizer files; by default it is ``TOKENIZER_DIR``.
    Returns ``doc`` (a struct of the columns ``carry``), ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` and ``groups``: the ids of both
    tokenizers as ``a1,a2|b1;a3|b2``. ``row``, ``pairs`` and ``links`` are there
    for ``with_link_counts``. The rows are stored in the shared folder.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(os.path.join(folder, PIECE_BPE), "rb") as file:
        piece_bpe = file.read()

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, row = chunk_alignments(byte_bpe, piece_bpe), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                groups, counts, pairs, links = memory.align([text.as_py() or b"" for text in part["text"]])
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(np.arange(row, row + len(part))), *map(pa.array, counts), pa.array(groups),
                     pairs, links], ["doc", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"])
                row += len(part)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                       F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return stored(rows.mapInArrow(of_task, f"doc {kind}, row long, n_a long, n_b long, n_groups long, n_links long, "
                                           "groups string, pairs array<long>, links array<int>"),
                  "alignment", compression="zstd")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``n_docs`` of every ``pair`` of linked ids, and whether no other pair of its A id has more (``is_best``)."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
                    .withColumn("a", F.shiftright("pair", 32)), "alignment-pairs")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def with_link_counts(aligned: DataFrame, columns: list[str | Column]) -> DataFrame:
    """The given columns of aligned documents, with ``n_best`` and ``count_sum``.

    A pair's count is the number of documents that hold it linked. ``count_sum``
    adds the counts of all links, and ``n_best`` is the number of links whose
    count is the highest of their A id.
    """
    # Stored, so that the links of a very common pair can be split in the join.
    counts = stored(pair_counts(aligned), "alignment-pairs")
    if counts.count() <= MAX_BROADCAST:
        counts = F.broadcast(counts)
    links = (aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.links").cast("long").alias("n")))
    sums = stored(links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("n_docs")).alias("count_sum")), "alignment-counts")
    return (aligned.select("row", *columns).join(sums, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))
