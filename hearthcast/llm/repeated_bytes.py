"""Removal of byte strings that occur more than once, found with suffix arrays.

Every byte covered by a string of ``window`` bytes that also starts elsewhere,
in the same text or another one, is removed. With ``keep_first`` the first copy
stays: the smallest id, then the smallest offset. Matches are judged on the
input and never reach over the end of a text.

One suffix array over a corpus would not fit anywhere, so texts are cut into
overlapping pieces such that equal windows meet in one group: consecutive
windows with the same smallest hash of a short run (``run`` bytes) form a piece,
and the group is named by that hash. Groups whose run occurs only once hold no
repeats and are left out; equal pieces are counted and enter their group once.
A task packs its groups into blocks of bounded size and sorts all suffixes of a
block by their first ``window`` bytes, doubling the sorted length step by step.
A run that very many texts hold in different surroundings would make one huge
group: its pieces are cut finer and grouped by the bytes that all windows of a
cut share, down to single windows, which are counted like other equal pieces.
Suffixes that share these bytes are neighbours. The smallest place among them is
the earlier match that the longest-previous-factor array gives for the others.

Defined results for odd rows: null and empty texts and those shorter than a
window stay as they are; rows that repeat an id and its text are copies of each
other, and with ``keep_first`` all of them stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hearthcast.llm.storage import stored
from hearthcast.llm.substring_dedup import smallest_runs

WINDOW_BYTES = 200
RUN_BYTES = 64
# Windows of one piece at most; texts that repeat one line would give very long pieces.
PIECE_WINDOWS = 1024
# Bytes whose suffixes are sorted at once. Only a single larger group makes a larger block.
BLOCK_BYTES = 1 << 20
# Bytes of distinct pieces above which a group is cut finer.
GROUP_BYTES = 1 << 22


def _symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(0x9E3779B1)


def _runs(window: int, run: int):
    """The smallest runs of every text; a run that the text holds in several places is given twice."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py() or b""
                if len(text) < window:
                    found.append(None)
                    continue
                symbols = _symbols(text)
                smallest = np.unique(smallest_runs(symbols, window, run))
                every = smallest_runs(symbols, run, run)
                place = np.minimum(np.searchsorted(smallest, every), len(smallest) - 1)
                times = np.bincount(place[smallest[place] == every], minlength=len(smallest))
                found.append(np.repeat(smallest, np.minimum(times, 2)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["t1"], batch["t2"], batch["id"],
                                              pa.array(found, pa.list_(pa.int64()))], ["t1", "t2", "id", "runs"])
    return of_task


def _pieces(window: int, run: int):
    """The pieces of every text whose run is shared; of equal pieces in a batch, one carries its bytes."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen = [], set()
            for t1, t2, doc_id, text, shared in zip(*[batch[c].to_pylist() for c in ("t1", "t2", "id", "text")],
                                                    batch["shared"]):
                smallest, every = (smallest_runs(_symbols(text), n, run) for n in (window, run))
                edges = np.append(np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1])), len(smallest))
                wanted = np.isin(smallest[edges[:-1]], shared.values.to_numpy().view(np.uint64))
                for start, end in zip(edges[:-1][wanted].tolist(), edges[1:][wanted].tolist()):
                    group = int(smallest[start].view(np.int64))
                    for first in range(start, end, PIECE_WINDOWS):
                        size = min(end - first, PIECE_WINDOWS)
                        piece = text[first:first + size + window - 1]
                        name = xxh3_128_digest(piece)
                        again = np.count_nonzero(every[first:first + size + window - run] == smallest[start]) > 1
                        rows.append((t1, t2, doc_id, first, size, group, again, name, None if name in seen else piece))
                        seen.add(name)
            columns = list(zip(*rows)) or [[]] * len(PIECE.names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE.types)], schema=PIECE)
    return of_task


PIECE = pa.schema([("t1", pa.int64()), ("t2", pa.int64()), ("id", pa.int64()), ("start", pa.int64()),
                   ("size", pa.int32()), ("run", pa.int64()), ("again", pa.bool_()), ("name", pa.binary()), ("piece", pa.binary())])


def _cuts(window: int, run: int, width: int):
    """Pieces cut where the distance from a window's start to the first place of its run passes a multiple of ``width``.

    Equal windows have equal distances, so they lie in cuts of one kind. All windows of a cut
    hold the same middle bytes; these name its group.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen = [], set()
            for t1, t2, doc_id, first, size, text in zip(*[batch[c].to_pylist() for c in
                                                           ("t1", "t2", "id", "start", "size", "piece")]):
                symbols = _symbols(text)
                smallest = smallest_runs(symbols[:window], window, run)[0]
                places = np.flatnonzero(smallest_runs(symbols, run, run) == smallest)
                starts = np.arange(size)
                place = places[np.searchsorted(places, starts)]
                middle = place - (place - starts) // width * width
                edges = np.flatnonzero(np.append(True, middle[1:] != middle[:-1])).tolist()
                for start, end in zip(edges, [*edges[1:], size]):
                    shared = text[middle[start]:middle[start] + window - width + 1]
                    group = int.from_bytes(xxh3_128_digest(shared)[:8], "little", signed=True)
                    piece = text[start:end + window - 1]
                    name = xxh3_128_digest(piece)
                    rows.append((t1, t2, doc_id, first + start, end - start, group, False, name,
                                 None if name in seen else piece))
                    seen.add(name)
            columns = list(zip(*rows)) or [[]] * len(PIECE.names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE.types)], schema=PIECE)
    return of_task


def _without_crowds(pieces: DataFrame, window: int, run: int, width: int, group_bytes: int) -> DataFrame:
    """``pieces`` with those of groups of more than ``group_bytes`` cut finer."""
    total = F.sum(F.col("size") + F.lit(window - 1))

    def beyond(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("run").agg(total.alias("n")).where(F.col("n") > group_bytes).select("run"),
                      "repeated-bytes-crowds")

    crowded = beyond(pieces)  # copies included, which is cheap to count and never too little
    if not crowded.isEmpty():
        crowded = beyond(pieces.join(crowded, "run", "left_semi").select("run", "name", "size").distinct())
    if crowded.isEmpty():
        return pieces
    members = pieces.join(crowded, "run", "left_semi")
    texts = stored(members.where("piece is not null").groupBy("name").agg(F.first("piece").alias("piece")),
                   "repeated-bytes-crowds", compression="zstd")
    cut = members.drop("piece").join(texts, "name").mapInArrow(_cuts(window, run, width), pieces.schema)
    return pieces.join(crowded, "run", "left_anti").unionByName(
        stored(cut, "repeated-bytes-pieces", compression="zstd")).select(*pieces.columns)


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` bytes; ``length`` is 8 at least.

    Suffixes that end before are compared as if zeros followed.
    """
    padded = np.append(text, np.zeros(length, np.uint8))
    ranks = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        ranks = (ranks << np.uint64(8)) | padded[i:len(padded) - 7 + i]
    ranks, known = np.unique(ranks, return_inverse=True)[1], 8
    while known < length:
        step = min(known, length - known)
        later = np.append(ranks[step:], np.zeros(step, ranks.dtype))
        ranks = np.unique((ranks << 32) | later, return_inverse=True)[1]
        known += step
    return ranks[:len(text)]


def _repeats(pieces: pa.Table, window: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """The windows of every piece that also occur in another one, or earlier, as ranges [low, high).

    A piece that is alone in its group and holds its run once has none and is left out, unless it has copies.
    """
    runs = pieces["run"].to_numpy()
    changes = np.concatenate([[True], runs[1:] != runs[:-1], [True]])
    alone = changes[:-1] & changes[1:] & ~pieces["again"].to_numpy()
    if alone.any():
        copied = pieces.filter(pa.array(alone & (pieces["n"].to_numpy() > 1)))
        yield _found(copied, np.zeros(len(copied) + 1), np.zeros(0), np.zeros(0))
        pieces = pieces.filter(pa.array(~alone))
    if not len(pieces):
        return
    texts, sizes = pieces["piece"].to_pylist(), pieces["size"].to_numpy()
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), window)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    of_piece = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(of_piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ranks = ranks[begins[of_piece] + offset]
    ids, starts = (pieces[c].fill_null(0).to_numpy() for c in ("id", "start"))
    order = np.lexsort((starts[of_piece] + offset, ids[of_piece], ranks))  # suffix order, then by place
    new = np.append(True, ranks[order][1:] != ranks[order][:-1])
    hit = np.zeros(len(order), np.int8)
    hit[order] = ~new if keep_first else ~new | ~np.append(new[1:], True)
    steps = np.diff(hit, prepend=0)
    steps[offset == 0] = hit[offset == 0]
    low = np.flatnonzero(steps == 1)
    ends = np.append(np.flatnonzero((steps == -1) | (offset == 0)), len(hit))
    high = ends[np.searchsorted(ends, low, "right")]
    counts = np.bincount(of_piece[low], minlength=len(texts))
    yield _found(pieces, np.append(0, np.cumsum(counts)), offset[low], offset[high - 1] + 1)


def _found(pieces: pa.Table, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """The pieces with their ranges; those of piece i are numbers ends[i] to ends[i + 1]."""
    ranges = pa.StructArray.from_arrays([pa.array(side.astype(np.int32)) for side in (low, high)], ["low", "high"])
    return pa.RecordBatch.from_arrays(
        [*[pieces[c].combine_chunks() for c in ("name", "n", "id", "start")],
         pa.ListArray.from_arrays(ends.astype(np.int32), ranges)], ["name", "n", "first_id", "first_start", "ranges"])


def _blocks(window: int, keep_first: bool):
    """Sort the suffixes of whole groups, a block of groups at a time."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            runs = batch["run"].to_numpy()
            ends = np.append(np.flatnonzero(runs[1:] != runs[:-1]) + 1, len(runs)).tolist()
            grown = np.append(0, np.cumsum(batch["size"].to_numpy() + (window - 1)))
            if waiting and runs[0] != waiting[-1]["run"][-1].as_py() and held >= BLOCK_BYTES:
                yield from _repeats(pa.Table.from_batches(waiting), window, keep_first)
                waiting, held = [], 0
            start = 0
            for end in ends[:-1]:  # the last group may go on in the next batch
                if held + grown[end] - grown[start] >= BLOCK_BYTES:
                    waiting.append(batch.slice(start, end - start))
                    yield from _repeats(pa.Table.from_batches(waiting), window, keep_first)
                    waiting, held, start = [], 0, end
            waiting.append(batch.slice(start))
            held += grown[-1] - grown[start]
        if waiting:
            yield from _repeats(pa.Table.from_batches(waiting), window, keep_first)
    return of_task


def repeated_windows(texts: DataFrame, window: int = WINDOW_BYTES, run: int = RUN_BYTES,
                     keep_first: bool = False, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Distinct texts with repeats: ``t1``, ``t2``, ``n_copies``, ``first_id`` and the repeated windows' ``ranges``.

    ``texts`` has ``id``, ``text`` and the text's two hashes ``t1`` and ``t2``.
    """
    runs = texts.select("t1", "t2", "id", "text").mapInArrow(_runs(window, run), "t1 long, t2 long, id long, runs array<long>")
    distinct = stored(runs.where("runs is not null").groupBy("t1", "t2").agg(
        F.count("*").alias("n_copies"), F.min("id").alias("first_id"), F.first("runs").alias("runs")), "repeated-bytes-runs")

    each = distinct.select("t1", "t2", F.explode("runs").alias("run"))
    shared = stored(each.groupBy("run").count().where("count > 1").select("run"), "repeated-bytes-runs")
    with_shared = each.distinct().join(shared, "run").groupBy("t1", "t2").agg(F.collect_list("run").alias("shared"))
    one_copy = distinct.select("t1", "t2", F.col("first_id").alias("id")).join(with_shared, ["t1", "t2"])
    rows = texts.alias("a").join(one_copy.alias("b"), (F.col("a.t1") == F.col("b.t1")) & (F.col("a.t2") == F.col("b.t2"))
                                 & F.col("a.id").eqNullSafe(F.col("b.id"))).select("a.*", "b.shared")
    pieces = stored(rows.select("t1", "t2", "id", "text", "shared").mapInArrow(
        _pieces(window, run), "t1 long, t2 long, id long, start long, size int, run long, again boolean, name binary, "
                              "piece binary"),
        "repeated-bytes-pieces", compression="zstd")
    for width in (window // 12 + 1, 1):
        pieces = _without_crowds(pieces, window, run, width, group_bytes)

    place = F.struct("id", "start")
    groups = (pieces.groupBy("run", "name", "size").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max("again").alias("again"), F.max("piece").alias("piece"))
        .select("run", "name", "size", "n", "first.id", "first.start", "again", "piece"))
    # Stored, so that the places of a very common piece can be split in the join.
    found = stored(groups.repartition("run").sortWithinPartitions("run").mapInArrow(
        _blocks(window, keep_first), "name binary, n long, first_id long, first_start long, "
                                     "ranges array<struct<low: int, high: int>>")
        .where("n > 1 or size(ranges) > 0"), "repeated-bytes-found")
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("start") == F.col("first_start"))
    whole = (F.col("n") > 1) & (~is_first if keep_first else F.lit(True))
    everything = F.array(F.struct(F.lit(0).alias("low"), F.col("size").alias("high")))
    ranges = (pieces.select("t1", "t2", "id", "start", "size", "name").join(found, "name")
              .select("t1", "t2", "start", F.explode(F.when(whole, everything).otherwise(F.col("ranges"))).alias("range"))
              .groupBy("t1", "t2").agg(F.collect_list(F.struct(
                  (F.col("start") + F.col("range.low")).alias("low"),
                  (F.col("start") + F.col("range.high")).alias("high"))).alias("ranges")))
    return (distinct.select("t1", "t2", "n_copies", "first_id").join(ranges, ["t1", "t2"], "left")
            .where("n_copies > 1 or ranges is not null"))


def without_repeated_bytes(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW_BYTES, run: int = RUN_BYTES, keep_first: bool = False,
                           group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Every document without its repeated bytes.

    Returns ``doc`` (a struct of the columns ``carry``), ``n_bytes``,
    ``n_removed``, ``n_spans`` (the stretches removed) and ``kept``, the other
    bytes; these may part a character.
    """
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.col(id_col).cast("long").alias("id"),
                       text.alias("text"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"))
    found = stored(repeated_windows(rows.drop("doc"), window, run, keep_first, group_bytes), "repeated-bytes")
    is_copy = F.col("n_copies") > 1
    if keep_first:
        is_copy = is_copy & ~F.col("id").eqNullSafe(F.col("first_id"))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, is_copy, ranges in zip(batch["text"], batch["is_copy"].to_pylist(), batch["ranges"]):
                text = text.as_py() or b""
                low, high = np.zeros(1, np.int64), np.array([len(text)])
                if not is_copy:
                    low, high = (ranges.values.field(i).to_numpy() if ranges.is_valid else low[:0] for i in (0, 1))
                    order = np.argsort(low)
                    low, high = low[order], np.maximum.accumulate(high[order] + window - 1)
                    new = np.append(True, low[1:] > high[:-1])[:len(low)]
                    low, high = low[new], high[np.append(new[1:], True)[:len(low)]]
                kept = [text[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(text)])]
                results.append((len(text), int((high - low).sum()), len(low), b"".join(kept)))
            columns = list(zip(*results)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc"].dataType.simpleString()
    return (rows.join(found, ["t1", "t2"], "left")
            .select("doc", "text", F.coalesce(is_copy, F.lit(False)).alias("is_copy"), "ranges")
            .mapInArrow(of_task, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
