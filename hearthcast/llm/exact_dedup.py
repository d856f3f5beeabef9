"""Exact deduplication: equal texts share a 128-bit hash and are compared byte by byte.

Texts count as equal when they are identical after removing ASCII white space.
Everything runs as DataFrame expressions. Only texts whose hash is shared are
moved, once, to compare the members of their group; all else works on fixed-size
signatures. A bitmap of the shared hashes, sent to every task, holds back the
other texts. Its size is fixed; the more copies a corpus has, the more texts pass
it needlessly, which costs time but changes no result.

Defined results for odd rows: a null text is an empty one; a row with a null id
loses every tie; rows that repeat the staying row's id and length are marked as
kept with it, and ``deduplicate`` returns one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Members of one group are compared in this many parts before the parts are
# compared with each other, so that a group of very many copies is shared out.
COMPARE_PARTS = 32

# Bits of the bitmap of shared hashes: 16 MB, in pieces of 4 KB.
BITMAP_BITS = 1 << 27


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def hash128(text: Column) -> Column:
    """A 128-bit hash of the text's bytes."""
    return F.unhex(F.md5(text))


def _slot(content_hash: Column) -> Column:
    return F.pmod(F.xxhash64(content_hash), F.lit(BITMAP_BITS))


def probably_among(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows whose ``hash`` is in ``hashes``, and a few others; the rows are not shuffled."""
    slot = _slot(F.col("hash"))
    pieces = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    position = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
    return (rows.join(F.broadcast(pieces), F.bitmap_bucket_number(slot) == F.col("piece")).where(is_set)
            .select(*rows.columns))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = hash128) -> DataFrame:
    """One row per document with the row that stays in its place.

    Of equal texts the row with the most code points stays, then the smallest
    id. Returns the id column, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without white space) and ``n_points``.
    """
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("raw"), without_white_space(text).alias("body"))
    rows = stored(texts.select(
        "id", F.coalesce(F.length("raw"), F.lit(0)).alias("n_points"),
        content_hash(F.col("body")).alias("hash"), F.unhex(F.sha2("body", 256)).alias("sha")), "exact-dedup")

    shared = stored(rows.groupBy("hash").count().where("count > 1").select("hash"), "exact-dedup")
    hashed = texts.select(content_hash(F.col("body")).alias("hash"),
                          F.pmod(F.xxhash64("id", "raw"), F.lit(COMPARE_PARTS)).cast("int").alias("part"), "body")
    # The few others that come along are groups of one, which never differ.
    extremes = (probably_among(hashed, shared).groupBy("hash", "part").agg(F.min("body").alias("low"), F.max("body").alias("high"))
                .groupBy("hash").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    # Different texts with one hash: their SHA-256 tells them apart.
    collided = stored(extremes.where("low <> high").select("hash", F.lit(True).alias("collided")), "exact-dedup")
    keyed = (rows.join(collided, "hash", "left")
             .select("id", "n_points", "sha", "hash", F.when(F.col("collided"), F.col("sha")).alias("extra"))
             .withColumn("key", F.concat("hash", F.coalesce("extra", F.lit(b"")))))
    order = F.struct("n_points", (-F.col("id")).alias("minus_id"))
    # Joined as tables of their own, so that the rows of a large group can be split.
    groups = stored(keyed.groupBy("key").agg(F.count("*").alias("group_size"), F.max(order).alias("best")),
                    "exact-dedup")
    return (keyed.join(groups, "key")
            .select(F.col("id").alias(id_col), (-F.col("best.minus_id")).alias("keep_id"), "group_size",
                    order.eqNullSafe(F.col("best")).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256"), "n_points"))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one for each distinct text, with all their columns."""
    def staying(sha: Column, n_points: Column, doc_id: Column) -> Column:
        return F.concat_ws("/", sha, n_points, doc_id).alias("stay")

    kept = (duplicate_groups(docs, id_col, text_col).where("kept")
            .select(staying(F.col("text_sha256"), F.col("n_points"), F.col(id_col))))
    text = F.col(text_col)
    signed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        staying(F.sha2(without_white_space(text), 256), F.coalesce(F.length(text), F.lit(0)), F.col(id_col)))
    return signed.join(kept, "stay", "left_semi").dropDuplicates(["stay"]).select("doc.*")
