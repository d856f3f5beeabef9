"""The corpus jobs: each takes the session and the folder holding the tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm import (
    alignment, decontamination, exact_dedup, packing, repeated_bytes, simhash_dedup, substring_dedup,
    token_files, toxicity, url_filter, warc_archive, whitening,
)
from hearthcast.llm.url_filter import ALLOW, BLOCK, Rule
from hearthcast.session import new_run_dir

URL_RULES = [Rule(BLOCK, "net", "/"), Rule(ALLOW, "example.net", "/en/"),
             Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL; the rules' own verdicts train the classifier for the rest."""
    pages = table(spark, tables_dir, "pages")
    return url_filter.judge(pages, url_filter.labelled_by_rules(pages, URL_RULES), URL_RULES)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document, equal texts being one."""
    return exact_dedup.duplicate_groups(table(spark, tables_dir, "documents")).drop("n_points")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 4,096 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write(table(spark, tables_dir, "documents"), path)
    return token_files.read(spark, path)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    return decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model trained without the labels that are held out for measuring it."""
    return toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and its most toxic sentence."""
    docs = table(spark, tables_dir, "documents")
    scored = toxicity.scored(docs, toxicity_model(docs, table(spark, tables_dir, "labels")), ["doc_id"])
    return scored.select("doc.doc_id", toxicity.held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                         "n_sentences", "worst_sentence")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    path = new_run_dir(spark, "warc")
    warc_archive.write(table(spark, tables_dir, "pages"), path)
    return warc_archive.read(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of earlier ones, and a checksum of the others."""
    return (substring_dedup.without_repeats(table(spark, tables_dir, "documents"), ["doc_id"])
            .select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first four whitened principal components, one row for each component."""
    rows = whitening.whiten(table(spark, tables_dir, "embeddings"), n_components=4)
    number = F.explode(F.sequence(F.lit(1), F.least(F.lit(4), F.size("explained")))).alias("component")
    return rows.select("*", number).select(
        "vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"),
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get("explained", F.col("component") - 1).alias("explained"), "identity_error")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how common their links are."""
    aligned = alignment.align(table(spark, tables_dir, "documents"), ["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.with_link_counts(aligned, [
        F.col("doc.doc_id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", digest])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document lie in strings that occur twice, and a checksum of the others."""
    found = repeated_bytes.without_repeated_bytes(table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
