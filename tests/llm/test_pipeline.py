"""The corpus pipeline as a whole, on invented documents."""

import random

import corpus_pipeline
import pytest

from hearthcast.llm import toxicity
from hearthcast.llm.jobs import table

from .conftest import sentence

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def write_tables(spark, folder, docs, labels, items):
    """Invented tables; ``docs`` are (id, text)."""
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def invented():
    """Clean documents, toxic ones marked by an invented word, copies, near copies, a benchmark passage and odd rows."""
    rng = random.Random(11)
    clean = [(i, sentence(rng, 300) + ".") for i in range(60)]
    toxic = [(100 + i, f"{sentence(rng, 30)}. {sentence(rng, 5)} grumzle {sentence(rng, 5)}.") for i in range(40)]
    item = sentence(rng, 30)
    clean.append((60, sentence(rng, 5000)))
    odd = [(200, clean[0][1]), (201, clean[60][1] + " x"), (202, f"{sentence(rng, 50)} {item} end"), (203, None), (204, ""),
           (205, "word " * 30_000)]
    labels = [(i, None, 0) for i, _ in clean] + [(i, 1, 1) for i, _ in toxic] + [(i, None, None) for i in (200, 999)]
    return clean + toxic + odd, labels, [(1, item), (2, None)]


def test_every_stage_takes_out_its_own(spark, scratch, invented):
    write_tables(spark, scratch, *invented)
    docs, left = table(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = set(range(61))
    assert left["toxicity"] == clean | set(range(200, 206))
    assert 200 not in left["exact dedup"] and len(left["exact dedup"] & {203, 204}) == 1
    assert clean <= left["near dedup"] and 201 not in left["near dedup"]
    assert 202 in left["near dedup"] and left["decontamination"] == left["near dedup"] - {202}
    assert left["packing"] == left["decontamination"]
    sequences = docs.groupBy("sequence_id").sum("length").collect()
    assert all(r[1] <= 4096 for r in sequences)


def test_no_documents(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []


@pytest.mark.parametrize("label", [0, 1])
def test_labels_of_one_kind_make_nothing_toxic(spark, invented, label):
    docs = spark.createDataFrame(invented[0], "doc_id long, text string")
    labels = spark.createDataFrame([r for r in invented[1] if r[2] == label], "doc_id long, quality int, toxic int")
    assert toxicity.without_toxic(docs, toxicity.train(docs, labels)).count() == docs.count()
