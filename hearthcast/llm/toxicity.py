"""Toxicity by multiple-instance learning: document labels train a scorer of sentences.

A sentence's score is the logistic function of the summed weights of its terms:
its words and their beginnings.
A document is toxic if any of its sentences is, so its score is a noisy-or over
them. The bias counts once a document and a sentence adds only what its terms
raise it by, so length alone makes no document toxic. Weights are fitted to document labels by gradient descent; the scores
of single sentences then tell where a document offends.

The fit uses at most ``max_rows`` labelled documents, those with the smallest
hashes of their ids. Scoring reads every document as a whole.

Defined results for odd rows: a null or empty text has one empty sentence and
gets the score of that; labels without an id or a value are left out, and of
repeated labels the highest counts; without labels of both kinds nothing is
toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from hearthcast.llm.storage import stored
from hearthcast.llm.words import plain_words

MAX_ROWS = 20_000
MAX_TERMS = 2_000
# Terms in fewer toxic documents get no weight.
MIN_DOCUMENTS = 3
# Terms that clean documents have too need this surplus of toxic ones, in standard deviations.
MIN_SURPLUS = 4.0
# Bytes of a word's beginnings.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.3
_SENTENCE_END = re.compile(rb"[.!?\n]+")


def sentences(text: bytes | None) -> list[bytes]:
    """The sentences of a text, at least one."""
    return [s for s in _SENTENCE_END.split(text or b"") if s.strip()] or [b""]


@dataclass(frozen=True, eq=False)
class Model:
    """Weights of hashed terms and the bias, the log-odds of a document without any of them."""

    weights: dict[int, float]
    bias: float


def terms(sentence: bytes) -> set[bytes]:
    """The words of a sentence and, marked by a star, their beginnings: inflected words share those."""
    words = set(plain_words(sentence))
    return words.union(w[:n] + b"*" for n in BEGINNINGS for w in words if len(w) > n)


def raised(z: np.ndarray, bias: float) -> np.ndarray:
    """What sentences with the log-odds ``z`` add to the -log(1 - P) of their document, beyond the bias."""
    return np.logaddexp(0, np.maximum(z, bias)) - np.logaddexp(0, bias)


def fit(known: list[int], hits: np.ndarray, sentence_sizes: np.ndarray, doc_sizes: np.ndarray, labels: np.ndarray,
        rounds: int = 150, rate: float = 0.2, decay: float = 1e-4) -> Model:
    """Fit the weights of ``known`` terms to labelled documents.

    ``hits`` are the places in ``known`` of all sentences' terms in a row,
    ``sentence_sizes`` their number in each sentence and ``doc_sizes`` the
    number of sentences in each document. Without known terms nothing is toxic.
    """
    if not known:
        return Model({}, -20.0)
    sentence_of = np.repeat(np.arange(len(sentence_sizes)), sentence_sizes)
    starts = np.cumsum(doc_sizes) - doc_sizes
    values = np.append(np.zeros(len(known)), -5.0)  # the last one is the bias
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        bias = values[-1]
        z = np.bincount(sentence_of, values[hits], len(sentence_sizes)) + bias
        # 1 - P(document) is exp(-total).
        total = np.clip(np.logaddexp(0, bias) + np.add.reduceat(raised(z, bias), starts), 1e-12, 500)
        by_total = np.where(labels > 0, -1 / np.expm1(total), 1.0)
        of_sentence, at_bias = np.repeat(by_total, doc_sizes), 1 / (1 + np.exp(-bias))
        by_z = np.where(z >= bias, of_sentence / (1 + np.exp(-z)), 0)
        by_bias = at_bias * by_total.sum() + (by_z - at_bias * of_sentence)[z >= bias].sum()
        gradient = np.append(np.bincount(hits, by_z[sentence_of], len(known)), by_bias) / len(labels)
        gradient[:-1] += decay * values[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(known, values[:-1].tolist())), float(values[-1]))


def telling_terms(sample: DataFrame, max_terms: int) -> list[int]:
    """Hashes of the terms whose share of toxic documents is most surely above the average."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                counts[label > 0].update(terms(text.as_py() or b""))
        found = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array([xxh32_intdigest(t) for t in found], pa.int64()),
             *(pa.array([c[t] for t in found], pa.int64()) for c in counts)], ["term", "clean", "toxic"])

    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not n.get(1) or not n.get(0):
        return []
    share = n[1] / sum(n.values())
    both = F.col("clean") + F.col("toxic")
    surplus = (F.col("toxic") - both * share) / F.sqrt(both * (share * (1 - share)) + 1)
    rows = (sample.select("text", "label").mapInArrow(of_batches, "term long, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= MIN_DOCUMENTS).where((F.col("clean") == 0) | (surplus >= MIN_SURPLUS))
            .orderBy(surplus.desc(), "term").limit(max_terms))
    return sorted(r["term"] for r in rows.collect())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = MAX_ROWS, max_terms: int = MAX_TERMS) -> Model:
    """Fit a model on the documents that ``labels`` marks 1 or 0."""
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg((F.max(label_col) > 0).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id"), "toxicity-sample")  # at most max_rows labels
    known = telling_terms(sample, max_terms)
    place = {term: i for i, term in enumerate(known)}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[[place[h] for t in terms(s) if (h := xxh32_intdigest(t)) in place]
                     for s in sentences(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array(hits, pa.list_(pa.list_(pa.int32())))], ["id", "label", "hits"])

    rows = sample.mapInArrow(of_batches, "id long, label int, hits array<array<int>>").collect()
    rows.sort(key=lambda r: (r["id"], r["hits"]))
    found = [s for r in rows for s in r["hits"]]
    return fit(known, np.array([h for s in found for h in s], np.int64), np.array([len(s) for s in found], np.int64),
               np.array([len(r["hits"]) for r in rows], np.int64), np.array([r["label"] for r in rows]))


class Scorer:
    """Scores sentences, remembering the summed weights of words."""

    def __init__(self, model: Model):
        self.model = model
        self.weights: dict[bytes, dict[int, float]] = {}

    def _weights(self, word: bytes) -> dict[int, float]:
        """The weighted terms of a word."""
        found = {h: self.model.weights[h] for t in terms(word) if (h := xxh32_intdigest(t)) in self.model.weights}
        if len(self.weights) >= 1_000_000:
            self.weights.clear()
        self.weights[word] = found
        return found

    def sentence(self, sentence: bytes) -> float:
        """The log-odds that a sentence is toxic."""
        known, found = self.weights, {}
        for word in plain_words(sentence):
            weights = known.get(word)
            if weights is None:
                weights = self._weights(word)
            if weights:
                found.update(weights)
        return self.model.bias + sum(found.values())

    def document(self, text: bytes | None) -> tuple[float, int, int]:
        """A document's score, the number of its sentences and the place of the most toxic one."""
        z, bias = np.array([self.sentence(s) for s in sentences(text)]), self.model.bias
        return float(-np.expm1(-np.logaddexp(0, bias) - raised(z, bias).sum())), len(z), int(z.argmax())


def scored(docs: DataFrame, model: Model, carry: list[str], text_col: str = "text") -> DataFrame:
    """``doc`` (a struct of the columns ``carry``), ``score``, ``n_sentences`` and ``worst_sentence``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.document(text.as_py()) for text in batch["text"]]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *(pa.array(c, k) for c, k in zip(columns, (pa.float64(), pa.int32(), pa.int32())))],
                ["doc", "score", "n_sentences", "worst_sentence"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                       F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc {kind}, score double, n_sentences int, worst_sentence int")


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return scored(docs, model, docs.columns, text_col).where(F.col("score") < threshold).select("doc.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
