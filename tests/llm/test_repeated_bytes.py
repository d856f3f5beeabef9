"""Removal of repeated bytes, against counting every window."""

import random
from collections import defaultdict

import numpy as np
import pytest

from hearthcast.llm.repeated_bytes import suffix_ranks, without_repeated_bytes

from .conftest import SCHEMA, sentence


def by_hand(rows, window, keep_first):
    """What stays of every text, from a table of all windows."""
    places = defaultdict(set)
    rows = [(i, n, (text or "").encode()) for n, (i, text) in enumerate(rows)]
    for i, n, text in rows:
        for start in range(len(text) - window + 1):
            places[text[start:start + window]].add((-1 if i is None else i, start) if keep_first else (n, start))
    found = []
    for i, n, text in rows:
        gone = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            here = places[text[start:start + window]]
            if min(here) < (-1 if i is None else i, start) if keep_first else len(here) > 1:
                gone[start:start + window] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found.append((str(i), len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return sorted(found)


@pytest.mark.parametrize("window, run, keep_first, group_bytes", [
    (200, 64, False, 1 << 22), (40, 9, False, 1 << 22), (40, 16, True, 1 << 22),
    (200, 64, False, 1000), (40, 16, True, 1)])  # small groups are cut finer too
def test_removal_equals_counting_every_window(spark, texts, window, run, keep_first, group_bytes):
    rng = random.Random(5)
    passage = sentence(rng, 90)
    # Made-up texts: shared passages in different surroundings, one text that repeats itself, and short periods.
    more = [sentence(rng, 20) + passage + sentence(rng, 30), passage[30:] + "é" * 300, passage[:-30] + "x", "ab" * 130,
            sentence(rng, 5) + "ab" * 102, passage[100:320] + " -- " + passage[90:310], "tail " + "é" * 101]
    rows = [(5 * i % 199, t) for i, t in enumerate([t for t in texts if len(t or "") < 5000] + more)]
    if not keep_first:
        rows += [rows[8], (None, texts[8]), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in rows], SCHEMA).repartition(3)
    found = without_repeated_bytes(docs, ["doc_id", "size"], window=window, run=run, keep_first=keep_first,
                                   group_bytes=group_bytes).collect()
    assert sorted((str(r["doc"]["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                  for r in found) == by_hand(rows, window, keep_first)


def test_suffix_ranks_follow_the_bytes():
    text = bytes(random.Random(1).choices(b"ab", k=400)) + b"ab" * 50
    ranks = suffix_ranks(np.frombuffer(text, np.uint8), 20)
    keys = [text[i:i + 20].ljust(20, b"\0") for i in range(len(text))]
    names = {key: i for i, key in enumerate(sorted(set(keys)))}
    order = {r: i for i, r in enumerate(sorted(set(ranks.tolist())))}
    assert [order[r] for r in ranks.tolist()] == [names[k] for k in keys]


def test_no_documents(spark, no_docs):
    assert without_repeated_bytes(no_docs, ["doc_id"]).collect() == []
