"""Deduplication operators against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hearthcast.llm import exact_dedup, simhash_dedup, substring_dedup
from hearthcast.llm.components import connected_components

WHITE = "[\x20\x09-\x0d]"


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.collect()]


def expected_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        order = (-len(text or ""), doc_id is None, doc_id)
        groups[re.sub(WHITE, "", text or "")].append(order)
    out = Counter()
    for text, members in groups.items():
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        for m in members:
            out[(m[2], best[2], len(members), m == best, hashlib.sha256(text.encode()).hexdigest())] += 1
    return out


def test_exact_groups(docs, no_docs):
    got = Counter(tuple(r) for r in exact_dedup.duplicate_groups(docs).drop("n_points").collect())
    assert got == expected_exact(rows_of(docs))
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_different_texts_with_one_hash_are_told_apart(docs):
    def weak(text):
        return F.unhex(F.lpad(F.hex(F.length(text) % 5), 4, "0"))

    got = exact_dedup.duplicate_groups(docs, content_hash=weak).drop("n_points")
    assert Counter(tuple(r) for r in got.collect()) == expected_exact(rows_of(docs))


def test_few_texts_without_a_shared_hash_are_moved(spark):
    rows = spark.range(50_000).select("id", exact_dedup.hash128(F.col("id").cast("string")).alias("hash"))
    found = [r["id"] for r in exact_dedup.probably_among(rows, rows.where("id % 10 = 0").select("hash")).collect()]
    assert set(range(0, 50_000, 10)) <= set(found) and len(found) == len(set(found)) < 5_050
    assert exact_dedup.probably_among(rows, rows.limit(0).select("hash")).isEmpty()


def test_one_document_of_each_text_stays(docs, no_docs):
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    found = [re.sub(WHITE, "", r["text"] or "") for r in kept.collect()]
    assert sorted(found) == sorted({re.sub(WHITE, "", t or "") for _, t in rows_of(docs)})
    assert exact_dedup.deduplicate(no_docs).count() == 0


def test_near_duplicate_groups(docs, no_docs):
    rows = rows_of(docs)
    prints = [simhash_dedup.fingerprint((t or "").encode()) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        ids[g] += [] if doc_id is None else [doc_id]
    want = Counter((doc_id, f"{p:016x}", min(ids[g], default=None)) for (doc_id, _), p, g in zip(rows, prints, group))
    assert Counter(tuple(r) for r in simhash_dedup.near_duplicate_groups(docs).collect()) == want
    assert simhash_dedup.near_duplicate_groups(no_docs).count() == 0
    first = simhash_dedup.keep_first_of_groups(docs)
    assert first.columns == docs.columns
    assert {r["doc_id"] for r in first.collect()} == {k[2] for k in want}


def test_links_find_every_pair(spark):
    prints = [0, 1, 3, 7, 1 << 63, (1 << 63) | (1 << 20), 0xFFFF, 0xFFFF ^ (1 << 40) ^ (1 << 5), 12345678901]
    rows = [(simhash_dedup.signed(p),) for p in prints]
    got = {frozenset(r) for r in simhash_dedup.links(spark.createDataFrame(rows, "fingerprint long")).collect()}
    want = {frozenset((simhash_dedup.signed(a), simhash_dedup.signed(b)))
            for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    assert got == want


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101), (100, 100)]
    got = dict(connected_components(spark.createDataFrame(chain, "u long, v long")).collect())
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


def test_repeated_passages_are_removed(docs, no_docs):
    rows = [(i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in rows_of(docs)]
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 49 if doc_id is not None else 0):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    want = Counter()
    for doc_id, words in rows:
        hit = [False] * len(words)
        for i in range(len(words) - 49 if doc_id is not None else 0):
            if first[tuple(words[i:i + 50])] < doc_id:
                hit[i:i + 50] = [True] * 50
        want[(doc_id, len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h))] += 1
    assert any(k[2] for k in want)
    got = substring_dedup.without_repeats(docs, ["doc_id"]).select("doc.*", "n_words", "n_removed", "kept")
    assert Counter(tuple(r) for r in got.collect()) == want
    assert substring_dedup.without_repeats(no_docs, ["doc_id"]).count() == 0
