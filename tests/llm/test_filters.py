"""Decontamination, toxicity and URL filters."""

import random

from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from hearthcast.llm import decontamination, toxicity, url_filter
from hearthcast.llm.url_filter import ALLOW, BLOCK, Rule
from hearthcast.llm.words import plain_words

ITEMS = "item_id long, text string"


def items_for(spark, texts):
    words = texts[8].split()
    rows = [(1, " ".join(words[50:62])), (2, " ".join(words[55:75]).upper()), (10, "line, LINE line"), (3, None),
            (4, "..."), (None, texts[12][:150]), (1, "never seen in any of these texts at all, not even once")]
    return spark.createDataFrame(rows, ITEMS), rows


def test_benchmark_hits(spark, docs, no_docs, texts):
    benchmark, items = items_for(spark, texts)
    want = {}
    for r in docs.collect():
        words = plain_words((r["text"] or "").encode())
        hit, found = set(), set()
        for item_id, text in items:
            item = plain_words((text or "").encode())
            for k in range(max(len(item) - 10, 0) + 1 if item else 0):
                window = item[k:k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item_id)
        want[(r["doc_id"], r["text"])] = (len(words), len(hit), len(found - {None}))
    assert any(v[1] for v in want.values())
    for block_bytes in (1 << 20, 100):  # one block, and several passes
        marked = decontamination.marked(docs, benchmark, ["doc_id", "text"], block_bytes=block_bytes)
        got = {(r["doc"]["doc_id"], r["doc"]["text"]):
               (r["n_words"], sum(s["last"] - s["first"] for s in r["spans"]), len(r["items"])) for r in marked.collect()}
        assert got == want
    counts = decontamination.contamination(docs, benchmark).collect()
    assert sum(r["contaminated"] for r in counts) == sum(r["n_hit"] > 0 for r in counts) > 0
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r["contaminated"] for r in counts)
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def test_toxic_documents_are_found(spark, no_docs):
    """Made-up texts: a document is labelled toxic when one of its sentences has an invented insult."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = ["zorkling", "zorkler", "blarg", "quimpy"]

    def text(toxic):
        parts = [rng.choices(plain, k=8) for _ in range(rng.randint(1, 12))]
        if toxic:
            rng.choice(parts).append(rng.choice(insults))
        return ". ".join(" ".join(p) for p in parts)

    rows = [(i, text(i % 5 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(7, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r["doc"]["doc_id"]: r for r in toxicity.scored(docs, model, ["doc_id"]).collect()}
    wrong = sum((scores[i]["score"] >= toxicity.THRESHOLD) != (i % 5 == 0) for i in range(600, 1200))
    assert wrong <= 6
    assert scores[5000]["score"] == scores[5001]["score"] < toxicity.THRESHOLD
    worst = scores[600]["worst_sentence"]
    assert any(w in rows[600][1].split(". ")[worst] for w in insults)
    long_text = ". ".join(" ".join(rng.choices(plain, k=8)) for _ in range(100_000))
    scorer = toxicity.Scorer(model)
    assert scorer.document(long_text.encode())[0] < toxicity.THRESHOLD
    assert scorer.document(f"{long_text}. {insults[0]}".encode())[0] >= toxicity.THRESHOLD
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and 900 < kept.count() < 1000
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert toxicity.without_toxic(docs, unlabelled).count() == docs.count()
    assert toxicity.scored(no_docs, toxicity.train(no_docs, labels), ["doc_id"]).count() == 0


def test_rare_toxic_words_get_weight(spark):
    """Made-up texts: three of eleven toxic documents share an invented insult that no clean one has."""
    words = [b"zorkling"] * 3 + [b"blarg"] * 2 + [b"plain"] * 95
    rows = [(word, int(i < 11)) for i, word in enumerate(words)]
    known = toxicity.telling_terms(spark.createDataFrame(rows, "text binary, label int"), 100)
    assert xxh32_intdigest(b"zorkling") in known
    assert xxh32_intdigest(b"blarg") not in known


def test_url_rules_and_classifier(spark):
    rules = [Rule(BLOCK, "net", "/"), Rule(ALLOW, "example.net", "/en/")]
    urls = ["http://WWW.Example.NET/en/1?x", "https://a.net/De#y", "http://a.net", "http://notexample.net/en/", "no url",
            None, "x://casino-win.com/a", "x://my-casino.org/b", "x://garden.com/c", "x://the-garden.org/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = [(f"http://casino{i}.com/", BLOCK) for i in range(20)] + [(f"http://garden{i}.com/", ALLOW) for i in range(20)]
    labelled = spark.createDataFrame(known, "url string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(pages, labelled, rules).collect()}
    assert got[0] == ("www.example.net", "/en/1", "example.net/en/", ALLOW)
    assert got[1] == ("a.net", "/De", "net/", BLOCK)
    assert got[2][:3] == ("a.net", "", None)
    assert got[3] == ("notexample.net", "/en/", "net/", BLOCK)
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert [got[i][3] for i in range(6, 10)] == [BLOCK, BLOCK, ALLOW, ALLOW]
    none = url_filter.judge(pages, labelled.limit(0), rules)
    assert {r["verdict"] for r in none.where("rule is null").collect()} == {ALLOW}
    assert url_filter.judge(pages.limit(0), labelled, rules).count() == 0


def test_grams_of_short_and_long_urls(spark):
    texts = ["", "a", "abc", "é" * 255, "".join(random.Random(1).choices("abcé/", k=1500))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for size in (3, 5):
        for t, found in rows.select("text", url_filter.grams(F.col("text"), size, "host ")).collect():
            marked = f"^{t}$"
            assert found == ["host " + marked[i:i + size] for i in range(max(len(marked) - size + 1, 1))]


def test_odd_url_tables(spark):
    """Repeated rows stay, columns named like the operator's own do no harm, and a huge URL is judged whole."""
    huge = "http://example.org/" + "casino/" * 60_000
    rows = [(1, huge, "x", "y", 1.0), (2, None, None, None, None), (2, None, None, None, None), (None, "http://a.net/", "h", "v", 0.0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string, prediction double")
    labelled = spark.createDataFrame([(f"http://{w}{i}.com/{w}", v) for i in range(9) for w, v in (("casino", BLOCK), ("garden", ALLOW))],
                                     "url string, verdict string")
    got = url_filter.judge(pages, labelled, [Rule(BLOCK, "net", "/")]).collect()
    assert sorted((r["page_id"] or 0, r["host"], len(r["path"]), r["rule"]) for r in got) == [
        (0, "a.net", 1, "net/"), (1, "example.org", len(huge) - 18, None), (2, "", 0, None), (2, "", 0, None)]
    assert {r["verdict"] for r in got if r["page_id"] == 1} == {BLOCK}
