"""WARC archives are read back whole, by scan and by key."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from hearthcast.llm import warc_archive
from hearthcast.session import new_run_dir


def test_archive_round_trip(spark, texts):
    long_pages = [t for t in texts if t and len(t) > 99]
    rows = [(i, f"http://Sub{i % 3}.example.org/p/{i}?q=é b\r\n", html) for i, html in enumerate(texts)]
    rows += [(100 + i, None, html) for i, html in enumerate(long_pages)] + [(None, "no url", long_pages[0]), rows[8]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    want = Counter()
    for page_id, _, html in rows:
        data = (html or "").encode()
        response = first.get(html) if len(data) >= 100 and first.get(html) != page_id else None
        want[(page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if response is None else "revisit",
              response)] += 1
    path = new_run_dir(spark, "test-warc")
    warc_archive.write(pages, path)
    got = warc_archive.read(spark, path).drop("url")
    assert Counter(tuple(r) for r in got.collect()) == want

    lookup = warc_archive.Lookup(spark, path)
    key = pages.where("page_id = 18").select(warc_archive.url_key(pages["url"])).first()[0]
    assert key.startswith("org,example,sub0)/p/18")
    assert [r["payload"].decode() for r in lookup.find(key)] == [texts[18]]
    assert len(list(lookup.find(""))) == len(long_pages)
    assert not list(lookup.find("org,nowhere)/"))
    warc_archive.write(pages.limit(0), f"{path}-empty")
    assert warc_archive.read(spark, f"{path}-empty").count() == 0


def test_pages_of_a_common_payload_are_split(spark):
    rng = random.Random(2)
    common, *others = ["".join(rng.choices("abcdefghijklmnop", k=20_000)) for _ in range(101)]
    rows = [(i, "http://example.org/", common if i % 2 else others[i // 2 % 100]) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    path = new_run_dir(spark, "test-warc-common")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        warc_archive.write(pages, path)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    found = warc_archive.captures(spark, path).collect()
    assert len(found) == 400
    assert len({r["file"] for r in found if r["page_id"] % 2}) > 1


def test_long_archives_are_read_by_several_tasks(spark):
    rng = random.Random(3)
    rows = [(i, f"http://example.org/{i}", "".join(rng.choices("abcdefghijklmnop", k=5_000))) for i in range(300)]
    path = new_run_dir(spark, "test-warc-long")
    warc_archive.write(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    tasks = warc_archive.read(spark, path, read_bytes=200_000).withColumn("task", F.spark_partition_id()).groupBy("task").count()
    sizes = [r["count"] for r in tasks.collect()]
    assert sum(sizes) == 300 and len(sizes) > 2 and max(sizes) < 150


def test_object_store_names():
    files, folder = warc_archive._open("s3a://archive/pages?region=eu-west-1")
    assert (files.type_name, folder) == ("s3", "archive/pages")
