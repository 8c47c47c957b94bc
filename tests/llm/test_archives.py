"""Archives written, indexed and read back."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import Counter

from ledgerlight.llm import archives
from ledgerlight.llm.archives import archive_round_trip, look_up, read_records, url_key, write_archives, write_index

SCHEMA = "page_id long, url string, html string, payload string"
BIG = "<p>" + "same payload " * 100
PAGES = [
    (1, "http://www.example.com/a?b=1#top", BIG),
    (7, "https://example.com/a", BIG),
    (5, "https://example.com/a", BIG),
    (7, "https://example.com/a", BIG),
    (2, "http://example.com:8080/x y\r\nz", "small"),
    (3, "http://[bad", "small"),
    (4, None, None),
    (6, "", ""),
    (None, "http://null.example/", BIG),
    (8, "http://example.com/ü", "ü" * 200_000),
] + [(100 + k, "http://busy.example.org/", f"<i>{k % 40}</i>" * (k % 300)) for k in range(900)]


def test_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(archives, "BLOCK_LINES", 50)
    pages = spark.createDataFrame([(*p, "mine") for p in PAGES], SCHEMA).repartition(3)
    got = archive_round_trip(pages, with_payload=True).collect()
    largest: dict[str, int] = {}
    for i, _, html in PAGES:
        if len((html or "").encode()) >= 1000 and i is not None:
            largest[html] = max(largest.get(html, i), i)
    want = Counter()
    for i, _, html in PAGES:
        data, holder = (html or "").encode(), largest.get(html or "", i)
        kind = ("response", None, data) if holder == i else ("revisit", holder, None)
        want[(i, len(data), hashlib.sha1(data).hexdigest(), *kind)] += 1
    seen = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload != b"" else b"")
        for r in got
    )
    assert seen == want


def test_look_up_reads_only_what_is_asked_for(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(archives, "BLOCK_LINES", 7)
    pages = spark.createDataFrame([(*p, "mine") for p in PAGES], SCHEMA)
    folder = str(tmp_path / "archives")
    index = write_index(write_archives(pages, folder), folder)
    asked = pages.where("page_id IN (2, 7, 455)").unionByName(pages.where("page_id = 2"))
    found = read_records(look_up(asked, index), folder).collect()
    assert sorted(r.page_id for r in found) == [2, 7, 7, 455]
    assert index.find(b"no,such)/ 1") == []
    files = [f for f in os.listdir(folder) if f.endswith(".warc.gz")]
    text = b"".join(gzip.open(os.path.join(folder, f)).read() for f in files)
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)


def test_keys_group_a_site():
    assert url_key("http://www.Example.com/a?b=1#top", 3) == b"com,example,www)/a?b=1 3"
    assert url_key(None, None) == b")/ None"


def test_empty_table(spark):
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []
