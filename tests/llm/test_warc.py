from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from plantilla.llm.warc import open_folder, read_archives, write_archives
from plantilla.session import new_shared_path

SCHEMA = "page_id long, url string, html string, content string, offset int"
LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60

# Made-up pages: payloads with header-like lines, copies, a copy below the limit, nulls.
PAGES = [(1, "http://a.example/1", LONG), (2, "http://a.example/2 x\r\ny", LONG), (9, None, LONG), (3, "u", "short"), (4, "u", "short")]
PAGES += [(5, "u", None), (6, "u", ""), (7, "u", "x" * 999), (8, "u", "x" * 999), (10, "ü", "y" * 1000), (11, "u", "y" * 1000)]
PAGES += [(i, "u", f"page {i} " * 300) for i in range(100, 400)]


def archived(spark):
    folder = new_shared_path(spark, "warc")
    pages = spark.createDataFrame([(*p, "c", 1) for p in PAGES] + [(None, "u", "x", "c", 1)], SCHEMA)
    return folder, write_archives(pages.repartition(4), folder)


def test_round_trip(spark):
    folder, index = archived(spark)
    found = {r["page_id"]: r for r in read_archives(index, folder).collect()}
    assert found.keys() == {p for p, *_ in PAGES}
    for page_id, url, html in PAGES:
        payload, r = (html or "").encode(), found[page_id]
        last = max(p for p, _, other in PAGES if (other or "") == (html or ""))
        revisit = len(payload) >= 1000 and page_id != last
        assert (r["record_type"], r["refers_to"]) == (("revisit", last) if revisit else ("response", None))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["payload"] == (None if revisit else payload)
        assert r["url"] == url


def test_selected_records_only(spark):
    folder, index = archived(spark)
    some = read_archives(index.filter(F.col("page_id") % 7 == 0), folder)
    assert {r["page_id"] for r in some.collect()} == {p for p, *_ in PAGES if p % 7 == 0}
    assert read_archives(index.filter("false"), folder).count() == 0


def test_archives_are_plain_gzip_members(spark):
    folder, index = archived(spark)
    name = index.first()["archive"]
    store, path = open_folder(folder)
    whole = gzip.decompress(store.open_input_file(f"{path}/{name}").read())
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: ") and whole.endswith(b"\r\n\r\n")


def test_empty_table(spark):
    folder = new_shared_path(spark, "warc")
    assert write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
