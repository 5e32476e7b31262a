"""Pages that go through web archives unchanged.  All pages are made up."""

import base64
import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tally.llm.queries import archived_pages
from tally.llm.web_archive import page_of, read_archives, write_archives


def expected(rows, least=0):
    same = defaultdict(list)
    for page, _, html in rows:
        same[html or ""].append(page)
    out = []
    for page, _, html in rows:
        raw = (html or "").encode()
        top = max((p for p in same[html or ""] if p is not None), default=None)
        revisit = page is not None and page < top and len(raw) >= least
        out.append((page, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if revisit else "response", top if revisit else None))
    return sorted(out, key=str)


def page_of_text(record_id):
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def through(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("other"))
    write_archives(pages, folder, **options)
    return read_archives(spark, folder).collect()


def test_payloads_return_whatever_they_hold(spark, scratch):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    htmls = ["<p>é漢🙂</p>", None, "", "a\r\n\r\nWARC/1.0\r\n", inner * 3, "x" + inner + "WARC/1.", "same", "same", "same", "WARC/1.", "\r\n\r\n", "z" * 3_000_000 + inner]
    rows = [(i, f"http://example.org/{i} a\r\nb", h) for i, h in enumerate(htmls)] + [(None, None, "same"), (3, "", "again"), (8, "", "same")]
    got = through(spark, rows, os.path.join(scratch, "a"))
    found = [(page_of_text(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, page_of_text(r.refers_to)) for r in got]
    assert sorted(found, key=str) == expected(rows)
    held = {r.payload_digest: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    assert sorted(held.values()) == sorted({h or "" for _, _, h in rows})


def test_short_payloads_are_held_by_every_page(spark, scratch):
    rows = [(1, "", "ab"), (2, "", "ab"), (3, "", "long one"), (4, "", "long one")]
    got = through(spark, rows, os.path.join(scratch, "b"), min_bytes=5)
    assert sorted((page_of_text(r.record_id), r.record_type) for r in got) == [(1, "response"), (2, "response"), (3, "revisit"), (4, "response")]


def test_archive_read_in_many_parts(spark, scratch):
    """Parts of a file meet anywhere, also inside a magic word."""
    rows = [(i, f"u{i}", ("WARC/1.0\r\n" if i % 3 else "text ") * (i % 7)) for i in range(200)]
    folder = os.path.join(scratch, "c")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (997, 4096):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_archives(spark, folder).withColumn("page", page_of(F.col("record_id")))
            found = [(r.page, r.payload_bytes, r.payload_digest, r.record_type, page_of_text(r.refers_to)) for r in got.collect()]
            assert sorted(found, key=str) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark, scratch):
    assert through(spark, [], os.path.join(scratch, "d")) == []


def test_odd_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted((tuple(r) for r in archived_pages(spark, odd_dir).collect()), key=str) == expected(rows)
