"""Archives are read back as written, and damaged ones are refused."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tallyloft.llm import warc


def one_record(payload=b"x" * 3000, uri="http://a/"):
    return warc.record_bytes("urn:page:1", uri, payload, None, "2020-01-01T00:00:00Z")


def test_pages_come_back_with_repeated_payloads_stored_once(spark, tmp_path):
    long, odd = "é<p>text</p>\r\n\r\n" * 100, "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [(1, "http://a/1", long), (5, None, long), (3, "http://a/\r\nX: 1 ü", long), (2, "u", None), (4, "u", ""), (6, "u", odd),
            (7, "u", odd), (None, "u", "no key"), (8, "u", "z" * 999), (9, "u", "z" * 999), (10, "u", "z" * 300_000)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, digest string, key string")
    # Written in several tasks, each archive closed after its first record.
    listed = warc.write_archives(warc.page_records(pages).repartition(3), str(tmp_path), archive_bytes=1).toPandas()
    assert listed.records.tolist() == [1] * len(rows)
    read = warc.read_archives(spark.createDataFrame(listed)).withColumn("key", warc.key_of("record_id").cast("long")).collect()
    assert len(read) == len(rows)
    got = {r.key: r for r in read}
    for key, url, html in rows:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[key].record_type == ("revisit" if key in (1, 3) else "response")
        assert got[key].refers_to == ("urn:page:5" if key in (1, 3) else None)
        assert got[key].payload == (None if key in (1, 3) else payload)
    assert got[3].target_uri == "http://a/%0D%0AX:%201%20%C3%BC" and got[5].target_uri == "urn:page:5"


def test_no_pages_make_no_archives(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    written = warc.write_archives(warc.page_records(pages), str(tmp_path))
    assert written.count() == 0 and warc.read_archives(written.select(F.col("archive"))).count() == 0


def test_members_follow_each_other_and_plain_gzip_reads_them(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 7)
    records = [one_record(b"a" * n) for n in (0, 1, 5000)]
    data = b"".join(gzip.compress(r) for r in records)
    assert gzip.decompress(data) == b"".join(records)
    assert [warc.payload_of(r)[1] for r in warc.read_records(io.BytesIO(data))] == [0, 1, 5000]


@pytest.mark.parametrize("damage", [  # made up: archives as broken copies would leave them
    lambda r: gzip.compress(r)[:-20],
    lambda r: gzip.compress(r[:-2]),
    lambda r: gzip.compress(r + b"more"),
    lambda r: gzip.compress(r.replace(b"xxx\r\n\r\n", b"xxy\r\n\r\n")),
    lambda r: gzip.compress(b"HTTP" + r),
    lambda r: gzip.compress(r[:60]),
])
def test_damaged_archives_are_refused(damage):
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(damage(one_record()))))
