"""WARC archives: exact round trips, and salvage of archives that the tests damage on purpose."""

from __future__ import annotations

import base64
import collections
import glob
import gzip
import hashlib
import os

import pytest

from shoplens.llm import warc

PAGE = "page_id long, url string, html string, extra string"
LONG = "<p>same</p>" * 100


def _archive(spark, scratch, rows):
    folder = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGE).coalesce(1), folder)
    return folder


def test_round_trip_with_revisits(spark, scratch):
    rows = [
        (1, "http://a/\r\nx", LONG, "e"),
        (2, None, LONG, None),
        (3, "u", "short", None),
        (4, "u", "short", None),
        (5, "u", None, None),
        (6, "u", "", None),
        (None, "u", LONG, None),
        (7, "u", "é\0🙂" * 900_000, None),
        (8, "u", "\r\n\r\nWARC/1.1\r\n" * 5, None),
    ]
    got = {r.page_id: r for r in warc.read_archives(spark, _archive(spark, scratch, rows)).collect()}
    assert len(got) == len(rows) and {r.status for r in got.values()} == {"record"}
    for page_id, _, html, _ in rows:
        data, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == LONG and page_id != 2
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_records(spark, scratch, packed):
    folder = _archive(spark, scratch, [(i, "u", f"page {i} " * 50, None) for i in range(6)])
    (path,) = glob.glob(f"{folder}/*/part-*")
    data = open(path, "rb").read()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 6  # a plain gzip reader takes the archive too
    data = bytearray(data if packed else gzip.decompress(data))
    records = list(warc.salvage(bytes(data)))
    start, end, _ = records[2]
    data[(start + end) // 2] ^= 0xFF
    del data[records[4][0] + 20 : records[4][0] + 30]
    found = list(warc.salvage(bytes(data)))
    whole = [r["page_id"] for _, _, r in records]
    assert [r["page_id"] for _, _, r in found if r] == [whole[i] for i in (0, 1, 3, 5)]
    assert [(a, b) for a, b, r in found if not r][0] == (start, end)
    assert [a for a, _, _ in found[1:]] == [b for _, b, _ in found[:-1]]  # nothing goes unreported
    assert found[-1][1] == len(data)


def test_records_above_the_size_byte(spark):
    data = warc._member(1, "u", "x" * (17 << 20), "00" * 20, 9) + b"\0"
    assert [r["refers_to"] for _, _, r in warc.salvage(data)] == [9]
    page = "x" * (17 << 20)
    data = warc._member(1, "u", page, hashlib.sha1(page.encode()).hexdigest(), None) + b"\0"
    assert [r["payload_bytes"] for _, _, r in warc.salvage(data)] == [17 << 20]


def test_tables(spark, data_root, scratch):
    for table in ("odd", "sf0.001"):
        folder = os.path.join(data_root, table)
        pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
        expected = sorted((str(p.page_id), hashlib.sha1((p.html or "").encode()).hexdigest()) for p in pages)
        got = warc.run_warc_round_trip(spark, folder).collect()
        assert sorted((str(r.page_id), r.payload_digest) for r in got) == expected
    assert warc.read_archives(spark, _archive(spark, scratch, [])).count() == 0


def test_archives_are_bounded(spark, scratch):
    pages = [(i, "u", "".join(chr(33 + i * j * j % 90) for j in range(2000 * (1 + i % 3))), None) for i in range(1, 60)]
    table = spark.createDataFrame([*pages, (99, "u", None, None)], PAGE).coalesce(2)
    by_bytes, by_count = f"{scratch}/bytes", f"{scratch}/count"
    warc.write_archives(table, by_bytes, most_bytes=5000)
    warc.write_archives(table, by_count, records=7)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{by_bytes}/*/part-*")]
    assert len(sizes) > 3 and max(sizes) <= 5000
    for folder in (by_bytes, by_count):
        rows = warc.read_archives(spark, folder).collect()
        assert {r.status for r in rows} == {"record"}
        assert sorted((r.page_id, bytes(r.payload).decode()) for r in rows) == [(i, h or "") for i, _, h, _ in [*pages, (99, "u", None, None)]]
    counts = collections.Counter(r.archive for r in rows)
    assert max(counts.values()) == 7


def _crawled(kind, block, **fields):
    """A record as crawlers write it; the pages are made up for the test."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:0>", "Content-Length": len(block)} | {
        name.replace("_", "-"): value for name, value in fields.items()
    }
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, scratch):
    head, body, http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", b"<p>hello</p>", "application/http; msgtype=response"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    chunked = b"5\r\n<p>he\r\n7\r\nllo</p>\r\n0\r\n\r\n"
    records = [
        _crawled("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"),
        _crawled("response", head + body, Content_Type=http, WARC_Payload_Digest=sha1),
        _crawled("response", head + chunked, Content_Type=http, WARC_Payload_Digest=sha1),
        _crawled("response", head + body, Content_Type=http, WARC_Payload_Digest="sha256:" + hashlib.sha256(body).hexdigest()),
        _crawled("response", head + body, Content_Type=http, WARC_Payload_Digest="blake3:abc"),
        _crawled("revisit", head, Content_Type=http, WARC_Payload_Digest=sha1),
    ]
    damaged = _crawled("response", head + b"<p>jello</p>", Content_Type=http, WARC_Payload_Digest=sha1)
    os.makedirs(f"{scratch}/crawl")
    files = {
        "plain.warc": b"".join([*records, damaged]),
        "each.warc.gz": b"".join(map(gzip.compress, [*records, damaged])),
        "one.warc.gz": gzip.compress(b"".join([*records[:3], damaged, *records[3:]])),
    }
    for name, data in files.items():
        with open(f"{scratch}/crawl/{name}", "wb") as file:
            file.write(data)
    rows = warc.read_archives(spark, f"{scratch}/crawl").collect()
    for name in files:
        found = [r for r in rows if r.archive.endswith(name)]
        kept = [r for r in found if r.status == "record"]
        assert len(found) == len(kept) + 1
        assert [r.payload for r in kept] == [b"software: x\r\n", body, chunked, body, body, None]
        assert [r.http_head for r in kept] == [None] + [head] * 5
        assert kept[1].payload_digest == kept[5].payload_digest == hashlib.sha1(body).hexdigest()
