"""Archives written and read back, against plain Python."""

from __future__ import annotations

import gzip
import hashlib

from cdclake.llm import warc


def test_round_trip(spark, tmp_path):
    big, crlf = "<p>é</p>" * 200, "\r\n\r\nWARC/1.1\r\n\r\n" * 100
    pages = [(1, "http://a/1", big), (5, "http://a/5", big), (5, "http://a/5", big), (3, None, big), (7, "u\r\nX: y", crlf), (8, "u", crlf),
             (9, "small", "tiny"), (10, "small", "tiny"), (11, "none", None), (12, "empty", ""), (None, "no id", big), (None, "lone", "z" * 2000), (None, "lone", "z" * 2000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    folder = str(tmp_path / "warc")
    warc.write_archives(frame, folder)
    records = warc.read_archives(spark, folder, payloads=True)
    assert {bytes(r.payload) for r in records.where("record_type = 'response'").collect()} == {(h or "").encode() for _, _, h in pages}
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.resolve_revisits(records).collect()]
    want = []
    for page, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == payload and p is not None]
        revisit = len(payload) >= 1000 and bool(same) and page != max(same)
        want.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", max(same) if revisit else None))
    key = lambda row: tuple(map(str, row))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_files_are_bounded_by_bytes(spark, tmp_path):
    sizes, folder = [10] * 300 + [900] * 100 + [30_000] * 6 + [90_000], tmp_path / "warc"
    pages = spark.createDataFrame([(i, "u", f"{i:06d}" + "x" * (n - 6)) for i, n in enumerate(sizes)], "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(pages, str(folder), file_bytes=1 << 16)
    payloads = [[len(body) for _, body in warc.parse_records(gzip.open(part))] for part in folder.glob("part-*")]
    assert sorted(n for part in payloads for n in part) == sorted(sizes)
    assert all(sum(part) <= 1 << 16 or len(part) == 1 for part in payloads) and len(payloads) < 20
    assert warc.read_archives(spark, str(folder)).count() == len(sizes)


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "warc"))
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "warc"))).count() == 0
