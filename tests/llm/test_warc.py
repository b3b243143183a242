import base64
import glob
import gzip
import hashlib
import os

from tidemark.llm.warc import assemble, described, page_captures, read_records, write_archives
from tidemark.session import new_run_folder

# Made-up pages; some imitate record borders on purpose.
PAGES = [
    (1, "http://a", "same"), (2, "http://b", "same"), (3, "http://c", "other\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (4, None, None), (5, "http://e\r\nX: y", ""), (6, "http://f", "é" * 200_000), (7, "http://g", "once"),
    (7, "http://g", "once"), (None, "http://h", "once"), (None, None, "\n"), (-8, "http://i", "minus"),
]


def capture_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    return [tuple(r) for r in page_captures(spark, str(tmp_path)).collect()]


def test_each_page_comes_back_once(spark, tmp_path):
    found = capture_rows(spark, tmp_path, PAGES)
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        keeper = max((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        repeats = sum((h or "") == (html or "") and p == keeper for p, _, h in PAGES)
        expected.append((page, len(data), digest, keeper, repeats))
    assert sorted((str(f[0]), f[1], f[2]) for f in found) == sorted((str(e[0]), e[1], e[2]) for e in expected)
    by_page = {(e[0], e[2]): e for e in expected}
    for page, _, digest, kind, refers_to in found:
        keeper, repeats = by_page[page, digest][3:]
        assert refers_to == (keeper if kind == "revisit" else None)
        assert kind == ("response" if page == keeper and repeats == 1 else kind)
    for digest in {f[2] for f in found}:
        assert sum(f[2] == digest and f[3] == "response" for f in found) == 1


def test_captures_nest_their_three_records(spark):
    folder = new_run_folder(spark, "warc-test")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, least_bytes=5)
    rows = assemble(read_records(spark, folder)).collect()
    assert len(rows) == len(PAGES)
    assert all(r["request"] and r["metadata"] and r["response"] for r in rows)
    assert {r["response"]["kind"] for r in rows} == {"response"}  # equal payloads are all shorter than 5 bytes
    assert sorted(bytes(r["response"]["payload"]) for r in rows) == sorted((p[2] or "").encode() for p in PAGES)


def test_damaged_payloads_show_in_every_capture(spark):
    folder = new_run_folder(spark, "warc-test")
    pages = [(1, "http://a", "stored once"), (2, "http://b", "stored once"), (3, "http://c", "sound")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    damaged = new_run_folder(spark, "warc-test")
    os.makedirs(damaged)
    for i, name in enumerate(glob.glob(f"{folder}/part-*")):
        with gzip.open(name) as source, gzip.open(f"{damaged}/part-{i}.gz", "wb") as target:  # corrupted for the test
            target.write(source.read().replace(b"stored once", b"stored 0nce"))
    found = {r["page_id"]: r["payload_digest"] for r in described(assemble(read_records(spark, damaged))).collect()}
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert found == {1: digest(b"stored 0nce"), 2: digest(b"stored 0nce"), 3: digest(b"sound")}


def test_no_pages(spark, tmp_path):
    assert capture_rows(spark, tmp_path, []) == []
