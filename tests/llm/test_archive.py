"""Archives: written, read back, and compared with the pages."""

import base64
import glob
import hashlib

import pytest
import zstandard

from lineops.llm.archive import read_archives, read_records, write_archives

PAGE = "page_id long, url string, html string, refers_to long, digest string, n int"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    page = "<html><body>" + "text\r\n\r\nWARC/1.1 é😀 " * 40 + "</body></html>"
    texts = [None, "", page, page, "abc", "abc", "\0\n", page + "x", "x" * 300_000] + [f"{page}{i % 40}" for i in range(300)]
    rows = [(i, None if i % 5 == 0 else f"http://a/{i}\r\nX: y", t, 5, "d", 1) for i, t in enumerate(texts)]
    write_archives(spark.createDataFrame(rows, PAGE).repartition(3), f"{tmp_path}/a", least)
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        size = len((t or "").encode())
        first = min(j for j, u in enumerate(texts) if (u or "") == (t or "")) if size >= least else i
        want = ("response", None) if first == i else ("revisit", first)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == (size, digest(t), *want)
    stored = {}
    for name in glob.glob(f"{tmp_path}/a/part-*"):
        data = open(name, "rb").read()
        assert data[:4] == b"\x5d\x2a\x4d\x18"
        for fields, block in read_records(data):
            stored[fields["WARC-Record-ID"]] = block.partition(b"\r\n\r\n")[2]
    assert stored["<urn:page:2>"] == page.encode() and stored["<urn:page:6>"] == b"\0\n"


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    rows = [(1, "u", "first", 0, "", 0), (2, "u", "first", 0, "", 0), (2, "u", "second", 0, "", 0), (3, "u", "third", 0, "", 0),
            (4, "u", "first", 0, "", 0), (4, "u", "third", 0, "", 0)]
    write_archives(spark.createDataFrame(rows, PAGE), f"{tmp_path}/a")
    got = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, f"{tmp_path}/a").collect())
    refers = [None, 1, None, None, 1, 3]
    assert got == sorted((r[0], digest(r[2]), "revisit" if to else "response", to) for r, to in zip(rows, refers))


def test_dictionary_makes_archives_smaller(spark, tmp_path):
    rows = [(i, f"http://a/{i}", f"<html><head><title>{i * 7919}</title></head><body class='main'>{i ** 3}</body></html>", 0, "", 0) for i in range(2000)]
    write_archives(spark.createDataFrame(rows, PAGE).coalesce(1), f"{tmp_path}/a")
    size = sum(len(open(f, "rb").read()) for f in glob.glob(f"{tmp_path}/a/part-*"))
    alone = sum(len(zstandard.compress(r[2].encode())) for r in rows)
    assert size < 2 * alone  # though every record also has some 500 bytes of headers


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").count() == 0
