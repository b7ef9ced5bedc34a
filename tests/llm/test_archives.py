"""Exact round trips of archives, their format, and damaged files."""

import glob
import hashlib
from base64 import b32encode

import pytest
import zstandard

from wellspring.llm import archives

# Made-up pages: equal payloads, nulls, odd characters, repeated rows, a page without an id.
PAGES = [(n, f"http://a.com/{n}", f"<p>page {n} {'some common words ' * (n % 7)}</p>") for n in range(400)] + [
    (400, "http://a.com/x y\n", "<p>same</p>"), (401, None, "<p>same</p>"), (402, "u", "<p>same</p>"),
    (403, "u", None), (404, "", ""), (-5, "u", "é\r\n\r\n\0WARC/1.1"), (405, "u", "x" * 3_000_000),
    (406, "u", "twice"), (406, "u", "twice"), (None, "u", "<p>same</p>")]


def folder(spark, tmp_path, rows, **options):
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    archives.write_archives(pages.repartition(3), f"{tmp_path}/warc", **options)
    return f"{tmp_path}/warc"


def test_round_trip(spark, tmp_path):
    rows = archives.read_archives(spark, folder(spark, tmp_path, PAGES)).collect()
    assert len(rows) == len(PAGES)
    last = {}
    for page, _, html in PAGES:
        last[html or ""] = max(page if page is not None else -1, last.get(html or "", -9))
    texts = {page: (html or "").encode() for page, _, html in PAGES}
    for row in rows:
        payload = texts[row.page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = row.page_id is not None and row.page_id < last[payload.decode()]
        assert (row.record_type, row.refers_to) == (("revisit", last[payload.decode()]) if revisit else ("response", None))
        assert bytes(row.payload) == (b"" if revisit else payload)


def test_short_payloads_are_not_shared(spark, tmp_path):
    rows = archives.read_archives(spark, folder(spark, tmp_path, PAGES, revisit_from=100), payload=False).collect()
    assert {r.record_type for r in rows} == {"response"} and "payload" not in rows[0].asDict()


def test_any_zstandard_reader_reads_the_files(spark, tmp_path):
    path = folder(spark, tmp_path, PAGES[:400])
    data = open(glob.glob(f"{path}/part-*")[0], "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert int.from_bytes(data[:4], "little") == archives.DICTIONARY_FRAME
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    text = reader.stream_reader(data[8 + size:], read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == len(list(archives.frames(data)))


def test_damaged_archives_are_refused():
    whole = zstandard.ZstdCompressor().compress(archives.record(1, "u", b"payload", None, "2020-01-01T00:00:00Z"))
    assert archives.parse(next(archives.frames(whole)))["payload"] == b"payload"
    with pytest.raises(archives.ArchiveError):
        list(archives.frames(whole[:-5]))
    for wrong in (b"payloaD", b"payload longer"):
        data = archives.record(1, "u", b"payload", None, "2020-01-01T00:00:00Z").replace(b"payload\r\n", wrong + b"\r\n")
        with pytest.raises(archives.ArchiveError):
            archives.parse(data)


def test_no_pages(spark, tmp_path):
    assert archives.read_archives(spark, folder(spark, tmp_path, [])).count() == 0
