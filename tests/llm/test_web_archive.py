import hashlib

import pytest

from meterlens.llm import web_archive
from meterlens.session import run_folder

LONG = "<p>ü" + "x" * 1200


@pytest.fixture
def pages(spark):
    rows = [(1, "http://a/1", LONG, 0), (2, None, None, 0), (3, "http://a/3\r\nX: 1", "", 0), (9, "http://a/9", LONG, 0),
            (4, "u", "short", 0), (5, "u", "short", 0), (6, "u", "a\r\n\r\nb" * 300, 0), (7, "u", LONG, 0), (None, "u", "none", 0)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, offset int")


def test_round_trip(spark, pages):
    path = run_folder(spark, "test")
    index = web_archive.write_archives(pages, path)
    back = {r.page_id: r for r in web_archive.read_records(index, path).collect()}
    assert len(back) == pages.count() == index.count()
    for page in pages.collect():
        record, body = back[page.page_id], (page.html or "").encode()
        assert record.payload_bytes == len(body) and record.payload_digest == hashlib.sha1(body).hexdigest()
        revisit = page.page_id in (1, 7)
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == (9 if revisit else None)
        assert record.payload == (None if revisit else body)
    some = web_archive.read_records(index.where("page_id in (4, 9)"), path).collect()
    assert sorted(r.page_id for r in some) == [4, 9]


def test_empty_table(spark, pages):
    path = run_folder(spark, "test")
    index = web_archive.write_archives(pages.limit(0), path)
    assert web_archive.read_records(index, path).count() == 0


def test_neighbours_share_a_request():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 10, 5), ("a", 15 + web_archive.GAP_BYTES + 1, 5), ("b", 0, web_archive.REQUEST_BYTES), ("b", web_archive.REQUEST_BYTES, 1)]
    assert list(web_archive.requests(rows)) == [[0, 1, 2], [3], [4], [5]]
