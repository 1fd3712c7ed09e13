"""Web archives: exact round trips, with record marks inside payloads.

All pages are made up for these tests.
"""

from __future__ import annotations

import pytest

from rigwatch.llm import warc
from tests.llm import plain

FAKE = (
    "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


@pytest.fixture()
def pages():
    return [
        (1, "<p>one</p>"), (2, None), (3, ""), (4, "<p>one</p>"), (5, "Ünï 中文 😀\r\n\r\n end"),
        (6, "before " + FAKE + "after"), (7, FAKE), (8, "WARC/1.1\r\n"), (9, FAKE * 3 + "WARC/1.1\r\nno fields"),
        (10, "x" * 5000), (11, FAKE),
    ]


@pytest.mark.parametrize("files", [1, 3])
def test_round_trip(spark, tmp_dir, pages, files):
    data = [(i, f"http://site/{i}\r\nX: y" if i % 2 else None, html, "clash") for i, html in pages]
    df = spark.createDataFrame(data, "page_id long, url string, html string, value string")
    path = f"{tmp_dir}/archive"
    warc.write_archives(df.coalesce(1).repartition(files), path)
    got = {
        r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in warc.read_archives(spark, path).collect()
    }
    assert got == plain.archive(pages)


def test_small_payloads_are_never_revisits(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (None, None, "x")], "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_dir}/archive", least_bytes=2)
    assert {r.record_type for r in warc.read_archives(spark, f"{tmp_dir}/archive").collect()} == {"response"}


def test_no_pages(spark, tmp_dir):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_dir}/archive")
    assert warc.read_archives(spark, f"{tmp_dir}/archive").count() == 0
