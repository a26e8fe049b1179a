import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import warc

PAGES = [
    (5, "http://a/ü x\n", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b", None), (7, "http://c", ""), (1, "http://d", "x" * 3_000_000),
    (2, "", "WARC/1.1\r\n\r\n"), (2, "", "WARC/1.1\r\n\r\n"), (None, "u", "alone"), *((i, f"http://e/{i}", f"page {i % 7}") for i in range(100, 160)),
]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, least):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").withColumn("first", F.lit(1))
    index = warc.write_archive(pages, f"{scratch}/archive", least)
    want = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        again = len(body) >= least and first != page_id
        want.append((page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, warc.read_archive(index).collect()), key=str) == sorted(want, key=str)
    for place in index.filter("page_id in (5, 3, 1, 120)").collect():
        headers, payload = warc.read_record(place)
        assert headers["WARC-Record-ID"] == f"<urn:page:{place.page_id}>"
        if headers["WARC-Type"] == "response":
            assert payload == next((h or "").encode() for p, _, h in PAGES if p == place.page_id)


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archive(warc.write_archive(pages, f"{scratch}/archive")).count() == 0
