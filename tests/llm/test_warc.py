"""Archives: exact round trips, references and damaged payloads."""

import hashlib

import pytest
from pyspark.sql import functions as F

from absforge.llm import warc

LONG = "<p>é</p>" * 20
PAGES = [(3, "http://a/3", LONG), (1, "http://a/1", LONG), (2, "http://a\r\nX: y", "short"), (4, None, "short"),
         (5, "http://a/5", None), (6, "http://a/6", ""), (7, "http://a/7", "x" * 100), (8, "u", "x" * 100),
         (9, "u", "x" * 99), (10, "u", "x" * 99), (7, "http://a/7", "x" * 100)]


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, digest int")
    warc.write_archive(pages, path)
    assert spark.read.parquet(path + "/payloads").count() == 5
    got = sorted(warc.catalogue(spark, path).collect())
    want = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        first = min(j for j, _, h in PAGES if (h or "").encode() == data)
        again = len(data) >= 100 and first != i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                     first if again else None))
    assert [tuple(r) for r in got] == sorted(want)
    for r in warc.records(spark, path).collect():
        header, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert header.startswith(b"WARC/1.1\r\n") and b"X" not in fields
        assert rest[size:] == b"\r\n\r\n"
        html = next((h or "").encode() for i, _, h in PAGES if i == r.id)
        assert bytes(r.payload) == html and rest[:size] == (b"" if fields[b"WARC-Type"] == b"revisit" else html)


def test_damage_is_found(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(PAGES[:3], "page_id long, url string, html string"), path)
    good = spark.read.parquet(path + "/payloads")
    good.withColumn("payload", F.lit("other").cast("binary")).write.parquet(str(tmp_path / "bad/payloads"))
    spark.read.parquet(path + "/records").write.parquet(str(tmp_path / "bad/records"))
    with pytest.raises(Exception, match="does not match"):
        warc.catalogue(spark, str(tmp_path / "bad")).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.catalogue(spark, str(tmp_path / "a")).count() == 0
