"""A content-addressed archive of web records.

An archive has two tables. ``payloads`` holds the bytes of each distinct payload once under their SHA-256
digest; ``records`` holds the exact WARC header of every record with the digest of its payload. A page whose
payload another page with a smaller id has too becomes a revisit record that refers to that page's response.
Records are put together again by joining the two, and the bytes are checked against their digest on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.session import work_dir

# Smaller payloads are not worth a reference.
LEAST_REVISIT = 100
VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def _record_uri(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))


def _header(fields: list[tuple[str, Column]]) -> Column:
    """Header lines; a field whose value is null is left out. Line breaks in values become spaces."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))
             for name, value in fields]
    return F.concat(F.concat_ws(LINE, F.lit(VERSION), *lines), F.lit(LINE)).cast("binary")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive all pages under ``path``, a new folder; ``date`` is the capture date where none is known.

    Null payloads are empty. Of pages with equal payloads of at least LEAST_REVISIT bytes, the one with the
    smallest id is a response and the others revisit it; rows that repeat its id are responses as well.
    """
    payload = F.coalesce(pages[payload_col].cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # One copy of each payload per task travels, however many pages share it.
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    rows = rows.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("size"))
    first = rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"))
    rows = rows.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    header = _header([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_uri(F.col("id"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _record_uri(F.col("first")))),
        ("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, 0).otherwise(F.col("size")))])
    rows.select("id", "digest", header.alias("header")).write.parquet(f"{path}/records")


def payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, payload) of an archive; reading a payload that does not match its digest fails."""
    stored = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest"))
    return stored.select(F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
        broken.cast("string")).alias("digest"), "payload")


def field(header: Column, name: str) -> Column:
    """A header field's value, null if the header lacks it."""
    value = F.regexp_extract(header.cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.contains(header.cast("string"), F.lit(f"{LINE}{name}: ")), value)


def records(spark: SparkSession, path: str) -> DataFrame:
    """(id, header, payload, record) of every record; ``record`` is the WARC record byte for byte.

    ``payload`` is the full payload of revisits too; their record ends with the header, as the format asks.
    """
    found = spark.read.parquet(f"{path}/records").join(payloads(spark, path), "digest")
    block = F.when(field(F.col("header"), "WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    end = F.lit(LINE).cast("binary")
    return found.select("id", "header", "payload", F.concat("header", end, block, end, end).alias("record"))


def catalogue(spark: SparkSession, path: str) -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of every record, from headers and payloads.

    Payloads are read and checked once each and do not travel.
    """
    sizes = payloads(spark, path).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    stored = spark.read.parquet(f"{path}/records")
    kind = stored.schema["id"].dataType
    header = F.col("header")
    return stored.join(sizes, F.substring_index(field(header, "WARC-Payload-Digest"), ":", -1) == sizes["digest"]).select(
        "id", "payload_bytes", sizes["digest"].alias("payload_digest"), field(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(field(header, "WARC-Refers-To"), "<urn:x-page:(.*)>", 1).cast(kind).alias("refers_to"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table in the session's work folder and list the archive's records."""
    path = work_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return catalogue(spark, path).withColumnRenamed("id", "page_id")
