"""Merge batches of article files into a stored table keyed by pmc id, with training token counts
kept current.

Layout: two Parquet tables partitioned by ``bucket`` (a hash of pmc_id) and ``v`` (the merge
that wrote the partition), plus one commit marker per merge::

    <store>/articles/bucket=<b>/v=<n>/   pmc_id, path, modification_time, abstract, full_text, ...
    <store>/counts/bucket=<b>/v=<n>/     token, freq      (training tokens of that bucket)
    <store>/_commits/v<n>.started        written first: number n is taken
    <store>/_commits/v<n>                written last: merge n is visible

A merge rewrites only the buckets its batch touches, as new ``v`` partitions. A merge that stops
half-way keeps its number, so no later merge can make its partitions visible. Readers take,
per bucket, the partition of the latest committed merge: a table of at most ``buckets`` rows,
broadcast, which also prunes the scan to those partitions. Cost therefore grows with the batch,
not with the stored table.

For each pmc id the stored row is the complete article with the greatest (modification_time,
path): a max over a struct, which is order-independent and idempotent, so batches may arrive in
any grouping and order and replaying one changes nothing. Token counts are updated from the rows
that enter and leave the table: the new version's tokens are added, the replaced version's
subtracted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.operators import splits as sp
from absforge.operators import vocab as vc
from absforge.plans.build import materialize, process_articles
from absforge.sources.shards import filesystem

DEFAULT_BUCKETS = 1024
ARTICLE_COLUMNS = ["pmc_id", "path", "modification_time", "abstract", "full_text",
                   "processed_abstract", "processed_full_text"]
_COMMIT = re.compile(r"^v(\d+)(\.started)?$")


def _markers(store: str) -> list[re.Match]:
    fs, root = filesystem(f"{store.rstrip('/')}/_commits")
    infos = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    return [m for i in infos if (m := _COMMIT.match(i.base_name))]


def _mark(store: str, name: str) -> None:
    fs, marker = filesystem(f"{store.rstrip('/')}/_commits/{name}")
    fs.create_dir(marker.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(marker):
        pass


def committed_versions(store: str) -> list[int]:
    """Merges whose commit marker exists, ascending."""
    return sorted(int(m.group(1)) for m in _markers(store) if not m.group(2))


def _exists(store: str, table: str) -> bool:
    fs, path = filesystem(f"{store.rstrip('/')}/{table}")
    return fs.get_file_info(path).type == pafs.FileType.Directory


def _current(spark: SparkSession, store: str, table: str, versions: list[int]) -> DataFrame | None:
    """Rows of the latest committed partition of every bucket (with their bucket column)."""
    if not versions or not _exists(store, table):
        return None
    stored = spark.read.parquet(f"{store.rstrip('/')}/{table}")
    latest = (stored.select("bucket", "v").where(F.col("v").isin(versions)).distinct()
              .groupBy("bucket").agg(F.max("v").alias("v")))
    return stored.join(F.broadcast(latest), ["bucket", "v"]).drop("v")


def read_articles(spark: SparkSession, store: str) -> DataFrame | None:
    current = _current(spark, store, "articles", committed_versions(store))
    return None if current is None else current.drop("bucket")


def read_counts(spark: SparkSession, store: str) -> DataFrame | None:
    """(token, freq) over all buckets."""
    current = _current(spark, store, "counts", committed_versions(store))
    if current is None:
        return None
    return current.groupBy("token").agg(F.sum("freq").cast("long").alias("freq"))


def _train_tokens(rows: DataFrame, sign: int) -> DataFrame:
    train = rows.where(sp.split_of(F.col("pmc_id")) == "train")
    return (vc.article_tokens(train, "bucket")
            .select("bucket", "token", F.lit(sign).cast("long").alias("freq")))


def _write(df: DataFrame, store: str, table: str, version: int) -> None:
    # One task writes a bucket, so it gets one file and not one from every task.
    (df.repartition("bucket").withColumn("v", F.lit(version)).write.mode("append")
     .partitionBy("bucket", "v").parquet(f"{store.rstrip('/')}/{table}"))


def merge_batch(spark: SparkSession, store: str, batch_files: DataFrame,
                abbreviations: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> int:
    """Merge one batch of files (path, modification_time, content, ...) into the store;
    returns the number of the committed merge."""
    versions = committed_versions(store)
    version = max((int(m.group(1)) for m in _markers(store)), default=0) + 1
    _mark(store, f"v{version:06d}.started")
    # The parsed batch feeds the merge twice; parse it once.
    incoming = materialize(
        process_articles(batch_files, abbreviations, keep=["modification_time"])
        .select(*ARTICLE_COLUMNS)
        .withColumn("bucket", F.pmod(F.xxhash64("pmc_id"), F.lit(buckets)).cast("int")))
    touched = incoming.select("bucket").distinct()

    rows = incoming.withColumn("_stored", F.lit(False))
    old = _current(spark, store, "articles", versions)
    if old is not None:
        rows = rows.unionByName(old.join(touched, "bucket", "left_semi").select("bucket", *ARTICLE_COLUMNS)
                                .withColumn("_stored", F.lit(True)))
    version_of = F.struct("modification_time", "path", "abstract", "full_text", "processed_abstract",
                          "processed_full_text")
    # Dealt by bucket, each text moves once and meets the row it may replace. Materialized once: both tables
    # derive from it, and neither write then reads its own path.
    winners = materialize(
        rows.repartition("bucket").groupBy("bucket", "pmc_id")
        .agg(F.max(version_of).alias("_w"), F.max(F.when(F.col("_stored"), version_of)).alias("_old"))
        .withColumn("_changed", ~F.col("_w").eqNullSafe(F.col("_old")))
        .select("bucket", "pmc_id", "_w.*", "_changed", F.when(F.col("_changed"), F.col("_old")).alias("_old")))

    changed = winners.where("_changed")
    delta = _train_tokens(changed, 1).unionByName(
        _train_tokens(changed.where("_old is not null").select("bucket", "pmc_id", "_old.*"), -1))
    old_counts = _current(spark, store, "counts", versions)
    if old_counts is not None:
        delta = old_counts.join(touched, "bucket", "left_semi").unionByName(delta)
    # A bucket never loses its training rows (a pmc id keeps its split), so a touched bucket
    # with counts before still has counts after and its new partition supersedes the old one.
    counts = materialize(delta.groupBy("bucket", "token")
                         .agg(F.sum("freq").cast("long").alias("freq")).where(F.col("freq") > 0))

    _write(winners.select("bucket", *ARTICLE_COLUMNS), store, "articles", version)
    _write(counts, store, "counts", version)
    _mark(store, f"v{version:06d}")
    return version
