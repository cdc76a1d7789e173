"""The corpus as a DataFrame of files, article-file listing, manifests and side tables.

The canonical file table has the columns of Spark's ``binaryFile`` source with a relative path:
``path`` (relative to the corpus root, '/'-separated), ``modification_time``, ``length``,
``content``. It can come from a Parquet listing of the corpus or from a directory scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.operators.extract import file_name

ARTICLE_SUFFIX = ".nxml"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a small-partitioned scan over the cluster's cores.

    A corpus listing stored as a few large row groups scans as a few tasks; the per-file parse is
    CPU-bound, so it pays to spread rows before it. A scan that already has enough splits (any
    directory of many files) is left alone, avoiding a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_corpus_table(spark: SparkSession, folder: str, table: str = "nxml_files") -> DataFrame:
    """The corpus listing table (path, modification_time, length, content)."""
    return read_table(spark, folder, table)


def is_article_name(path: Column) -> Column:
    """True when the file name ends exactly (case-sensitively) in '.nxml'."""
    return file_name(path).endswith(ARTICLE_SUFFIX)


def list_article_files(files: DataFrame) -> DataFrame:
    """Paths of the article files (name ending in '.nxml', any depth, hidden names included)."""
    return files.select("path").where(is_article_name(F.col("path")))


def article_files(files: DataFrame) -> DataFrame:
    """Article files with their content, ready for parsing."""
    return files.where(is_article_name(F.col("path")))


def normalize_manifest_line(line: Column) -> Column:
    """Remove one trailing carriage return, then one leading './'; keep everything else."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^\\./", "")


def read_manifest_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """One row per manifest line: line_no, path, file_name, content (null for a missing file).

    The corpus is first cut to the named files with a semi join on the distinct named paths
    (that side can be broadcast when the manifest is small, so unnamed content never moves);
    the lines then take their file by a left join. Files carry unique paths, so repeated lines
    each get the content, and AQE splits a path repeated in a large share of lines.
    """
    lines = manifest.select("line_no", normalize_manifest_line(F.col("path")).alias("path"))
    named = files.select("path", "content").join(lines.select("path").distinct(), "path",
                                                 "left_semi")
    return (lines.join(named, "path", "left")
            .select("line_no", "path", file_name(F.col("path")).alias("file_name"), "content"))


def abbreviations(spark: SparkSession, folder: str, table: str = "sentence_abbreviations") -> list[str]:
    """The abbreviation list: a small fixed configuration table, read as a Python list."""
    rows = read_table(spark, folder, table).select("abbrev").distinct().collect()
    return sorted(r.abbrev for r in rows if r.abbrev)
