"""Data-quality reports over the corpus, manifests, published id lists and tokenized text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from absforge.functions import text as tx
from absforge.operators.splits import parse_published_ids
from absforge.sources.corpus import ARTICLE_SUFFIX, normalize_manifest_line
from absforge.operators.extract import file_name

# Manifest problems in plain SQL over ``manifest`` and the listing table ``nxml_files``.
MANIFEST_CHECK_SQL = r"""
WITH lines AS (
    SELECT line_no, regexp_replace(regexp_replace(path, '\r$', ''), '^\./', '') AS path
    FROM manifest),
firsts AS (SELECT path, min(line_no) AS first_line FROM lines GROUP BY path),
known AS (SELECT DISTINCT path FROM nxml_files),
labelled AS (
    SELECT l.line_no, l.path,
           CASE WHEN l.path = '' THEN 'empty'
                WHEN k.path IS NULL THEN 'missing'
                WHEN NOT ends_with(l.path, '.nxml') THEN 'not_article'
                WHEN l.line_no > f.first_line THEN 'repeated' END AS problem
    FROM lines l JOIN firsts f ON l.path = f.path LEFT JOIN known k ON l.path = k.path)
SELECT line_no, path, problem FROM labelled WHERE problem IS NOT NULL
"""


def parse_error_report(parsed: DataFrame) -> DataFrame:
    """(path, length, error) of article files that are not well-formed XML (``parsed`` carries
    the file length through the parser)."""
    return (parsed.where(~F.col("well_formed"))
            .select("path", "length", F.col("parse_error").alias("error")))


def incomplete_article_report(fields: DataFrame) -> DataFrame:
    """Why each dropped article file was dropped: which of id, abstract and full text is null."""
    return (fields.where(F.col("pmc_id").isNull() | F.col("abstract").isNull()
                         | F.col("full_text").isNull())
            .select("path", "well_formed",
                    F.col("pmc_id").isNull().alias("no_pmc_id"),
                    F.col("abstract").isNull().alias("no_abstract"),
                    F.col("full_text").isNull().alias("no_full_text")))


def duplicate_pmc_ids(articles: DataFrame) -> DataFrame:
    """pmc ids carried by several complete articles, with sorted paths and whether all copies
    are byte-identical (same SHA-256 ``digest`` of the file, computed in the scan that fed the
    parser: min equals max, a skew-safe partial aggregate). Paths are gathered for those ids only."""
    repeated = (articles.groupBy("pmc_id").agg(
        F.count(F.lit(1)).alias("files"), (F.min("digest") == F.max("digest")).alias("identical"))
        .where(F.col("files") > 1))
    paths = (articles.join(repeated.select("pmc_id"), "pmc_id", "left_semi")
             .groupBy("pmc_id").agg(F.array_sort(F.collect_list("path")).alias("paths")))
    return repeated.join(paths, "pmc_id").select("pmc_id", "files", "paths", "identical")


def manifest_check(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """(line_no, path, problem) for empty, missing, non-article and repeated manifest lines."""
    lines = manifest.select("line_no", normalize_manifest_line(F.col("path")).alias("path"))
    first = lines.groupBy("path").agg(F.min("line_no").alias("_first"))
    known = files.select("path", F.lit(True).alias("_exists"))
    joined = lines.join(first, "path").join(known, "path", "left")
    problem = (F.when(F.col("path") == "", "empty")
               .when(F.col("_exists").isNull(), "missing")
               .when(~file_name(F.col("path")).endswith(ARTICLE_SUFFIX), "not_article")
               .when(F.col("line_no") > F.col("_first"), "repeated"))
    return (joined.select("line_no", "path", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def published_ids_check(published: DataFrame, articles: DataFrame) -> DataFrame:
    """Per named id: the lists naming it, the number of lines, and whether a complete article
    carries it (pmc_id trimmed of white space)."""
    named = parse_published_ids(published)
    per_id = named.groupBy("id").agg(F.array_sort(F.collect_set("split")).alias("lists"),
                                     F.count(F.lit(1)).alias("lines"))
    trimmed = F.regexp_replace(F.col("pmc_id"), f"^{tx.WS}+|{tx.WS}+$", "")
    complete_ids = articles.select(trimmed.alias("id")).distinct().withColumn("_c", F.lit(True))
    return (per_id.join(complete_ids, "id", "left")
            .select(F.col("id").alias("pmc_id"), "lists", "lines",
                    F.coalesce("_c", F.lit(False)).alias("complete")))


def marker_balance_check(processed: DataFrame) -> DataFrame:
    """(path, field, six marker counts) where an opening and closing count differ."""
    fields = F.array(
        F.struct(F.lit("abstract").alias("field"), F.col("processed_abstract").alias("text")),
        F.struct(F.lit("full_text").alias("field"), F.col("processed_full_text").alias("text")))
    rows = processed.select("path", F.inline(fields))
    counts = rows.select(
        "path", "field",
        *[tx.count_token(F.col("text"), m).alias(name) for name, m in (
            ("sec_open", tx.SEC_START), ("sec_close", tx.SEC_END),
            ("s_open", tx.SENT_START), ("s_close", tx.SENT_END),
            ("t_open", tx.TITLE_START), ("t_close", tx.TITLE_END))])
    return counts.where((F.col("sec_open") != F.col("sec_close"))
                        | (F.col("s_open") != F.col("s_close"))
                        | (F.col("t_open") != F.col("t_close")))
