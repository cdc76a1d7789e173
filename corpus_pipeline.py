"""From raw documents to a training mix, in five steps.

Each step takes (spark, docs, folder) and returns the documents it keeps, with their columns; ``folder``
holds the benchmark table. Between steps the documents are written as Parquet to the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.llm import decontaminate, language, mixing, repeats, simhash
from absforge.session import materialize, work_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that are in none of the labelled languages."""
    found = language.with_language(docs, language.fit(docs))
    return found.where("not lang_rejected").select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, null first.

    Rows are told apart by id and text, so a text of its own stays though its id occurs elsewhere. Of rows that
    repeat both, one stays.
    """
    row = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text"))
    groups = simhash.near_duplicate_groups(docs.select(row.alias("row"), "text"), id_col="row")
    marks = materialize(groups.groupBy("id").agg(
        F.max(F.col("id") != F.col("component")).alias("_other"), F.count("*").alias("_copies"))
        .where("_other or _copies > 1").withColumnRenamed("id", "_row"))
    # Rows without a mark are alone, and stay without being compared any further.
    alone = docs.join(marks, row == marks["_row"], "left_anti")
    repeated = marks.where("not _other")
    if repeated.isEmpty():
        return alone
    copies = docs.join(repeated, row == repeated["_row"]).dropDuplicates(["_row"])
    return alone.union(copies.select(*[docs[c] for c in docs.columns]))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents of which nothing stays go."""
    return repeats.cut_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh the sources; a document has one row for each time the mix uses it."""
    return mixing.mix(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
