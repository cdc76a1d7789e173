"""Structured Streaming variants of the dataset jobs over a folder where files keep arriving.

Spark's own file streams skip hidden and empty files and remember every file they saw. Here
:func:`note_arrivals` lists new files in a table, and :func:`file_stream` follows that table. Call the first
as often as new files should be looked for; any number of streams can follow one table.

* :func:`digest_stream` - path, length and digest of every file.
* :func:`extract_articles_stream` - complete articles appended once each to a Parquet table; the
  file sink and the checkpoint make every file count exactly once across restarts.
* :func:`token_counts_stream` - running training token counts held in the streaming state store;
  each trigger writes the changed counts into a partition named by the batch id, so a replayed
  batch overwrites its own output and the final count of a token is its latest written value.
* :func:`write_examples_stream` - new shard files per trigger, named by batch id; a replayed
  batch rewrites the same names with the same content.
* :func:`read_examples_stream` - shard files decoded as they appear.

All of them run with ``Trigger.AvailableNow`` by default (process what is there, then stop),
which suits scheduled runs; pass ``trigger={"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.operators import splits as sp
from absforge.operators import vocab as vc
from absforge.operators.extract import extract_articles
from absforge.operators.tokenize import tokenize_articles
from absforge.session import materialize
from absforge.sources import corpus, folder
from absforge.sources import shards as sh

# A part of the arrivals table that has waited long is still new to the stream.
_NO_AGE_LIMIT = "365000d"


def note_arrivals(spark: SparkSession, root: str, arrivals: str, files_per_part: int = 10_000) -> None:
    """Append to the table ``arrivals`` the files below ``root`` that it does not list yet.

    The table holds each path once, so it is the only progress kept of the folder, and never more than one
    listing. Files of any name, size and age count, hidden and empty ones too. A stopped run leaves what it
    committed, and the next one adds the rest. One run at a time may write to a table. Files must appear whole,
    by a rename, and stay; one that changes later does not come again.
    """
    spark.createDataFrame([], folder.LISTING_SCHEMA).write.mode("ignore").parquet(arrivals)
    known = spark.read.schema(folder.LISTING_SCHEMA).parquet(arrivals)
    new = materialize(folder.list_files(spark, root).join(known, "path", "left_anti"))
    if not new.isEmpty():         # an empty append would add a file each time
        # The listing has a partition for each folder; gathered, they make few parts.
        new.repartition("path").write.mode("append").option("maxRecordsPerFile", files_per_part).parquet(arrivals)


def file_stream(spark: SparkSession, root: str, arrivals: str, parts_per_trigger: int | None = None) -> DataFrame:
    """A stream of (path relative to root, modification_time, length, content) of the files in ``arrivals``.

    Spark follows the parts of that table, so its own record has an entry for each part and not for each file.
    """
    reader = spark.readStream.schema(folder.LISTING_SCHEMA).option("maxFileAge", _NO_AGE_LIMIT)
    if parts_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(parts_per_trigger))
    return folder.with_content(reader.parquet(arrivals), root)


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def digest_stream(files: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Append path, length and SHA-256 digest of every arriving file to the Parquet table ``table``."""
    digests = files.select("path", F.octet_length("content").cast("long").alias("length"),
                           F.sha2("content", 256).alias("sha256"))
    writer = (digests.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger)


def extract_articles_stream(files: DataFrame, abbreviations: Sequence[str], table: str,
                            checkpoint: str, trigger: dict | None = None):
    """Append the complete articles of arriving article files to the Parquet table ``table``."""
    articles = extract_articles(corpus.article_files(files), abbreviations)
    writer = (articles.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger)


def token_counts_stream(files: DataFrame, abbreviations: Sequence[str], table: str,
                        checkpoint: str, trigger: dict | None = None):
    """Keep running counts of training tokens; changed counts land in ``table/batch_id=<n>``."""
    processed = tokenize_articles(extract_articles(corpus.article_files(files), abbreviations),
                                  abbreviations)
    tokens = vc.article_tokens(sp.split_dataset(processed).where(F.col("split") == "train"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table))

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def read_token_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current (token, freq): each token's value from the latest batch that changed it."""
    updates = spark.read.parquet(table)
    return updates.groupBy("token").agg(F.max_by("freq", "batch_id").alias("freq"))


def write_examples_stream(files: DataFrame, abbreviations: Sequence[str], out: str,
                          checkpoint: str, shards_per_batch: int = 16,
                          trigger: dict | None = None):
    """Write each trigger's complete articles as new shards ``<split>-b<batch>-<shard>.bin``."""
    processed = tokenize_articles(extract_articles(corpus.article_files(files), abbreviations),
                                  abbreviations)
    dataset = sp.split_dataset(processed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        from absforge.plans.build import shard_rows
        rows = shard_rows(materialize(batch), shards_per_batch)
        sh.write_shards(rows, out, tag=f"b{batch_id:06d}-")

    writer = dataset.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_examples_stream(files: DataFrame, pattern: str, table: str, checkpoint: str,
                         trigger: dict | None = None):
    """Decode the records of arriving shard files matching ``pattern`` into a Parquet table."""
    records = sh.decode_shards(sh.match_glob(files, pattern))
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger)
