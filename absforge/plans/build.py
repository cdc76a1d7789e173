"""The dataset build: corpus -> complete articles -> tokens -> split -> vocabulary, id lists and
binary example shards.

Plan shape: scan -> parse (one Arrow Python step) -> extraction, tokenization and the split as JVM
projections -> staged once as Parquet (the one materialized dataset; each of the three sinks
reads only its columns) -> vocabulary
(partial/final hash aggregate, distributed exact rank) | id lists (narrow write) | shards (one
shuffle on (split, shard), staged files committed by the Spark driver).

Command line::

    python -m absforge.plans.build -i CORPUS -o OUT [-np 1000] [--cap 200000]
        [--abbreviations TABLE] [--manifest MANIFEST]

CORPUS is a directory tree of article files or a Parquet listing (path, modification_time,
length, content). MANIFEST is a Parquet table (line_no, path) or text with one path per line, such
as the ``filelist`` of an earlier build.

Each build writes into a new folder ``OUT/v-<id>``. Once all of it is there, the small file
``OUT/_current`` is set to that folder's name, so readers see the old dataset or the new one, and
nothing that an earlier or stopped build left behind belongs to it. What a later update needs to know of the
dataset lies beside it, in ``OUT/_v-<id>``.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Sequence

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.operators import splits as sp
from absforge.operators import vocab as vc
from absforge.functions.text import DEFAULT_ABBREVIATIONS
from absforge.operators.extract import extract_articles
from absforge.operators.tokenize import tokenize_articles
from absforge.session import materialize
from absforge.sources import corpus, folder
from absforge.sources import shards as sh

DEFAULT_SHARDS = 1000


def _fs(uri: str):
    return sh.filesystem(uri)


def process_articles(files: DataFrame, abbreviations: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Complete articles of a file table with their tokenized abstract and full text, and its ``keep`` columns."""
    return tokenize_articles(extract_articles(corpus.article_files(files), abbreviations, keep),
                             abbreviations)


def write_file_list(files: DataFrame, out: str) -> None:
    """Article paths as text lines under ``out/filelist``."""
    corpus.list_article_files(files).write.text(f"{out}/filelist")


def write_vocab(vocab: DataFrame, out: str) -> None:
    """The vocabulary as one UTF-8 text file ``out/vocab``: '<token> <token_id>' in id order.

    The (at most cap-row) vocabulary is written by one task to a staging folder of this run,
    then moved over ``out/vocab``.
    """
    stage = f"{out.rstrip('/')}/_vocab-{uuid.uuid4().hex}"
    lines = (vocab.repartition(1).sortWithinPartitions("token_id")
             .select(F.concat_ws(" ", "token", F.col("token_id").cast("string")).alias("value")))
    lines.write.option("lineSep", "\n").text(stage)
    fs, stage_path = _fs(stage)
    parts = [i for i in fs.get_file_info(pafs.FileSelector(stage_path))
             if i.base_name.startswith("part-") and i.type == pafs.FileType.File]
    _, final = _fs(f"{out.rstrip('/')}/vocab")
    if parts:
        fs.move(parts[0].path, final)
    else:
        with fs.open_output_stream(final):
            pass
    fs.delete_dir(stage_path)


def write_split_ids(dataset: DataFrame, out: str) -> None:
    """'pmc<id>' lines, one listing folder per split: ``out/ids/split=<split>/``."""
    (dataset.select("split", F.concat(F.lit("pmc"), F.col("pmc_id")).alias("line"))
     .write.partitionBy("split").text(f"{out}/ids"))


def shard_rows(dataset: DataFrame, num_shards: int, key: Sequence[str] = ("path",)) -> DataFrame:
    """(split, shard, article, abstract, _key) rows for the shard writer."""
    assigned = sp.assign_shards(dataset, num_shards, key=key)
    return assigned.select("split", "shard", F.col("processed_full_text").alias("article"),
                           F.col("processed_abstract").alias("abstract"),
                           F.concat_ws("\u0000", *[F.col(k).cast("string") for k in key])
                           .alias("_key"))


CURRENT = "_current"


def state_of(root: str, version: str) -> str:
    """The folder beside a version that holds what an update needs to know of it: the tables ``articles`` and
    ``counts`` (training tokens), and the settings."""
    return f"{root.rstrip('/')}/_{version}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_state(state: str, listing: DataFrame, placed: DataFrame, settings: dict) -> None:
    """Write ``articles``, a row per article file with its time and length, and the settings.

    Complete articles have pmc_id, split, shard and the version whose folder holds that shard, from ``placed``.
    """
    (listing.select("path", "modification_time", "length").join(placed, "path", "left")
     .select("path", "modification_time", "length", "pmc_id", "split", "shard", "version")
     .write.parquet(f"{state}/articles"))
    fs, path = _fs(f"{state}/settings.json")
    with fs.open_output_stream(path) as out:
        out.write(json.dumps(settings).encode("utf-8"))


def read_settings(state: str) -> dict:
    fs, path = _fs(f"{state}/settings.json")
    with fs.open_input_stream(path) as src:
        return json.loads(src.read())


def new_version() -> str:
    """The name of a folder for one version of an output."""
    return f"v-{uuid.uuid4().hex}"


def publish(root: str, version: str) -> None:
    """Make a finished version the current one, by an atomic rename of the file that names it."""
    fs, pointer = _fs(f"{root.rstrip('/')}/{CURRENT}")
    staged = f"{pointer}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(staged) as out:
        out.write(version.encode("utf-8"))
    fs.move(staged, pointer)


def current(root: str) -> str:
    """The folder of the current version below ``root``."""
    root = root.rstrip("/")
    fs, pointer = _fs(f"{root}/{CURRENT}")
    with fs.open_input_stream(pointer) as src:
        return f"{root}/{src.read().decode('utf-8').strip()}"


def write_examples(dataset: DataFrame, out: str, num_shards: int = DEFAULT_SHARDS,
                   key: Sequence[str] = ("path",)) -> str:
    """Write each non-empty (split, shard) as ``chunked/<split>/<split>-<shard>.bin`` of a new version.

    The version becomes the current one below ``out`` when all its shards are there, so it takes the place of
    earlier shards as a whole. Returns its folder name.
    """
    version = new_version()
    sh.write_shards(shard_rows(dataset, num_shards, key), f"{out.rstrip('/')}/{version}")
    publish(out, version)
    return version


def write_dataset_table(dataset: DataFrame, table_path: str) -> str:
    """Processed articles partitioned by split, replacing the table as a whole.

    Readers of :func:`read_dataset_table` see the old rows or the new rows, never a mix. Earlier
    versions stay for readers still on them. Returns the version folder name.
    """
    version = new_version()
    root = table_path.rstrip("/")
    (dataset.select("path", "pmc_id", "split", "processed_abstract", "processed_full_text")
     .write.partitionBy("split").parquet(f"{root}/{version}"))
    publish(root, version)
    return version


def read_dataset_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of a table written by :func:`write_dataset_table`."""
    return spark.read.parquet(current(table_path))


def build_from_articles(processed: DataFrame, out: str, num_shards: int = DEFAULT_SHARDS,
                        cap: int = vc.DEFAULT_CAP, key: Sequence[str] = ("path",),
                        split_rows: DataFrame | None = None, listing: DataFrame | None = None,
                        abbreviations: Sequence[str] = ()) -> DataFrame:
    """Split (or take ``split_rows``), materialize once, write the vocabulary, id lists and shards, publish
    them; return (split, articles).

    Given the ``listing`` of all files, each with its own path, the file list is written too, and what a later
    update needs: where each article is stored, and the settings.
    """
    version = new_version()
    target, state = f"{out.rstrip('/')}/{version}", state_of(out, version)
    dataset = split_rows if split_rows is not None else sp.split_dataset(processed)
    dataset = materialize(dataset)
    counts = stored(vc.count_tokens(dataset), f"{state}/counts")
    write_vocab(vc.build_vocab(counts, cap), target)
    write_split_ids(dataset, target)
    sh.write_shards(shard_rows(dataset, num_shards, key), target)
    if listing is not None:
        write_file_list(listing, target)
        placed = sp.assign_shards(dataset.select("path", "pmc_id", "split"), num_shards, key=key)
        write_state(state, corpus.article_files(listing), placed.withColumn("version", F.lit(version)),
                    {"num_shards": num_shards, "cap": cap, "abbreviations": list(abbreviations)})
    publish(out, version)
    return dataset.groupBy("split").agg(F.count(F.lit(1)).alias("articles"))


def build_dataset(files: DataFrame, out: str, abbreviations: Sequence[str],
                  num_shards: int = DEFAULT_SHARDS, cap: int = vc.DEFAULT_CAP,
                  listing: DataFrame | None = None) -> DataFrame:
    """The whole build from a file table; returns (split, articles). ``listing`` names the same files
    where that is cheaper to read than ``files``."""
    return build_from_articles(process_articles(files, abbreviations), out, num_shards, cap,
                               listing=files if listing is None else listing, abbreviations=abbreviations)


def build_dataset_from_manifest(manifest: DataFrame, files: DataFrame, out: str,
                                abbreviations: Sequence[str], num_shards: int = DEFAULT_SHARDS,
                                cap: int = vc.DEFAULT_CAP) -> DataFrame:
    """The build over the files a manifest names (a repeated line contributes its file again)."""
    lines = manifest.select("line_no", corpus.normalize_manifest_line(F.col("path")).alias("path"))
    # Parse each named file once (a semi join on the distinct named paths, so file content is
    # never copied per line), then give every manifest line naming it its own row.
    named = files.join(lines.select("path").distinct(), "path", "left_semi")
    articles = extract_articles(named, abbreviations)
    keyed = articles.join(lines, "path")
    processed = tokenize_articles(keyed, abbreviations)
    return build_from_articles(processed, out, num_shards, cap, key=("path", "line_no"))


def build_dataset_published_split(files: DataFrame, published: DataFrame, out: str,
                                  abbreviations: Sequence[str],
                                  num_shards: int = DEFAULT_SHARDS,
                                  cap: int = vc.DEFAULT_CAP) -> DataFrame:
    """The build with the split taken from the published id lists."""
    processed = process_articles(files, abbreviations)
    rows = sp.split_by_published_ids(processed, published, keep_columns=True)
    return build_from_articles(processed, out, num_shards, cap, key=("path", "split"),
                               split_rows=rows)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """(line_no, path) of a Parquet manifest, or of text with one path per line."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location)
    lines = spark.read.option("lineSep", "\n").text(location)
    return lines.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("path"))


def build(spark: SparkSession, source: str, out: str, num_shards: int = DEFAULT_SHARDS,
          cap: int = vc.DEFAULT_CAP, abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS,
          manifest: str | None = None) -> DataFrame:
    """Build from a folder of article files or a Parquet listing, all of it or what a manifest names."""
    if source.rstrip("/").endswith(".parquet"):
        listing = files = corpus.spread(spark.read.parquet(source))
    else:
        listing = folder.list_files(spark, source)
        wanted = corpus.article_files(listing)
        if manifest:
            lines = read_manifest(spark, manifest).select(
                corpus.normalize_manifest_line(F.col("path")).alias("path"))
            wanted = listing.join(lines.distinct(), "path", "left_semi")
        files = folder.with_content(wanted.select(*listing.columns), source)
    if manifest:
        # Line numbers are staged, so that every later step sees the same ones.
        return build_dataset_from_manifest(materialize(read_manifest(spark, manifest)), files, out,
                                           abbreviations, num_shards, cap)
    return build_dataset(files, out, abbreviations, num_shards, cap, listing)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("-i", "--input_path", required=True, help="corpus folder or listing")
    parser.add_argument("-o", "--output_path", required=True, help="output folder")
    parser.add_argument("-np", "--num_partitions", type=int, default=DEFAULT_SHARDS,
                        help="number of shards per split (default 1000)")
    parser.add_argument("--cap", type=int, default=vc.DEFAULT_CAP, help="vocabulary cap")
    parser.add_argument("--abbreviations",
                        help="Parquet table with an 'abbrev' column, in place of the built-in list")
    parser.add_argument("--manifest", help="files to build from: Parquet (line_no, path) or text")
    args = parser.parse_args(argv)

    from absforge.session import build_session
    spark = build_session()
    abbrevs = DEFAULT_ABBREVIATIONS
    if args.abbreviations:
        abbrevs = [r.abbrev for r in spark.read.parquet(args.abbreviations).select("abbrev")
                   .distinct().collect() if r.abbrev]
    counts = build(spark, args.input_path, args.output_path, args.num_partitions, args.cap, abbrevs,
                   args.manifest)
    for row in counts.orderBy("split").collect():
        print(f"{row.split}\t{row.articles}")


if __name__ == "__main__":
    main()
