"""Bring a built dataset up to date with a changed corpus, without building it again.

A build keeps a table of its articles and of the shard each lies in. An update compares it with the new
listing and parses only files that are new or changed. Only shards that lose or gain an article are written
again; the new version refers to all others where they are, in the folders of earlier versions. Counts of the
training tokens are kept too, so the vocabulary follows without counting the articles that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absforge.operators import splits as sp
from absforge.operators import vocab as vc
from absforge.operators.ranking import with_global_rank
from absforge.plans import build as bd
from absforge.session import materialize
from absforge.sources import corpus
from absforge.sources import shards as sh

SLOT = ["split", "shard"]


def articles(spark: SparkSession, root: str) -> DataFrame:
    """The article files of the current dataset below ``root``; complete articles have split, shard and version."""
    return spark.read.parquet(f"{bd.state_of(root, _version(root))}/articles")


def _version(root: str) -> str:
    return bd.current(root).rsplit("/", 1)[1]


def read_examples(spark: SparkSession, root: str) -> DataFrame:
    """(split, shard, record_idx, article, abstract) of every record of the current dataset, updated or not."""
    listed = articles(spark, root).where("shard is not null").select(*SLOT, "version").distinct()
    return sh.read_shards_of(listed, root)


def _changes(old: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows of ``old`` and paths of ``listing`` with ``change``: null, 'gone' or 'new'; a changed file has both."""
    now = listing.select("path", F.struct("modification_time", "length").alias("_now"))
    both = old.withColumn("_then", F.struct("modification_time", "length")).join(now, "path", "full_outer")
    changes = F.array_compact(F.array(
        F.when(F.col("_then").eqNullSafe(F.col("_now")), F.lit("")),
        F.when(F.col("_then").isNotNull() & ~F.col("_then").eqNullSafe(F.col("_now")), F.lit("gone")),
        F.when(F.col("_now").isNotNull() & ~F.col("_then").eqNullSafe(F.col("_now")), F.lit("new"))))
    return both.select("*", F.explode(changes).alias("change")).drop("_then", "_now")


def _placed(added: DataFrame, kept: DataFrame, touched: DataFrame, num_shards: int) -> DataFrame:
    """(path, split, shard) of the added articles.

    Shards are filled up to an equal share of the split, first those that must be written again anyway, so
    that few others are touched. ``kept`` has a row per article that stays, ``touched`` the shards that lose one.
    """
    sizes = added.groupBy("split").agg(F.count("*").alias("_add")).join(
        kept.groupBy("split").agg(F.count("*").alias("_keep")), "split", "left").fillna(0)
    slots = (sizes.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
             .join(kept.groupBy(*SLOT).agg(F.count("*").alias("_n")), SLOT, "left")
             .join(touched.select(*SLOT, F.lit(1).alias("_open")), SLOT, "left").fillna(0, ["_n", "_open"]))
    share = F.ceil((F.col("_add") + F.col("_keep")) / num_shards)
    order = Window.partitionBy("split").orderBy(F.desc("_open"), "_n", "shard")
    free = slots.withColumn("_free", F.greatest(share - F.col("_n"), F.lit(0)))
    free = free.withColumn("_from", F.sum("_free").over(order) - F.col("_free")).where("_free > 0 and _from < _add")
    places = free.select(*SLOT, F.explode(F.sequence("_from", F.least(F.col("_from") + F.col("_free"), "_add") - 1))
                         .alias("_place"))
    ranked = materialize(with_global_rank(added.select("path", "split"), [F.col("split"), F.col("path")], "_rank"))
    first = ranked.groupBy("split").agg(F.min("_rank").alias("_first"))
    ranked = ranked.join(F.broadcast(first), "split").withColumn("_place", F.col("_rank") - F.col("_first"))
    return ranked.join(places, ["split", "_place"]).select("path", *SLOT)


def _owned_records(owners: DataFrame, root: str) -> DataFrame:
    """The stored records of the shards in ``owners`` (split, shard, version, record_idx, path, change), with path
    and change.

    Spark takes the size of the records for that of the short list of shards they are read from, and would send
    all texts through its driver to every executor. So both sides are sorted and merged instead.
    """
    records = sh.read_shards_of(owners.select(*SLOT, "version").distinct(), root)
    return records.hint("merge").join(owners.select(*SLOT, "record_idx", "path", "change"), [*SLOT, "record_idx"])


def update_dataset(files: DataFrame, root: str, listing: DataFrame | None = None) -> str | None:
    """Make the dataset below ``root`` that of ``files`` (path, modification_time, length, content).

    The dataset must come from :func:`absforge.plans.build.build_dataset`, whose settings are used again. Files
    are told apart by path; one whose time or length has changed is read anew. ``listing`` names the same files
    where that is cheaper to read. Returns the new version, or None if nothing has changed: then no file is
    written. Earlier versions must stay as long as the table of articles names them.
    """
    spark = files.sparkSession
    before = _version(root)
    state = bd.state_of(root, before)
    settings = bd.read_settings(state)
    listing = corpus.article_files(files if listing is None else listing)
    changes = materialize(_changes(spark.read.parquet(f"{state}/articles"), listing))
    if changes.where("change <> ''").isEmpty():
        return None

    fresh = files.join(changes.where("change = 'new'").select("path"), "path", "left_semi")
    added = materialize(sp.split_dataset(bd.process_articles(fresh, settings["abbreviations"])))
    stored = changes.where("change <> 'new' and shard is not null")
    kept, gone = stored.where("change = ''"), stored.where("change = 'gone'")
    touched = gone.select(*SLOT).distinct()
    places = materialize(_placed(added, kept, touched, settings["num_shards"]))
    rewritten = materialize(touched.union(places.select(*SLOT)).distinct())

    # A shard holds its articles in the order of their paths, so the table says which record is whose.
    owners = stored.join(rewritten, SLOT, "left_semi").withColumn(
        "record_idx", F.row_number().over(Window.partitionBy(*SLOT).orderBy("path")).cast("long") - 1)
    old = materialize(_owned_records(owners, root))
    texts = [F.col("processed_full_text").alias("article"), F.col("processed_abstract").alias("abstract")]
    new = added.join(places.select("path", "shard"), "path")
    rows = (old.where("change = ''").select(*SLOT, "article", "abstract", F.col("path").alias("_key"))
            .union(new.select(*SLOT, *texts, F.col("path").alias("_key"))))

    version = bd.new_version()
    target, state_now = f"{root.rstrip('/')}/{version}", bd.state_of(root, version)
    sh.write_shards(rows, target)

    removed = old.where("change = 'gone'").select("split", F.col("article").alias("processed_full_text"),
                                                  F.col("abstract").alias("processed_abstract"))
    counts = (spark.read.parquet(f"{state}/counts").union(vc.count_tokens(added))
              .union(vc.count_tokens(removed).select("token", -F.col("freq"))))
    counts = bd.stored(counts.groupBy("token").agg(F.sum("freq").alias("freq")).where("freq > 0"), f"{state_now}/counts")
    bd.write_vocab(vc.build_vocab(counts, settings["cap"]), target)

    moved = kept.join(rewritten.withColumn("_new", F.lit(version)), SLOT, "left").select(
        "path", "pmc_id", *SLOT, F.coalesce("_new", "version").alias("version"))
    placed = materialize(moved.union(new.select("path", "pmc_id", *SLOT, F.lit(version).alias("version"))))
    bd.write_split_ids(placed, target)
    bd.write_file_list(listing, target)
    bd.write_state(state_now, listing, placed, settings)
    bd.publish(root, version)
    return version
