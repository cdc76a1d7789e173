"""Reproducible train/validation/test splits, shard assignment, published splits and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from absforge.operators.ranking import with_global_rank

SPLITS = ("train", "val", "test")
SPLIT_SEED = 45
PUBLISHED_FILES = {"train_ids.txt": "train", "val_ids.txt": "val", "test_ids.txt": "test"}


def split_bucket(pmc_id: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:' + id) as an unsigned integer, modulo 10000."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), pmc_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 10000


def split_of(pmc_id: Column, seed: int = SPLIT_SEED) -> Column:
    """'train' below 9000, 'val' below 9500, else 'test'. Depends on the id alone."""
    bucket = split_bucket(pmc_id, seed)
    return F.when(bucket < 9000, "train").when(bucket < 9500, "val").otherwise("test")


def split_dataset(articles: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: a 90/5/5 split by a hash of pmc_id (no shuffle, partition-independent)."""
    return articles.withColumn("split", split_of(F.col("pmc_id"), seed))


def split_by_directory(articles: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(path, pmc_id, directory, split): 90/5/5 within every top-level directory, and over all.

    Articles with one pmc_id are a group that stays together, in the directory of its first path ('' for a path
    without one). Groups are ranked by directory and then at random; every twentieth is 'val', and so is every
    twentieth 'test', half-way between those. So no run of groups, and no directory, is off by more than one.
    ``articles`` is read twice.
    """
    first = F.min("path")
    groups = articles.groupBy("pmc_id").agg(
        F.when(F.contains(first, F.lit("/")), F.substring_index(first, "/", 1)).otherwise("").alias("directory"))
    order = [F.col("directory"), F.xxhash64(F.lit(seed), "pmc_id"), F.col("pmc_id")]
    turn = F.pmod(F.col("_rank") + seed, F.lit(20))
    ranked = with_global_rank(groups, order, "_rank").select(
        "pmc_id", "directory", F.when(turn == 0, "val").when(turn == 10, "test").otherwise("train").alias("split"))
    return articles.select("path", "pmc_id").join(ranked, "pmc_id").select("path", "pmc_id", "directory", "split")


def random_split(articles: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """The sampling split (0.9/0.1, then the remainder halved) as a ``split`` column.

    Membership depends on partitioning and row order, so it is only reproducible on the same
    physical input; prefer :func:`split_dataset`.
    """
    train, rest = articles.randomSplit([0.9, 0.1], seed=seed)
    val, test = rest.randomSplit([0.5, 0.5], seed=seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(val.withColumn("split", F.lit("val")))
            .unionByName(test.withColumn("split", F.lit("test"))))


def assign_shards(dataset: DataFrame, num_shards: int = 1000, key: Sequence[str] = ("path",),
                  buckets_per_shard: int = 8, salt: str = "shard") -> DataFrame:
    """Add ``shard`` in [0, num_shards) so each split is spread evenly over its shards.

    Rows are hashed (by the unique ``key``, salted so shards do not correlate with the split) into
    ``buckets_per_shard * num_shards`` buckets per split. Bucket sizes are aggregated (a table of at
    most 3 x buckets rows, broadcast) and consecutive buckets fill consecutive shards by their
    cumulative count, so a shard holds ceil(n/N) rows plus at most one bucket. No row-level window,
    no skew from repeated ids, and the result does not depend on partitioning.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    n_buckets = num_shards * buckets_per_shard
    keyed = dataset.withColumn(
        "_bucket", F.pmod(F.xxhash64(F.lit(salt), *[F.col(k) for k in key]), F.lit(n_buckets)))
    sizes = keyed.groupBy("split", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_split = Window.partitionBy("split").orderBy("_bucket")
    cum = (sizes
           .withColumn("_before", F.sum("_n").over(by_split) - F.col("_n"))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy("split")))
           .select("split", "_bucket",
                   (F.col("_before") * num_shards / F.col("_total")).cast("long").cast("int")
                   .alias("shard")))
    return keyed.join(F.broadcast(cum), ["split", "_bucket"]).drop("_bucket")


def parse_published_ids(published: DataFrame) -> DataFrame:
    """(split, id, file, line_no) for lines that name an id: trimmed 'pmc' (any case) + digits."""
    from absforge.functions.text import WS
    line = F.regexp_replace(F.col("line"), f"^{WS}+|{WS}+$", "")
    digits = F.regexp_extract(line, r"^(?i:pmc)([0-9]+)$", 1)
    mapping = F.create_map(*[x for kv in PUBLISHED_FILES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (published
            .select(F.element_at(mapping, F.col("file")).alias("split"), digits.alias("id"),
                    "file", "line_no")
            .where((F.col("id") != "") & F.col("split").isNotNull()))


def split_by_published_ids(articles: DataFrame, published: DataFrame,
                           keep_columns: bool = False) -> DataFrame:
    """(path, pmc_id, split) for each complete article and each split whose list names its id
    (all article columns plus split with ``keep_columns``).

    Lines are first made distinct per (split, id), so a repeated line does not repeat the article;
    the join key is the id trimmed of white space.
    """
    from absforge.functions.text import WS
    named = parse_published_ids(published).select("split", "id").distinct()
    trimmed = F.regexp_replace(F.col("pmc_id"), f"^{WS}+|{WS}+$", "")
    keyed = articles.withColumn("_id", trimmed)
    joined = keyed.join(named, keyed["_id"] == named["id"], "inner")
    if keep_columns:
        return joined.select(*[keyed[c] for c in articles.columns], named["split"])
    return joined.select(keyed["path"], keyed["pmc_id"], named["split"])


def sample_articles(articles: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each article independently with probability ``fraction``, decided by a seeded hash
    of its path, so the sample does not depend on partitioning."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if fraction == 1:
        return articles
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("path")), F.lit(1 << 53)) / float(1 << 53)
    return articles.where(u < F.lit(fraction))
