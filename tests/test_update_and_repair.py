"""Updates of a built dataset against full builds, and shards repaired from damaged ones."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from absforge.functions import codec
from absforge.functions.text import DEFAULT_ABBREVIATIONS
from absforge.plans import build as bd
from absforge.plans import jobs, repair, update
from absforge.sources import corpus
from absforge.sources import shards as sh


def files_below(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(f"{folder}/{name}", "rb") as src:
                found[os.path.relpath(f"{folder}/{name}", root)] = src.read()
    return found


def outputs(spark, root):
    """What a dataset holds, whatever files it lies in."""
    now = bd.current(root)
    with open(f"{now}/vocab", encoding="utf-8") as src:
        vocab = src.read()
    return (vocab, *[Counter(map(tuple, spark.read.text(f"{now}/{part}").collect())) for part in ("filelist", "ids")],
            Counter((r.split, r.article, r.abstract) for r in update.read_examples(spark, root).collect()))


@pytest.fixture(scope="module")
def corpora(spark, sf001):
    """An old corpus, and a new one with files withdrawn, added and revised."""
    files = corpus.read_corpus_table(spark, sf001)
    pick = F.pmod(F.xxhash64("path"), F.lit(10))
    revised = F.when(pick == 5, F.timestamp_seconds(F.lit(1.7e9))).otherwise(F.col("modification_time"))
    return files.where(pick != 0), files.where(pick != 1).withColumn("modification_time", revised)


def test_update_equals_full_build(spark, corpora):
    old, new = corpora
    updated, built = (tempfile.mkdtemp(prefix="absforge-update-") for _ in range(2))
    bd.build_dataset(old, updated, DEFAULT_ABBREVIATIONS, num_shards=9, cap=700)
    before = files_below(updated)
    version = update.update_dataset(new, updated)
    after = files_below(updated)
    bd.build_dataset(new, built, DEFAULT_ABBREVIATIONS, num_shards=9, cap=700)
    assert outputs(spark, updated) == outputs(spark, built)

    # Earlier files are as they were, and some shards are still in use from there.
    assert all(after[name] == data for name, data in before.items() if name != bd.CURRENT)
    shards = update.articles(spark, updated).where("shard is not null")
    assert {r.version == version for r in shards.select("version").distinct().collect()} == {True, False}
    sizes = shards.groupBy("split", "shard").count().groupBy("split").agg(F.max("count"), F.sum("count")).collect()
    assert all(most <= 2 * -(-n // 9) + 3 for _, most, n in sizes)

    assert update.update_dataset(new, updated) is None
    assert files_below(updated) == after


def test_update_to_nothing_and_back(spark, corpora):
    old, _ = corpora
    root = tempfile.mkdtemp(prefix="absforge-update-")
    bd.build_dataset(old, root, DEFAULT_ABBREVIATIONS, num_shards=3)
    first = outputs(spark, root)
    update.update_dataset(old.limit(0), root)
    assert update.read_examples(spark, root).count() == 0 and outputs(spark, root)[0] == ""
    update.update_dataset(old, root)
    assert outputs(spark, root) == first


def test_stored_texts_are_not_broadcast(spark):
    # Made-up owners of records; only the plan is looked at.
    owners = spark.createDataFrame([("train", 1, "v", 0, "p", "")],
                                   "split string, shard int, version string, record_idx long, path string, change string")
    plan = update._owned_records(owners, tempfile.mkdtemp())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_second_write_replaces_shards(spark, sf001):
    root = tempfile.mkdtemp(prefix="absforge-shards-")
    dataset = bd.materialize(jobs.dataset_of(spark, sf001))
    for n in (50, 2):
        bd.write_examples(dataset, root, n)
        names = [n for n in files_below(bd.current(root)) if n.endswith(".bin")]
        assert len(names) <= 3 * n
        assert sh.read_shard_files(spark, bd.current(root), "chunked/*/*.bin").count() == dataset.count()


def test_repair_keeps_all_before_the_first_bad_record(spark):
    def shard(*texts):
        return b"".join(codec.encode_record(t, t[:1]) for t in texts)

    # Made-up shards: whole, cut, hidden, with a damaged length, not decodable, empty.
    good = shard(*(f"text {i}" for i in range(30)))
    files = [("chunked/train/train-1.bin", good), ("chunked/train/.train-2.bin", shard("a", "b")[:-1]),
             ("chunked/train/train-3.bin", shard("c") + b"\xff" * 7 + b"\x7f" + good), ("chunked/val/val-1.bin", b""),
             ("chunked/val/val-2.bin", shard("é") + b"\x03" + b"\0" * 7 + b"abc" + shard("lost")),
             ("chunked/other/x.bin", good), ("chunked/other/y.bin", None), ("chunked/train/t.bin.tmp", good)]
    table = spark.createDataFrame(files, "path string, content binary")
    out = tempfile.mkdtemp(prefix="absforge-repair-")
    repair.repair_shards(table, out, 4)
    now = bd.current(out)
    sizes = Counter()
    kept = Counter()
    for name, data in files_below(now).items():
        if name.endswith(".bin"):
            split = name.split("/")[1]
            for _, _, article, _ in codec.iter_records(name, data):
                kept[split, article] += 1
                sizes[name] += 1
    texts = [f"text {i}" for i in range(30)]
    assert kept == Counter([("train", t) for t in [*texts, "a", "c"]] + [("val", "é")] + [("other", t) for t in texts])
    assert sorted(sizes.values()) == [1, 7, 7, 8, 8, 8, 8, 8, 8]
    damaged = {r.path: r.bad_offset for r in spark.read.parquet(f"{now}/damaged").collect()}
    checked = {r.path: r.bad_offset for r in sh.validate_shards(table).where("not valid").collect()}
    assert damaged == checked and len(damaged) == 3
    repair.repair_shards(table.limit(0), out)
    assert not [n for n in files_below(bd.current(out)) if n.endswith(".bin")]
