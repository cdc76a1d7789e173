"""Shard reading and writing: failure on cut records, glob rules, staged and replacing writes."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from absforge.functions import codec
from absforge.sources import corpus
from absforge.sources import shards as sh


def test_glob_rules():
    rx = re.compile(sh.glob_to_regex("chunked/train/*.bin"))
    assert rx.match("chunked/train/train-10.bin")
    assert not rx.match("chunked/train/.train-998.bin.tmp")
    assert not rx.match("chunked/train/.hidden.bin")
    assert not rx.match("chunked/train/sub/train-1.bin")
    assert re.compile(sh.glob_to_regex("chunked/*/*-0.bin")).match("chunked/val/val-0.bin")


def test_cut_shard_fails_with_file_and_offset(spark, sf001):
    files = corpus.read_table(spark, sf001, "shard_files")
    with pytest.raises(Exception, match=r"train-999\.bin at byte offset [0-9]+"):
        sh.read_examples(files, "chunked/train/*.bin").collect()


def test_empty_pattern(spark, sf001):
    files = corpus.read_table(spark, sf001, "shard_files")
    assert sh.read_examples(files, "chunked/nothing/*.bin").count() == 0
    with pytest.raises(FileNotFoundError):
        sh.shuffle_epochs(files, "chunked/nothing/*.bin", epochs=2, seed=1)


def listing(root):
    out = set()
    for d, _, names in os.walk(root):
        for n in names:
            out.add(os.path.relpath(os.path.join(d, n), root))
    return out


def test_writer_leaves_other_files(spark):
    out = tempfile.mkdtemp(prefix="absforge-shards-")
    rows = [("train", i % 3, f"article {i}", f"abstract {i}", f"k{i}") for i in range(7)] + \
        [("val", 0, "a v", "b v", "kv")]
    df = spark.createDataFrame(rows, "split string, shard int, article string, abstract string, _key string")
    sh.write_shards(df, out)
    assert listing(out) == {"chunked/train/train-0.bin", "chunked/train/train-1.bin",
                            "chunked/train/train-2.bin", "chunked/val/val-0.bin"}
    with open(os.path.join(out, "chunked/train/notes.txt"), "w") as fh:
        fh.write("kept")
    # A made-up partial file, as a stopped run would leave it.
    with open(os.path.join(out, "chunked/train/.train-7.bin.tmp"), "wb") as fh:
        fh.write(b"\x01")
    sh.write_shards(df.where(F.col("shard") == 1), out)
    assert listing(out) == {"chunked/train/train-0.bin", "chunked/train/train-1.bin", "chunked/train/train-2.bin",
                            "chunked/val/val-0.bin", "chunked/train/notes.txt", "chunked/train/.train-7.bin.tmp"}
    with open(os.path.join(out, "chunked/train/train-1.bin"), "rb") as fh:
        recs = list(codec.iter_records("train-1.bin", fh.read()))
    assert sorted(r[2] for r in recs) == ["article 1", "article 4"]
    sh.write_shards(df.where(F.col("split") == "val"), out, tag="b000001-")
    assert "chunked/val/val-b000001-0.bin" in listing(out)
