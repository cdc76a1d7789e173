"""Indexed reads of shards, and random orders of their records."""

import os
import tempfile

from pyspark.sql import functions as F

from absforge.functions import codec
from absforge.plans import jobs
from absforge.session import materialize
from absforge.sources import shards as sh


def test_indexed_reads_of_parts(spark):
    # Made-up shards: one whole, one cut inside its last record, one empty.
    root = tempfile.mkdtemp(prefix="absforge-index-")
    texts = [f"text {i} " * (i % 7) for i in range(200)]
    whole = b"".join(codec.encode_record(t, "é") for t in texts)
    for name, data in {"a.bin": whole, ".b.bin": whole[:-3], "c.bin": b""}.items():
        with open(os.path.join(root, name), "wb") as out:
            out.write(data)
    files = spark.createDataFrame([("a.bin",), (".b.bin",), ("c.bin",)], "path string")
    index = materialize(sh.index_records(files, root))
    for size in (1, 500, 1 << 30):
        rows = sh.read_indexed(index, root, size).orderBy("path", "record_idx").collect()
        assert [(r.path, r.record_idx, r.article, r.abstract) for r in rows] == [
            (p, i, t, "é") for p, n in ((".b.bin", 199), ("a.bin", 200)) for i, t in enumerate(texts[:n])]
        ends = 0
        for r in rows:
            assert r.byte_offset == (0 if r.record_idx == 0 else ends)
            ends = r.byte_offset + r.byte_length
        assert ends == len(whole)
    some = sh.read_indexed(index.where("record_idx in (5, 77)"), root).collect()
    assert {(r.path, r.record_idx): r.article for r in some} == {
        (p, i): texts[i] for p in (".b.bin", "a.bin") for i in (5, 77)}


def test_shuffled_places_are_permutations(spark):
    for n in (1, 2, 3, 1000, 4097):
        table = spark.range(n).select("id", *[sh.shuffled_place(F.col("id"), F.lit(n), F.lit(s)).alias(f"p{s}") for s in (1, 2)])
        rows = table.orderBy("id").collect()
        for name in ("p1", "p2"):
            assert sorted(r[name] for r in rows) == list(range(n))
        if n >= 1000:
            for a, b in (("id", "p1"), ("id", "p2"), ("p1", "p2")):
                assert abs(table.select(F.corr(a, b)).first()[0]) < 6 / (n - 1) ** 0.5
            assert sum(y.p1 == x.p1 + 1 for x, y in zip(rows, rows[1:])) <= 12


def test_epochs_hold_each_record_once(spark, sf001):
    rows = jobs.shuffle_examples(spark, sf001).collect()
    stored = {(r.split, r.path, r.record_idx, r.article, r.abstract) for r in jobs.examples_to_table(spark, sf001).collect()}
    orders = []
    for epoch in range(3):
        mine = [r for r in rows if r.epoch == epoch]
        assert len(mine) == len(stored) and {tuple(r)[1:2] + tuple(r)[3:] for r in mine} == stored
        for split in {r.split for r in mine}:
            places = sorted(r.position for r in mine if r.split == split)
            assert places == list(range(len(places)))
        orders.append({(r.path, r.record_idx): r.position for r in mine})
    assert orders[0] != orders[1] != orders[2]
    again = jobs.shuffle_examples(spark, sf001).repartition(3).where("epoch = 1").collect()
    assert {(r.path, r.record_idx): r.position for r in again} == orders[1]
