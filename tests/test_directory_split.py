"""Splits within directories: shares, groups that stay together, and independence of partitions."""

import random
from collections import Counter, defaultdict

from absforge.operators import splits


def test_shares_within_one_group(spark):
    rng = random.Random(6)
    rows = [(f"J{int(rng.expovariate(0.3))}/{i}.nxml", f"{rng.randrange(2500)}") for i in range(3000)]
    rows += [("top.nxml", "x1"), ("J1/again.nxml", "x1"), ("Ü/a/b.nxml", "x2"), ("J0/0", "x2 ")]
    table = spark.createDataFrame(rows, "path string, pmc_id string")
    got = splits.split_by_directory(table.repartition(5)).collect()
    assert sorted((r.path, r.pmc_id) for r in got) == sorted(rows)
    first = {}
    for path, pmc in sorted(rows, key=lambda r: r[0].encode(), reverse=True):
        first[pmc] = path.split("/")[0] if "/" in path else ""
    groups = {(r.pmc_id, r.directory, r.split) for r in got}
    assert len(groups) == len(first) and all(first[pmc] == folder for pmc, folder, _ in groups)
    counts = defaultdict(Counter)
    for _, folder, split in groups:
        counts[folder][split] += 1
        counts[None][split] += 1
    for count in counts.values():
        n = sum(count.values())
        assert abs(count["train"] - 0.9 * n) <= 1
        assert abs(count["val"] - 0.05 * n) <= 1 and abs(count["test"] - 0.05 * n) <= 1
    again = splits.split_by_directory(table.repartition(1).orderBy("pmc_id")).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in got}
    other = splits.split_by_directory(table, seed=7).collect()
    assert {tuple(r) for r in other} != {tuple(r) for r in got}
