"""A clean set of shards from what stopped or damaged writes left.

Records before the first bad one of each file are kept, and dealt out anew so that all shards of a split
hold the same number, give or take one. The old files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from absforge.plans.build import DEFAULT_SHARDS, new_version, publish
from absforge.session import materialize
from absforge.sources import shards as sh


def dealt_records(records: DataFrame, num_shards: int) -> DataFrame:
    """Add ``split`` and ``shard`` to records (path, record_idx): runs of equal length in the order of path."""
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    return (sh.with_places(records).withColumn("shard", F.expr(f"place * {num_shards} div total").cast("int"))
            .withColumn("_key", F.format_string("%020d", "place")).drop("place", "total"))


def repair_shards(files: DataFrame, out: str, num_shards: int = DEFAULT_SHARDS) -> str:
    """Write what can be saved of shard ``files`` (path, content) as a new set of shards below ``out``.

    Every file whose name ends in '.bin' counts, hidden ones too; its split is the part of its path after
    'chunked/'. The new version has the shards, none of them empty, and the table ``damaged`` (path,
    bad_offset) of the files with a bad record. Returns its folder name.
    """
    found = materialize(sh.salvage_records(files.where(F.col("path").endswith(".bin"))))
    records = dealt_records(found.where("record_idx is not null").drop("bad_offset"), num_shards)
    splits = tuple(r.split for r in found.where("record_idx is not null").select(
        sh.split_of_path(F.col("path")).alias("split")).distinct().collect())
    version = new_version()
    target = f"{out.rstrip('/')}/{version}"
    found.where("bad_offset is not null").select("path", "bad_offset").write.parquet(f"{target}/damaged")
    if splits:
        sh.write_shards(records, target, splits)
    publish(out, version)
    return version
