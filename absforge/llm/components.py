"""Connected components of a link table, by alternating star contractions.

Each step points every node's neighbours at the smallest node known nearby: first the larger
neighbours, then the smaller ones. It ends when nothing changes, with one link from every node to the
smallest node of its component. A step moves each link a constant number of times whatever the degrees
are, minima are combined before the shuffle, and the links are checkpointed to the shared folder after
each step, so lost executors cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from absforge.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest node that can be reached. Links of a node to itself or to null are
    ignored; direction and repetition make no difference. No links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").where("b <> low").select("b", "low")
        links = low.union(moved).toDF("a", "b").distinct().checkpoint()
        before, now = now, _state(links)
    return links.toDF("node", "component")
