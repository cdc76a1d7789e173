"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_by_group(rows: DataFrame, group: Column, size: int) -> DataFrame:
    """(id, text, group) of at most ``size`` rows per non-null group, picked by a hash of the id.

    ``rows`` has the columns id and text. Ids are picked first, keeping the best of each task before the
    shuffle; then the texts of the picked ones are fetched, so no other text moves. The number of groups
    times ``size`` bounds what is broadcast. Rows that share a picked id are all returned.
    """
    ids = rows.select("id", group.alias("group")).where("id is not null and group is not null").distinct()
    order = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    picked = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
    return rows.where("text is not null").join(F.broadcast(picked), "id")
