"""Bottom-k sketches of documents: mergeable fingerprints of their word shingles.

A sketch holds the ``SIZE`` smallest hashes of a text's distinct shingles in ascending order. Sketches of
parts merge into the sketch of the whole, and two sketches tell how much their texts resemble or contain
each other and how many distinct shingles they have. Everything here is a column expression or DataFrame
operation, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
# Hashes are signed 64-bit integers.
LOWEST, RANGE = float(-(1 << 63)), float(1 << 64)


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text: an ascending array of longs.

    Words are lower-cased and separated by white space. A text of fewer words than a shingle is one
    shingle; null texts and texts without words have an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda h: _smallest(F.when(F.size(h) < shingle, _whole(h)).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(h) - shingle),
                    lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(shingle)]))), size))[0]


def _whole(hashes: Column) -> Column:
    return F.when(F.size(hashes) == 0, F.array().cast("array<long>")).otherwise(F.array(F.xxhash64(hashes)))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return _smallest(F.concat(a, b), size)


def merge_by(rows: DataFrame, keys: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One sketch per group (keys, ``column``): that of all its shingles together.

    Each task keeps the smallest hashes of a group before the shuffle, so groups may have any size.
    Groups whose sketches are all empty have no row.
    """
    hashes = rows.select(*keys, F.explode(column).alias(column)).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(column))
    return (hashes.withColumn("_place", place).where(F.col("_place") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list(column)).alias(column)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact if they all fit the sketch."""
    share = (F.get(a, F.lit(size - 1)).cast("double") - LOWEST) / RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1; 1 for two empty ones."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1; 1 for an empty first."""
    union = distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, size) * union / distinct_shingles(a, size)))


def encoded(a: Column) -> Column:
    """The sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
