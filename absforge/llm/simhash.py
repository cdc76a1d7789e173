"""Near-duplicate groups by SimHash fingerprints, found through tables of distances to pivots.

A fingerprint has 64 bits, each the majority of that bit over the XXH64 hashes of a text's word
shingles. Two fingerprints are linked when they differ in at most ``MAX_BITS`` bits.

Every distinct fingerprint gets a row of distances to fixed pivots, taken separately over five parts of
the 64 bits. By the triangle inequality a distance to a pivot differs by no more than the fingerprints
do, so a linked pair has equal distances in at least two whole parts: pairs form only where the rows
agree there. Of those, pairs whose total distance to any pivot differs by more than ``MAX_BITS`` are
discarded, and the rest are verified bit by bit. No link is lost, and unrelated fingerprints hardly
ever meet: two parts together hold about 25 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.llm.components import components
from absforge.session import checkpoint_dir, ship_package

SEED = 42
MAX_BITS = 3
# With two parts more than bits may differ, two parts of a linked pair are always equal.
PARTS = [((1 << to) - 1) ^ ((1 << at) - 1) for at, to in zip((0, 13, 26, 39, 52), (13, 26, 39, 52, 64))]
# Sixteen distances of at most 13 fit the 4-bit fields of one long.
PIVOTS = [xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(16)]
LANES = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half the hashes (0 for none)."""
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    # One byte counts one bit position over up to 255 hashes.
    lanes = ((padded >> SHIFTS) & LANES).reshape(8, -1, 255).sum(axis=2, dtype=np.uint64)
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = (2 * counts > n).astype(np.uint8)  # [shift, byte]
    return int.from_bytes(np.packbits(bits[::-1].T).tobytes(), "little")


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()]
    spans = map(slice, starts, (ends[shingle - 1:] - 1).tolist())
    return majority(np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
                                np.uint64, len(starts)))


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every text as a signed 64-bit integer; null texts get 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle)
                     for x in batch.column(1).cast(pa.large_binary())]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  ["id", "fp"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _part_row(fp: Column, part: int) -> Column:
    """Distances to all pivots over one part of the bits, packed into a long."""
    fields = [F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(F.lit(_signed(part))))
                          .cast("long"), 4 * i) for i, p in enumerate(PIVOTS)]
    return reduce(Column.bitwiseOR, fields)


def _total_rows(fp: Column) -> list[Column]:
    """Distances to all pivots over all bits, eight to a long."""
    far = [F.bit_count(fp.bitwiseXOR(F.lit(_signed(p)))).cast("long") for p in PIVOTS]
    return [reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in enumerate(far[at:at + 8])])
            for at in (0, 8)]


def links(prints: DataFrame) -> DataFrame:
    """(a, b): the nodes of all pairs of distinct fingerprints that differ in at most MAX_BITS bits.

    ``prints`` has one row (fp, node) per distinct fingerprint.
    """
    low, high = _total_rows(F.col("fp"))
    rows = prints.select("fp", "node", low.alias("low"), high.alias("high"),
                         *[_part_row(F.col("fp"), part).alias(f"part{i}") for i, part in enumerate(PARTS)])
    keys = [F.xxhash64(F.lit(i), f"part{a}", f"part{b}")
            for i, (a, b) in enumerate(combinations(range(len(PARTS)), 2))]
    rows = rows.select(F.explode(F.array(*keys)).alias("key"), "fp", "node", "low", "high")
    a, b = rows.alias("a"), rows.alias("b")

    def distance(side: str, i: int) -> Column:
        return F.shiftrightunsigned(f"{side}.{'low' if i < 8 else 'high'}", 8 * (i % 8)).bitwiseAND(F.lit(255))

    near = [F.abs(distance("a", i) - distance("b", i)) <= MAX_BITS for i in range(len(PIVOTS))]
    same = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS
    return (a.join(b, reduce(Column.__and__, [F.col("a.key") == F.col("b.key"),
                                              F.col("a.fp") < F.col("b.fp"), *near, same]))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3) -> DataFrame:
    """(id, fp, component) for every row: its fingerprint and the smallest id reachable over links.

    Equal fingerprints are linked at distance 0. Texts without words (null, empty) have fingerprint 0
    and are linked like any other. Repeated rows are all returned, each with the component of its own
    text. A row without an id gets the component too, null if no linked row has an id.
    """
    checkpoint_dir(docs.sparkSession)
    rows = with_fingerprints(docs, id_col, text_col, shingle).checkpoint()
    # Copies meet here first, combined before the shuffle; only distinct fingerprints are compared.
    prints = rows.groupBy("fp").agg(F.min("id").alias("node")).checkpoint()
    found = components(links(prints))
    found = (prints.join(found, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component")))
    return rows.join(found, "fp").select("id", "fp", "component")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: fingerprint and smallest linked doc_id of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
