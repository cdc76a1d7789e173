"""Ranked lexical search over bit-sliced signatures.

The index holds documents in groups of similar size. A group has a Bloom filter per document, stored by bit
position: slice i is a bitmap of the documents whose filter has bit i. The slices of a term, taken together,
name every document that has it, and a few that do not. A term that occurs 2, 4 or 8 times and more is
entered once more for each of these levels, so the slices also bound how often it occurs. The weights of a
query's terms, summed over their slices, thus give each document a score that it cannot exceed.

A task walks through its groups and keeps the best documents of every query. Documents whose bound lies
below the worst of those are provably out; all others are scored exactly, from the term counts that the
index holds beside the slices. Nothing is approximate in the result.

Scores follow BM25 in whole numbers, see :func:`search`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absforge.llm import words as W
from absforge.session import checkpoint_dir, materialize, ship_package

# Bytes of text that are grouped at once (a longer text is alone), and documents in a group at most.
GATHERED_BYTES = 8 << 20
GROUP_DOCS = 1024
# Filter bits for each entry of the largest document in a group, at least; and bits set by an entry.
BITS_PER_ENTRY = 16
MOST_BITS = 1 << 21
PROBES = 3
LEVELS = (1, 2, 4, 8)
# Bytes of query texts handled in one pass over the index: the bound of what is broadcast at once.
QUERY_BYTES = 1 << 20
# Candidates scored before the bar is raised again.
STEP = 64

TERM = np.dtype(np.uint64)


class Queries(NamedTuple):
    """Queries with their distinct terms."""

    rows: np.ndarray          # number of each query
    terms: np.ndarray         # sorted hashes of all terms
    weights: np.ndarray       # of each term
    own: list[np.ndarray]     # per query, places of its terms
    documents: int            # documents with a term, and all terms in them
    words: int


def _counted(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of every distinct term of each text, sorted by text and term."""
    found = W.words(data, bounds, W.ALPHANUMERIC, W.LOWER)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(found.first))
    order = np.lexsort((found.hash, text))
    text, term = text[order], found.hash[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return text[at], term[at], np.diff(np.append(at, len(text)))


def _bits(terms: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The filter bits of terms that occur ``level`` times or more."""
    mark = W.mixed(terms + np.uint64(level) * np.uint64(W.BYTE_BASE))
    return [((mark >> np.uint64(21 * i)) & np.uint64(width - 1)).astype(np.int64) for i in range(PROBES)]


def _slices(doc: np.ndarray, terms: np.ndarray, times: np.ndarray, docs: int, width: int) -> np.ndarray:
    flags = np.zeros((width, docs), bool)
    for level in LEVELS:
        has = times >= level
        for bit in _bits(terms[has], level, width):
            flags[bit, doc[has]] = True
    return np.packbits(flags, axis=1)


def _list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """One row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of the documents (id, text) of some batches."""
    names = ["ids", "docs", "words", "lengths", "cuts", "terms", "times", "width", "slices"]

    def rows(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for row, to, data, bounds in W.pieces(texts, GATHERED_BYTES):
            text, terms, times = _counted(data, bounds)
            entries = np.bincount(text, minlength=to - row)
            length = np.bincount(text, weights=times, minlength=to - row).astype(np.int64)
            first = np.concatenate([[0], np.cumsum(entries)])
            size = np.ceil(np.log2(np.maximum(entries, 1))).astype(int)
            for kind in np.unique(size[entries > 0]):
                alike = np.flatnonzero((size == kind) & (entries > 0))
                for at in range(0, len(alike), GROUP_DOCS):
                    own = alike[at:at + GROUP_DOCS]
                    doc = np.repeat(np.arange(len(own)), entries[own])
                    cuts = np.concatenate([[0], np.cumsum(entries[own])])
                    place = np.arange(len(doc)) - cuts[doc] + first[own][doc]
                    width = min(1 << int(BITS_PER_ENTRY * entries[own].max() - 1).bit_length(), MOST_BITS)
                    slices = _slices(doc, terms[place], times[place], len(own), width)
                    yield pa.record_batch([
                        _list(ids.take(pa.array(row + own))), pa.array([len(own)]), pa.array([length[own].sum()]),
                        _list(length[own].astype(np.int32)), _list(cuts.astype(np.int32)),
                        _list(terms[place].view(np.int64)), _list(times[place].astype(np.int32)),
                        pa.array([width], pa.int32()), pa.array([slices.tobytes()], pa.binary())], names)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(1).nbytes
        if size >= GATHERED_BYTES:
            yield from rows(*_joined(held))
            held, size = [], 0
    if held:
        yield from rows(*_joined(held))


def _joined(batches: list[pa.RecordBatch]) -> list[pa.Array]:
    return [pa.concat_arrays([b.column(i).cast(pa.large_binary()) if i else b.column(i) for b in batches])
            for i in range(2)]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents, stored in the session's work folder: one row per group.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. Texts without
    a term, null ones among them, are in no group. Repeated rows each count.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return materialize(rows.mapInArrow(_grouped, (
        f"ids array<{kind}>, docs long, words long, lengths array<int>, cuts array<int>, terms array<long>, "
        "times array<int>, width int, slices binary")))


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each term (sorted) occurs."""
    known = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch.column(0):
                mine = row.values.to_numpy().view(TERM)
                at = np.searchsorted(terms, mine)
                at[at == len(terms)] = 0
                total += np.bincount(at[terms[at] == mine], minlength=len(terms))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["term", "n"])

    rows = (index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .toArrow())
    counts = np.zeros(len(terms), np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _queries(index: DataFrame, rows: pa.Table, documents: int, words: int) -> Queries:
    query, term, _ = _counted(*W.buffers(rows["text"]))
    terms, place = np.unique(term, return_inverse=True)
    counts = _document_counts(index, terms) if len(terms) else []
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in counts], np.int64)
    cut = np.searchsorted(query, np.arange(len(rows) + 1))
    return Queries(rows["row"].to_numpy(), terms, weights, [place[a:b] for a, b in zip(cut[:-1], cut[1:])],
                   documents, words)


def _share(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by where it occurs so many times; it grows with them."""
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


class _Group:
    """One row of the index, ready to be searched."""

    def __init__(self, batch: pa.RecordBatch, at: int, queries: Queries):
        lengths, self.cuts, terms, self.times = (
            batch.column(name)[at].values.to_numpy().astype(np.int64) for name in ("lengths", "cuts", "terms", "times"))
        self.ids = batch.column("ids")[at].values
        self.terms = terms.view(TERM)
        self.norm = 50 + (50 * lengths * queries.documents) // queries.words
        width = batch.column("width")[at].as_py()
        n = len(self.norm)
        slices = np.frombuffer(batch.column("slices")[at].as_buffer(), np.uint8).reshape(width, -1)
        most = np.maximum.reduceat(self.times, self.cuts[:-1])
        upto = [np.minimum(after - 1, most) for after in LEVELS[1:]] + [most]
        share = np.stack([_share(times, self.norm) for times in upto])
        self.gain = np.diff(share, axis=0, prepend=0).astype(float)
        found = []
        for level in LEVELS:
            a, b, c = (slices[bit] for bit in _bits(queries.terms, level, width))
            found.append(a & b & c)
        self.found = np.stack(found)
        self.n = n

    def bounds(self, own: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per document, a score that a query with these terms cannot exceed."""
        has = np.unpackbits(self.found[:, own], axis=2, count=self.n)
        return ((weights.astype(float) @ has.astype(float)) * self.gain).sum(axis=0)

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents, by a search for each term among those of each document."""
        low = np.repeat(self.cuts[docs][:, None], len(terms), axis=1)
        end = self.cuts[docs + 1][:, None]
        high = np.broadcast_to(end, low.shape).copy()
        while (low < high).any():
            middle = (low + high) // 2
            less = (self.terms[np.minimum(middle, len(self.terms) - 1)] < terms) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(self.terms) - 1)
        times = np.where((low < end) & (self.terms[at] == terms), self.times[at], 0)
        return (weights * _share(times, self.norm[docs][:, None])).sum(axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal scores by ascending id, null ids first."""
    empty = np.array([x is None for x in ids], bool)
    order = sorted(range(len(scores)), key=lambda i: (-scores[i], not empty[i], 0 if empty[i] else ids[i]))[:k]
    return scores[order], ids[order]


def _searcher(known, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = known.value
        best = [(np.zeros(0, np.int64), np.zeros(0, object)) for _ in queries.own]
        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field("ids").type.value_type
            for i in range(len(batch)):
                group = _Group(batch, i, queries)
                for q, own in enumerate(queries.own):
                    if len(own):
                        best[q] = _improved(best[q], group, queries.terms[own], own, queries.weights[own], k)
        query = np.repeat(queries.rows, [len(s) for s, _ in best])
        yield pa.record_batch([pa.array(query, pa.int64()),
                               pa.array([x for _, ids in best for x in ids], kind),
                               pa.array([int(x) for s, _ in best for x in s], pa.int64())], ["row", "id", "score"])
    return run


def _improved(best: tuple, group: _Group, terms: np.ndarray, own: np.ndarray, weights: np.ndarray, k: int) -> tuple:
    """The best documents so far and of one more group."""
    bound = group.bounds(own, weights)

    def bar() -> int:
        return max(int(best[0][-1]) if len(best[0]) == k else 1, 1)

    left = np.flatnonzero(bound >= bar())
    left = left[np.argsort(-bound[left], kind="stable")]
    size = STEP
    while len(left):
        scores = group.scores(left[:size], terms, weights)
        good = scores >= bar()
        if good.any():
            ids = np.array(group.ids.take(pa.array(left[:size][good])).to_pylist() + [None], object)[:-1]
            best = _best(np.concatenate([best[0], scores[good]]), np.concatenate([best[1], ids]), k)
        left = left[size:]
        left = left[bound[left] >= bar()]
        size *= 2
    return best


def search(index: DataFrame, queries: DataFrame, k: int = 50, text_col: str = "text") -> DataFrame:
    """The columns of ``queries`` with rank, id and score of the ``k`` best documents of every row.

    With N documents that have a term, L terms in them, and a document of n terms, its norm m is
    50 + (50 n N) div L. A query term that df documents have weighs floor(1000 ln((2N + 2) / (2df + 1))); the
    score sums weight * ((10^9 tf) div (1000 tf + 20 m)) over the distinct terms, tf being their occurrences.
    Only scores above 0 count. Equal scores go by ascending id, null first; rows that repeat an id are ranked
    each. A query without a term, or null, has no rows, nor has any query of an empty index. Repeated queries
    are answered each. Queries are taken in blocks of at most QUERY_BYTES of text (or one query).
    """
    spark = index.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    totals = index.agg(F.sum("docs"), F.sum("words")).first()
    asked = materialize(queries.select(F.struct(*[queries[c] for c in queries.columns]).alias("query"),
                                       queries[text_col].alias("text"), F.monotonically_increasing_id().alias("row")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // (QUERY_BYTES // 2)) if totals[0] else 0
    kind = index.schema["ids"].dataType.elementType.simpleString()
    found = spark.createDataFrame([], f"row long, id {kind}, score long")
    for part in range(parts):
        rows = asked.where((F.pmod(F.xxhash64("row"), F.lit(parts)) == part) & F.col("text").isNotNull())
        block = _queries(index, rows.select("row", "text").toArrow(), *totals)
        found = found.union(index.select("ids", "lengths", "cuts", "terms", "times", "width", "slices").mapInArrow(
            _searcher(spark.sparkContext.broadcast(block), k), found.schema))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("row", "query"), "row").select("query.*", "rank", "id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    found = search(index, spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
