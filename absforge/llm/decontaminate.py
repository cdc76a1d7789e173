"""Benchmark passages inside documents: a prefix-filtered join of word windows.

An item's window is ``WINDOW`` consecutive words, or the whole item if it is shorter. A window occurs in
a document only if all its shingles (two consecutive words) do, so it is enough to look where its
rarest shingle occurs: shingles are ordered by their number of occurrences in all documents, and the
necessary prefix of a window is the first of that order. Where a document holds that shingle, its
position fixes where the window would start; starts before the text or ends beyond it are discarded,
and the rest are compared word by word.

Benchmark windows are handled in blocks of bounded size, each sent to all executors and searched in all
documents, so documents are never shuffled and the benchmark may have any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.llm import words as W
from absforge.session import checkpoint_dir, ship_package

WINDOW = 10
# Bytes of item texts in a block: the bound of what is broadcast at once.
BLOCK_BYTES = 8 << 20


class Block(NamedTuple):
    """Windows of some items, ordered by the shingle they are looked up by."""

    key: np.ndarray     # rarest shingle of the window
    offset: np.ndarray  # its position in the window
    size: np.ndarray    # words in the window
    words: np.ndarray   # word hashes, WINDOW to a row, unused ones zero
    item: np.ndarray    # rows in ``ids`` of the items that have it
    ids: pa.Array
    owners: np.ndarray | None = None  # where each window's rows begin in ``item``


def _words(data: np.ndarray, bounds: np.ndarray) -> W.Words:
    return W.words(data, bounds, W.ALPHANUMERIC, W.LOWER)


def _shingles(found: W.Words) -> np.ndarray:
    """A hash of every word and its successor; the last word of a text stands alone."""
    after = np.append(found.hash[1:], np.uint64(0))
    last = found.first[1:][found.first[1:] > found.first[:-1]] - 1
    after[last] = 0
    return W.mixed(found.hash * np.uint64(3) + after)


def _windows(ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, Block]:
    """Shingles of every window (unused ones zero) and the windows, not yet keyed."""
    found = _words(*W.buffers(texts))
    shingles = _shingles(found)
    counts = np.diff(found.first)
    windows = np.where(counts > 0, np.maximum(counts - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), windows)
    start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + found.first[:-1][item]
    size = np.minimum(counts[item], WINDOW)
    place = np.arange(WINDOW)
    at = np.minimum(start[:, None] + place, max(len(found.hash) - 1, 0))
    used = place < size[:, None]
    # A window's shingles lie inside it; an item of one word is looked up by that word.
    inner = place < np.maximum(size - 1, 1)[:, None]
    none = np.zeros(0, np.int64)
    hashes = found.hash[at] * used if len(item) else np.zeros((0, WINDOW), np.uint64)
    keys = shingles[at] * inner if len(item) else np.zeros((0, WINDOW), np.uint64)
    # One word alone is a shingle of its own kind, as any word may follow it in a document.
    single = size == 1
    keys[single, 0] = W.mixed(hashes[single, 0])
    return keys, Block(none, none, size, hashes, item, ids)


def _lookup_keys(found: W.Words, singles: bool) -> list[np.ndarray]:
    """What a document's positions are looked up by."""
    return [_shingles(found), *([W.mixed(found.hash)] if singles else [])]


def _shingle_counts(docs: DataFrame, text_col: str, keys: np.ndarray, singles: bool) -> np.ndarray:
    """Occurrences of each key (sorted) in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = known.value
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            for _, _, data, bounds in W.pieces(batch.column(0)):
                for mine in _lookup_keys(_words(data, bounds), singles):
                    at = np.searchsorted(keys, mine)
                    at[at == len(keys)] = 0
                    total += np.bincount(at[keys[at] == mine], minlength=len(keys))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["key", "n"])

    rows = (docs.select(docs[text_col].alias("text")).mapInArrow(run, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(keys), np.int64)
    counts[rows["key"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _merged(block: Block) -> Block:
    """Equal windows as one, with all their items; the order of the others stays."""
    row = np.ascontiguousarray(np.column_stack([block.words, block.size.astype(np.uint64)]))
    same = row.view(np.dtype((np.void, row.dtype.itemsize * row.shape[1]))).ravel()
    _, at, window = np.unique(same, return_index=True, return_inverse=True)
    order = np.argsort(at)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pairs = np.unique(np.stack([place[window], block.item]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
    at = at[order]
    return Block(*(x[at] if len(x) else x for x in block[:4]), pairs[1], block.ids,
                 np.searchsorted(pairs[0], np.arange(len(at) + 1)))


def _keyed(docs: DataFrame, text_col: str, ids: pa.Array, texts: pa.Array) -> Block:
    """The windows of a block of items, each keyed by the shingle that is rarest in the documents."""
    keys, block = _windows(ids, texts)
    known = np.unique(keys[keys != 0])
    if not len(known):
        return _merged(block._replace(key=np.zeros(0, np.uint64), offset=np.zeros(0, np.int64)))
    counts = _shingle_counts(docs, text_col, known, bool((block.size == 1).any()))
    rarity = np.where(keys == 0, np.iinfo(np.int64).max, counts[np.searchsorted(known, keys).clip(0, len(known) - 1)])
    offset = rarity.argmin(axis=1)
    key = keys[np.arange(len(keys)), offset]
    order = np.argsort(key, kind="stable")
    return _merged(Block(key[order], offset[order], *(x[order] for x in block[2:5]), ids))


def blocks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text") -> Iterator[Block]:
    """Keyed windows of all benchmark items, at most BLOCK_BYTES of item texts (or one item) at a time."""
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    items = (benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].alias("text"))
             .where("text is not null").withColumn("size", F.octet_length("text")))
    total = items.agg(F.sum("size")).first()[0] or 0
    parts = -(-total // (BLOCK_BYTES // 2))
    if parts > 1:
        items = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts))).checkpoint()
    for part in range(parts):
        rows = (items.where(F.col("part") == part) if parts > 1 else items).select("item", "text").toArrow()
        yield _keyed(docs, text_col, rows["item"].combine_chunks(), rows["text"].combine_chunks())


def occurrences(found: W.Words, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, size, window) wherever a window of the block occurs in the texts."""
    starts, which = [], []
    doc_end = np.repeat(found.first[1:], np.diff(found.first))
    doc_start = np.repeat(found.first[:-1], np.diff(found.first))
    for mine in _lookup_keys(found, bool((block.size == 1).any())) if len(block.key) else []:
        low = np.searchsorted(block.key, mine)
        hit = np.flatnonzero(block.key[np.minimum(low, len(block.key) - 1)] == mine)
        low, high = low[hit], np.searchsorted(block.key, mine[hit], "right")
        many = high - low
        window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        place = np.repeat(hit, many)
        start = place - block.offset[window]
        fits = (start >= doc_start[place]) & (start + block.size[window] <= doc_end[place])
        start, window = start[fits], window[fits]
        same = np.ones(len(start), bool)
        for i in range(WINDOW):
            used = i < block.size[window]
            same &= ~used | (found.hash[np.minimum(start + i, len(found.hash) - 1)] == block.words[window, i])
        starts.append(start[same])
        which.append(window[same])
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    window = np.concatenate(which) if which else np.zeros(0, np.int64)
    return start, block.size[window], window


def _searcher(block: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Appends the positions of hit words and the items to (text, id, ...); the last block leaves the text out
    and appends the number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = block.value
        for batch in batches:
            for row, to, data, bounds in W.pieces(batch.column(0)):
                found = _words(data, bounds)
                start, size, which = occurrences(found, windows)
                cover = np.zeros(len(found.hash) + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + size, -1)
                hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
                doc = np.searchsorted(found.first, start, "right") - 1
                doc, which = np.unique(np.stack([doc, which]), axis=1)
                owners = windows.owners[which + 1] - windows.owners[which]
                item = windows.item[np.arange(owners.sum()) + np.repeat(windows.owners[which] - np.cumsum(owners) + owners, owners)]
                pairs = np.unique(np.stack([np.repeat(doc, owners), item]), axis=1)
                hits = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(hit, found.first).astype(np.int32)),
                    pa.array((hit - found.first[np.searchsorted(found.first, hit, "right") - 1]).astype(np.int32)))
                items = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pairs[0], np.arange(to - row + 1)).astype(np.int32)),
                    windows.ids.take(pa.array(pairs[1])))
                before = [c.slice(row, to - row) for c in batch.columns[last:]]
                columns = [*before, hits, items, *([pa.array(np.diff(found.first))] if last else [])]
                yield pa.record_batch(columns, [str(i) for i in range(len(columns))])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, hits, items) for every row of ``docs``, whatever its id.

    ``hits`` lists the positions of words inside an occurrence of a benchmark window, ``items`` the items
    with such windows, once each. Null and empty texts have no words and no hits; so have documents
    when the benchmark is empty. Repeated items with one id count once.
    """
    sc = docs.sparkSession.sparkContext
    found = docs.select(docs[text_col].alias("text"), docs[id_col].alias("id"))
    item = benchmark.schema[item_col].dataType.simpleString()
    columns = ["text string", f"id {found.schema['id'].dataType.simpleString()}"]
    every = list(blocks(docs, benchmark, text_col, item_col, item_text_col))
    if not every:
        kind = pa.string() if item == "string" else pa.int64()
        every = [_merged(_windows(pa.array([], pa.int64()), pa.array([], pa.string()))[1]._replace(ids=pa.array([], kind)))]
    for i, block in enumerate(every):
        last = i == len(every) - 1
        columns += [f"hits{i} array<int>", f"items{i} array<{item}>"]
        found = found.mapInArrow(_searcher(sc.broadcast(block), last),
                                 ", ".join([*columns[1:], "n_words long"] if last else columns))

    def together(name: str) -> Column:
        return F.array_distinct(F.concat(*[F.col(f"{name}{i}") for i in range(len(every))])).alias(name)

    return found.select("id", "n_words", together("hits"), together("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose texts no benchmark window occurs, with all their columns."""
    place = docs.columns.index(text_col)

    def filtered(block: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = block.value
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for row, _, data, bounds in W.pieces(batch.column(place)):
                    found = _words(data, bounds)
                    start, _, _ = occurrences(found, windows)
                    clean[row + np.searchsorted(found.first, start, "right") - 1] = False
                yield batch.filter(pa.array(clean))
        return run

    kept = docs
    for block in blocks(docs, benchmark, text_col, item_col, item_text_col):
        kept = kept.mapInArrow(filtered(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return kept


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
