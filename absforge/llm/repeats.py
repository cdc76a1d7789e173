"""Long passages that repeat across documents, found by recompression.

Every text is rewritten in rounds that replace neighbouring symbols by one new symbol, starting from its
words. Whether two neighbours merge depends on the two symbols alone, and the name of a pair is a hash
of its parts, so names are global without any exchange: equal passages get equal symbols everywhere but
for a few words at their ends. A run of one symbol never merges; it stays one name throughout. After
``ROUNDS`` rounds a symbol covers up to 8 words, and all but the outer 7 words of a passage are covered
alike wherever it stands.

Each window of ``WINDOW`` words takes the longest symbol of its inner part as its anchor, so equal windows
have equal anchors. Neighbouring windows with one anchor form a stretch, a few for each 50 words. Spark
groups stretches by anchor. An anchor seen in one document only settles its windows at once, and a stretch
equal word for word to that of the smallest id goes whole. Only where stretches differ, at the ends of
repeats, are single windows compared. Copies thus cost a few rows per 50 words however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.llm import words as W
from absforge.session import checkpoint_dir, ship_package

WINDOW = 50
ROUNDS = 3
# Each round can change a passage's outermost symbol: 1 + 2 + 4 words at either end.
EDGE = (1 << ROUNDS) - 1


def cover(found: W.Words) -> np.ndarray:
    """For every word, the symbol that covers it after all rounds; longer symbols compare greater."""
    name = found.hash
    start = np.arange(len(name))
    last = np.zeros(len(name), bool)
    last[found.first[1:][found.first[1:] > found.first[:-1]] - 1] = True
    for step in range(ROUNDS):
        right = (W.mixed(name + np.uint64(step + 1)) >> np.uint64(63)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & ~last[:-1])
        name = name.copy()
        name[pair] = W.mixed(name[pair] * np.uint64(3) + name[pair + 1] + np.uint64(step))
        last[pair] = last[pair + 1]
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, start, last = name[keep], start[keep], last[keep]
    size = np.diff(np.append(start, len(found.hash)))
    return np.repeat((size.astype(np.uint64) << np.uint64(56)) | (name >> np.uint64(8)), size)


def _greatest(values: np.ndarray, width: int) -> np.ndarray:
    """The greatest of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.maximum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.maximum(values[:-rest], values[rest:]) if rest else values


def stretches(found: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, anchor, first window, last window) of each stretch; windows are named by their first word."""
    none = np.zeros(0, np.int64)
    if len(found.hash) < WINDOW:
        return none, none.astype(np.uint64), none, none
    anchor = _greatest(cover(found), WINDOW - 2 * EDGE)[EDGE:len(found.hash) - WINDOW + 1 + EDGE]
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    whole = text[:len(anchor)] == text[WINDOW - 1:]
    at = np.flatnonzero(whole)
    if not len(at):
        return none, none.astype(np.uint64), none, none
    opens = np.append(True, (anchor[at[1:]] != anchor[at[:-1]]) | (at[1:] != at[:-1] + 1))
    first = at[opens]
    final = at[np.append(np.flatnonzero(opens)[1:] - 1, len(at) - 1)]
    return text[first], anchor[first], first, final


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, to, data, bounds in W.pieces(batch.column(2)):
            found = W.words(data, bounds)
            text, anchor, first, final = stretches(found)
            span = W.span_hashes(found.hash, first, final + WINDOW, W.WORD_BASE)
            base = found.first[text]
            own = pa.array(row + text)
            yield pa.record_batch(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array(anchor.view(np.int64)),
                 pa.array(span.view(np.int64)), pa.array((first - base).astype(np.int32)),
                 pa.array((final - base).astype(np.int32))],
                ["row", "id", "anchor", "span", "first", "final"])


def _ranges(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, from, to) of a column of lists of ranges."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    return row, flat.field(0).to_numpy(), flat.field(1).to_numpy()


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the single windows of the stretches in question."""
    for batch in batches:
        batch = batch.filter(batch.column(4).is_valid())
        text, low, high = _ranges(batch.column(4))
        for row, to, data, bounds in W.pieces(batch.column(2)):
            found = W.words(data, bounds)
            mine = (text >= row) & (text < to)
            count = (high - low + 1)[mine]
            own = np.repeat(text[mine], count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[mine], count)
            start = place + found.first[own - row]
            hashes = W.span_hashes(found.hash, start, start + WINDOW, W.WORD_BASE)
            own = pa.array(own)
            yield pa.record_batch([batch.column(0).take(own), batch.column(1).take(own),
                                   pa.array(hashes.view(np.int64)), pa.array(place.astype(np.int32))],
                                  ["row", "id", "window", "first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed words, the digest of the kept ones and the text without the removed ones."""
    for batch in batches:
        text, low, high = _ranges(batch.column(4))
        for row, to, data, bounds in W.pieces(batch.column(2)):
            found = W.words(data, bounds)
            mine = (text >= row) & (text < to)
            covered = np.zeros(len(found.hash) + 1, np.int64)
            base = found.first[text[mine] - row]
            np.add.at(covered, base + low[mine], 1)
            np.add.at(covered, base + high[mine] + WINDOW, -1)
            gone = np.cumsum(covered)[:-1] > 0
            before = np.append(0, np.cumsum(gone))
            removed = before[found.first[1:]] - before[found.first[:-1]]
            kept, digests = [], []
            whole = batch.column(2).slice(row, to - row).cast(pa.large_binary())
            for i, n in enumerate(removed):
                at = slice(found.first[i], found.first[i + 1])
                if n:
                    stay = ~gone[at]
                    opens = np.flatnonzero(stay & ~np.append(False, stay[:-1]))
                    ends = np.flatnonzero(stay & ~np.append(stay[1:], False))
                    starts, stops = found.start[at], found.end[at]
                    value = b" ".join(data[starts[a]:stops[b]].tobytes() for a, b in zip(opens, ends))
                else:
                    value = whole[i].as_py()
                kept.append(value)
                digests.append(hashlib.sha256(b" ".join((value or b"").split())).hexdigest())
            yield pa.record_batch(
                [batch.column(0).slice(row, to - row), batch.column(1).slice(row, to - row),
                 pa.array(np.diff(found.first)), pa.array(removed), pa.array(digests),
                 pa.array(kept, pa.binary()).cast(pa.string()), batch.column(3).slice(row, to - row)],
                ["row", "id", "n_words", "n_removed", "kept_sha256", "kept_text", "rest"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rest: Column | None = None) -> DataFrame:
    """(row, id, n_words, n_removed, kept_sha256, kept_text, rest) for every document.

    A word goes if a window of WINDOW words around it also starts in a document with a smaller id.
    ``kept_text`` is the text as it was if nothing goes; else the kept passages, joined by spaces.
    ``kept_sha256`` is the digest of the kept words joined by single spaces. ``row`` is a hash of id and
    text, ``rest`` any column to carry along. Null and empty texts have no words; a null text stays null. Texts shorter than a window stay whole.
    Rows that share an id never remove each other's words, and a row without an id removes and loses none.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    rest = F.lit(0) if rest is None else rest
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), rest.alias("rest"))
    rows = rows.select(F.xxhash64("id", "text").alias("row"), "id", "text", "rest")
    kind = rows.schema["id"].dataType.simpleString()
    # Stretches and windows are derived twice from the texts, which costs less than storing them.
    found = rows.where("id is not null").mapInArrow(
        _list_stretches, f"row long, id {kind}, anchor long, span long, first int, final int")
    anchors = (found.groupBy("anchor")
               .agg(F.min("id").alias("owner"), F.max("id").alias("other"), F.min_by("span", "id").alias("owned"),
                    (F.min("span") != F.max("span")).alias("differ"))
               .where("owner <> other"))
    # A stretch that the smallest id has too goes whole; only others need their windows compared.
    shared = (found.join(anchors, "anchor")
              .withColumn("open", ~((F.col("span") == F.col("owned")) & (F.col("id") > F.col("owner"))))
              .where("not open or differ").select("row", "open", "first", "final").checkpoint())

    def with_ranges(ranges: DataFrame) -> DataFrame:
        """Documents with their ranges of windows; a document has no more ranges than words."""
        listed = ranges.groupBy("row").agg(F.collect_set(F.struct("first", "final")).alias("ranges"))
        return rows.join(listed, "row", "left")

    windows = with_ranges(shared.where("open")).mapInArrow(
        _list_windows, f"row long, id {kind}, window long, first int")
    owners = windows.groupBy("window").agg(F.min("id").alias("owner"))
    single = (windows.join(owners, "window").where("id > owner")
              .select("row", "first", F.col("first").alias("final")))
    gone = shared.where("not open").select("row", "first", "final").union(single)
    return with_ranges(gone).mapInArrow(
        _cut, f"row long, id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string, "
              f"rest {rows.schema['rest'].dataType.simpleString()}")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                length_col: str = "n_chars") -> DataFrame:
    """``docs`` without repeated passages; documents that consist of them go.

    All columns stay as they are but for the text and, where there is one, the column of its length.
    """
    found = remove_repeats(docs, id_col, text_col, F.struct(*[F.lit(0).alias(c) if c == text_col else docs[c] for c in docs.columns]))
    found = found.where("n_removed = 0 or n_removed < n_words")
    changed = {text_col: F.col("kept_text"), length_col: F.when(F.col("n_removed") == 0, F.col(f"rest.`{length_col}`"))
               .otherwise(F.length("kept_text")) if length_col in docs.columns else None}
    return found.select(*[changed.get(c, F.col(f"rest.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier one, and a digest of what is kept."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
