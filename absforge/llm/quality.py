"""Quality rules: counts of words, symbols and repetition, and a classifier learned from labelled documents.

The classifier is a logistic regression over hashed n-grams: single words, pairs of words and three
characters in a row. A text is the mean over its n-grams, so its length alone says nothing. Part of the
labelled sample is kept back to turn the classifier's output into a probability, which is then held
against a fixed threshold. Upper and lower case are told apart, since shouting is a sign of poor text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absforge.llm import words as W
from absforge.session import ship_package

BITS = 18
CHARACTERS = 3
# Bounds of the labelled sample for each of the two labels: documents, and characters in all of them. Up to 1000
# documents, Spark ranks them within each task first, so few ids meet in one place.
DOCS_PER_LABEL = 1000
CHARS_PER_LABEL = 8_000_000
# Every so many-th sampled document calibrates the probability and is not trained on.
CALIBRATION = 4
STEPS = 150
RATE = 2.0
DECAY = 1e-6

# The fixed thresholds: fewest words, largest share (per cent) of words in repeated windows, and the least
# probability of good quality. The last is low because dropping a good text costs more than keeping a poor one.
LEAST_WORDS = 50
MOST_REPEATED = 50
LEAST_QUALITY = 0.3

REPEAT_WINDOW = 3
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Classifier(NamedTuple):
    weights: np.ndarray  # per n-gram bucket
    slope: float         # of the log-odds over the mean weight
    offset: float


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each of the bounds."""
    return np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(flags, dtype=np.int64)])[bounds])


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return W.mixed(hashes + text.astype(np.uint64) * np.uint64(W.BYTE_BASE))


def _repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    n = len(bounds) - 1
    if not len(data):
        return np.zeros(n, np.int64)
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(bounds[:-1], breaks + 1)
    start = start[start < len(data)]
    text = np.searchsorted(bounds, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(data)), bounds[text + 1])
    end = end - (data[end - 1] == 10)
    inside = np.concatenate([np.zeros(1, np.int64), np.cumsum(W.SPACED[data], dtype=np.int64)])
    filled = inside[end] > inside[start]
    start, end, text = start[filled], end[filled], text[filled]
    _, first = np.unique(_own(W.span_hashes(data, start, end, W.BYTE_BASE), text), return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def _repeated_words(found: W.Words, text: np.ndarray) -> np.ndarray:
    """Per text, the words in windows of three words that the text has twice or more."""
    n = len(found.first) - 1
    windows = W.window_hashes(found.hash, REPEAT_WINDOW)
    at = np.flatnonzero(text[:len(windows)] == text[REPEAT_WINDOW - 1:])
    _, which, often = np.unique(_own(windows[at], text[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(text), bool)
    for i in range(REPEAT_WINDOW):
        covered[at[often[which] > 1] + i] = True
    return np.bincount(text[covered], minlength=n)


def counts(data: np.ndarray, bounds: np.ndarray, found: W.Words, text: np.ndarray) -> list[np.ndarray]:
    """The columns named in COUNTS for the texts data[bounds[i]:bounds[i + 1]]."""
    begins = (data & 0xC0) != 0x80  # first bytes of characters
    return [np.diff(found.first), _per_text(begins & W.SPACED[data], bounds), _per_text(SYMBOLS[data], bounds),
            _repeated_lines(data, bounds), _repeated_words(found, text)]


def features(data: np.ndarray, bounds: np.ndarray, found: W.Words, word_text: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram, as often as it occurs."""
    pairs = W.window_hashes(found.hash, 2)
    paired = word_text[:len(pairs)] == word_text[1:]
    begins = (data & 0xC0) != 0x80
    text = np.repeat(np.arange(len(bounds) - 1), _per_text(begins, bounds))
    edge = np.append(np.flatnonzero(begins), len(data))
    whole = np.flatnonzero(text[:len(text) - CHARACTERS + 1] == text[CHARACTERS - 1:]) if len(text) >= CHARACTERS \
        else np.zeros(0, np.int64)
    runs = W.span_hashes(data, edge[whole], edge[whole + CHARACTERS], W.BYTE_BASE) if len(whole) \
        else np.zeros(0, np.uint64)
    hashes = np.concatenate([found.hash, pairs[paired], runs])
    return (np.concatenate([word_text, word_text[:len(pairs)][paired], text[whole]]),
            (hashes >> np.uint64(64 - BITS)).astype(np.int64))


def _batches(column: pa.Array) -> Iterator[tuple]:
    for row, to, data, bounds in W.pieces(column):
        found = W.words(data, bounds)
        yield row, to, data, bounds, found, np.repeat(np.arange(to - row), np.diff(found.first))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _means(weights: np.ndarray, text: np.ndarray, bucket: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, weights=weights[bucket] * share, minlength=n)


def _calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of a good label over a score, by Newton's method.

    Labels are drawn towards the middle by one case each, so perfect separation gives no certainty.
    """
    n_good, n_poor = good.sum(), (~good).sum()
    wanted = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    at = np.array([0.0, np.log((n_good + 1) / (n_poor + 1))])
    for _ in range(50):
        chance = _sigmoid(x @ at)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (chance - wanted) + 1e-6 * at)
        at -= step / max(1.0, np.abs(step).max() / 5)
    return float(at[0]), float(at[1])


def train(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, odds: float | None = None) -> Classifier:
    """A classifier from (buckets, occurrences) and the label of each text.

    ``odds`` are those of good to poor labels where the texts come from, if other than among the texts.
    Without both labels among the texts every text is held to be like those there are, or good.
    """
    size = 1 << BITS
    if good.all() or not good.any():
        return Classifier(np.zeros(size, np.float32), 0.0, 10.0 if good.all() else -10.0)
    kept_back = np.arange(len(texts)) % CALIBRATION == 0
    if len(set(good[~kept_back])) < 2 or len(set(good[kept_back])) < 2:
        kept_back = np.zeros(len(texts), bool)

    def table(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chosen = [texts[i] for i in rows]
        return (np.repeat(np.arange(len(rows)), [len(b) for b, _ in chosen]),
                np.concatenate([b for b, _ in chosen]).astype(np.int64),
                np.concatenate([c / max(c.sum(), 1) for _, c in chosen]))

    rows = np.flatnonzero(~kept_back)
    text, bucket, share = table(rows)
    wanted = good[rows]
    # Both labels weigh the same in training; calibration brings their shares back.
    weight = np.where(wanted, 0.5 / wanted.sum(), 0.5 / (~wanted).sum())
    used, bucket = np.unique(bucket, return_inverse=True)
    weights, bias = np.zeros(len(used)), 0.0
    moments = np.zeros((2, len(used) + 1))
    for step in range(1, STEPS + 1):
        slope = (_sigmoid(_means(weights, text, bucket, share, len(rows)) + bias) - wanted) * weight
        pull = np.bincount(bucket, weights=slope[text] * share, minlength=len(used)) + DECAY * weights
        gradient = np.append(pull, slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        move = RATE * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-7)
        weights -= move[:-1]
        bias -= move[-1]
    full = np.zeros(size, np.float32)
    full[used] = weights
    test = np.flatnonzero(kept_back) if kept_back.any() else rows
    slope, offset = _calibrated(_means(full, *table(test), len(test)), good[test])
    if odds:
        offset += np.log(odds * (~good[test]).sum() / good[test].sum())
    return Classifier(full, slope, float(offset))


def labelled_sample(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id"
                    ) -> DataFrame:
    """(text, good) of at most DOCS_PER_LABEL documents and CHARS_PER_LABEL characters for each label.

    Documents are taken in the order of a hash of their id; a text that would use up over a tenth of the
    characters is passed over. Only ids and lengths are shuffled; the ids picked are few, so the texts are
    then found by a broadcast join. An id with several labels counts as good if one of them says so.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    known = labels.where("quality is not null").groupBy(labels["doc_id"].alias("id")).agg(
        (F.max("quality") == 1).alias("good"))
    sized = rows.groupBy("id").agg(F.sum(F.length("text")).alias("chars")).join(known, "id")
    order = Window.partitionBy("good").orderBy(F.xxhash64("id"), "id")
    picked = (sized.where(F.col("chars") <= CHARS_PER_LABEL // 10)
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= DOCS_PER_LABEL)
              .withColumn("upto", F.sum("chars").over(order)).where(F.col("upto") <= CHARS_PER_LABEL))
    return rows.join(F.broadcast(picked.select("id", "good")), "id").select("id", "text", "good")


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> Classifier:
    """A classifier from the documents that ``labels`` (doc_id, quality 0 or 1) marks; null labels are ignored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, data, bounds, found, text in _batches(batch.column(0)):
                own, bucket = features(data, bounds, found, text)
                key, often = np.unique(own << BITS | bucket, return_counts=True)
                cut = pa.array(np.searchsorted(key >> BITS, np.arange(to - row + 1)).astype(np.int32))
                yield pa.record_batch([
                    batch.column(1).slice(row, to - row),
                    pa.ListArray.from_arrays(cut, pa.array((key & ((1 << BITS) - 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(cut, pa.array(often.astype(np.int32)))], ["good", "buckets", "often"])

    table = labelled_sample(docs, labels, text_col, id_col).select("text", "good").mapInArrow(
        run, "good boolean, buckets array<int>, often array<int>").toArrow()
    texts = [(b.values.to_numpy(), o.values.to_numpy()) for b, o in zip(table["buckets"], table["often"])]
    good = np.array(table["good"].to_pylist(), bool)
    order = sorted(range(len(texts)), key=lambda i: (texts[i][0].tobytes(), texts[i][1].tobytes(), good[i]))
    n_good, n_poor = labels.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") != 1)).first()
    # The same classifier whatever the order of arrival.
    return train([texts[i] for i in order], good[order], n_good / n_poor if n_good and n_poor else None)


def with_quality(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, counts, quality, base_failed, kept) for every row, whole texts read.

    ``quality`` is the probability of good quality. A text fails the base rules with fewer than LEAST_WORDS
    words or more than MOST_REPEATED per cent of them in repeated windows; it is kept if it passes them and
    its quality is LEAST_QUALITY or more. A null or empty text has no words and fails. Repeated rows and
    rows without an id are all returned; other columns of ``docs`` play no part.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            for row, to, data, bounds, found, text in _batches(batch.column(1)):
                own, bucket = features(data, bounds, found, text)
                total = np.bincount(own, minlength=to - row)
                mean = np.bincount(own, weights=model.weights[bucket], minlength=to - row) / np.maximum(total, 1)
                yield pa.record_batch(
                    [batch.column(0).slice(row, to - row), *map(pa.array, counts(data, bounds, found, text)),
                     pa.array(_sigmoid(model.slope * mean + model.offset))], ["id", *COUNTS, "quality"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {' long, '.join(COUNTS)} long, quality double"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.mapInArrow(run, schema).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_QUALITY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, by a classifier learned from the labels table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", *COUNTS, "base_failed", "kept", "quality")
