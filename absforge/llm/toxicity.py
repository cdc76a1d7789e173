"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

A linear model over hashed words and word beginnings is trained with the non-negative risk estimator for
positive and unlabelled data: unlabelled text holds toxic documents too, in the share the class prior
states, so their part is subtracted from the risk of calling unlabelled text harmless. Where that
difference falls below zero the model is fitting single documents, and the step is undone instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.llm import words as W
from absforge.llm.sampling import sample_by_group
from absforge.session import ship_package

BITS = 20
# Bytes of a word's beginning that count as features beside the whole word.
STEMS = (5, 6, 7)
# Bounds of the samples the classifier is fitted on.
POSITIVE_DOCS = 3000
UNLABELLED_DOCS = 9000
# A feature is used if it occurs so many times as often in confirmed toxic documents as in unlabelled text.
# Text that is no evidence thus adds no noise.
LEAST_RATIO = 3
# A feature of so many confirmed toxic documents counts half; rarer ones less, as they may be there by chance.
HALF_TRUST = 6
EPOCHS = 250
BATCHES = 2
RATE = 0.05
DECAY = 1e-4


class Classifier(NamedTuple):
    weights: np.ndarray  # per feature
    bias: float


def features(found: W.Words, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every distinct feature of each text."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    hashes, own = [found.hash], [text]
    for size in STEMS:
        long = np.flatnonzero(found.end - found.start >= size)
        stem = np.zeros(len(long), np.uint64)
        for i in range(size):
            stem = stem * np.uint64(W.BYTE_BASE) + folded[found.start[long] + i].astype(np.uint64) + np.uint64(1)
        hashes.append(W.mixed(stem + np.uint64(size)))
        own.append(text[long])
    key = (np.concatenate(own).astype(np.int64) << BITS) | (
        np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)
    key = np.unique(key)
    return key >> BITS, key & ((1 << BITS) - 1)


def _text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for row, to, data, bounds in W.pieces(column):
        yield row, to, *features(W.words(data, bounds, W.ALPHANUMERIC, W.LOWER), W.LOWER[data])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _sums(weights: np.ndarray, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, weights=weights[feature], minlength=n)


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 7) -> Classifier:
    """A classifier from the features of confirmed and of unlabelled documents.

    ``prior`` is the share of toxic documents among the unlabelled ones.
    """
    size = 1 << BITS
    if not positive or not unlabelled:
        return Classifier(np.zeros(size, np.float32), -10.0 if not positive else 10.0)
    toxic, common = (np.bincount(np.concatenate(x), minlength=size) for x in (positive, unlabelled))
    seen = (toxic > 0) & (toxic / len(positive) >= LEAST_RATIO * (common + 1) / len(unlabelled))
    used = np.flatnonzero(seen)
    trust = toxic[used] ** 2 / (toxic[used] ** 2 + HALF_TRUST ** 2)
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    docs = [place[x[seen[x]]] for x in positive + unlabelled]
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(len(used)), np.log(prior / (1 - prior))
    moments = np.zeros((2, len(used) + 1))
    step = 0
    for _ in range(EPOCHS):
        some = np.array_split(rng.permutation(len(positive)), BATCHES)
        rest = np.array_split(rng.permutation(len(unlabelled)) + len(positive), BATCHES)
        for p, u in zip(some, rest):
            if not len(p) or not len(u):
                continue
            batch = np.concatenate([p, u])
            text = np.repeat(np.arange(len(batch)), [len(docs[i]) for i in batch])
            feature = np.concatenate([docs[i] for i in batch])
            chance = _sigmoid(_sums(weights * trust, text, feature, len(batch)) + bias)
            mine, other = chance[:len(p)], chance[len(p):]
            # Logistic losses: of positives called harmless, and of both called toxic.
            harmless = -np.log(1 - other + 1e-12).mean() - prior * -np.log(1 - mine + 1e-12).mean()
            slope = np.concatenate([-prior * mine / len(p), other / len(u)])
            if harmless < 0:
                slope = -slope
            else:
                slope[:len(p)] += prior * (mine - 1) / len(p)
            pull = np.bincount(feature, weights=slope[text], minlength=len(used)) * trust
            gradient = np.append(pull + DECAY * weights, slope.sum())
            step += 1
            moments[0] += 0.1 * (gradient - moments[0])
            moments[1] += 0.001 * (gradient ** 2 - moments[1])
            move = RATE * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
            weights -= move[:-1]
            bias -= move[-1]
    full = np.zeros(size, np.float32)
    full[used] = weights * trust
    return Classifier(full, float(bias))


def fit(docs: DataFrame, confirmed: DataFrame, prior: float, text_col: str = "text",
        id_col: str = "doc_id") -> Classifier:
    """A classifier from ``docs``, of which those with an id in ``confirmed`` (id) are known to be toxic.

    At most POSITIVE_DOCS and UNLABELLED_DOCS whole texts are used; the latter are drawn from all documents.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    known = confirmed.select(F.col("id").alias("known")).distinct()
    marked = rows.select("id").join(known, F.col("id") == F.col("known"), "left_semi").distinct()
    picked = (sample_by_group(rows.join(marked, "id", "left_semi"), F.lit(1), POSITIVE_DOCS)
              .union(sample_by_group(rows, F.lit(0), UNLABELLED_DOCS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, text, feature in _text_features(batch.column(1)):
                cut = np.searchsorted(text, np.arange(to - row + 1)).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(row, to - row), pa.ListArray.from_arrays(
                    pa.array(cut), pa.array(feature.astype(np.int32)))], ["toxic", "features"])

    table = picked.select("group", "text").mapInArrow(run, "toxic int, features array<int>").toArrow()
    lists = [x.values.to_numpy() for x in table["features"]]
    toxic = table["toxic"].to_numpy()
    order = sorted(range(len(lists)), key=lambda i: lists[i].tobytes())  # the same model whatever the order
    return train([lists[i] for i in order if toxic[i]], [lists[i] for i in order if not toxic[i]], prior)


def with_toxicity(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every document: the probability that it is toxic, from 0 to 1.

    Null and empty texts are scored by the bias alone.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            for row, to, text, feature in _text_features(batch.column(1)):
                score = _sigmoid(_sums(model.weights, text, feature, to - row) + model.bias)
                yield pa.record_batch([batch.column(0).slice(row, to - row), pa.array(score)], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the toxic labels outside the held-out fifth.

    The class prior is the share of toxic labels among these, held between 0.001 and 0.999.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out & F.col("toxic").isNotNull())
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = labels.where("toxic = 1").select(F.col("doc_id").alias("id"))
    model = fit(docs.where(~held_out), confirmed, min(max(share, 0.001), 0.999))
    return with_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
