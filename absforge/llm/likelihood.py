"""Log-likelihood of whole documents under a recurrent language model of the corpus.

Every word of the documents to learn from is counted. The network predicts frequent words and the classes
of endings of all others; within a class of endings a word's chance follows its count, so every word has a
chance and counts of the whole corpus enter each score. The network starts from a small sample, is trained
on all documents to learn from in parallel, one pass of each task over its documents, and the tasks'
parameters are averaged by tokens.

The most frequent words are sent to all executors, at most ``FREQUENT`` of them. The counts of all other
words are joined, so the vocabulary may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.llm import recurrent as R
from absforge.llm import words as W
from absforge.llm.sampling import sample_by_group
from absforge.session import checkpoint_dir, ship_package

FREQUENT = 1 << 18
# Documents and passes of the first, common training.
START_DOCS = 400
START_PASSES = 4
START_RATE = 0.01
RATE = 0.003
# Tasks that average parameters before the last average.
AVERAGES = 8
# The hash that stands for the end of a text.
END = 0

# Full stops and commas have their own ending class; other last bytes share the rest.
ENDING = np.arange(256) % (R.ENDINGS - 2) + 2
ENDING[ord(".")], ENDING[ord(",")] = 0, 1


class Vocabulary(NamedTuple):
    words: np.ndarray   # sorted hashes of the frequent words
    counts: np.ndarray  # their counts
    units: np.ndarray   # their unit in the network, -1 for those known by their ending only
    totals: np.ndarray  # per ending: summed count plus one of all words known by it, unseen words as one


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, endings, first token of each text); every text ends with END."""
    hashes, endings, sizes = [], [], []
    for _, _, data, bounds in W.pieces(column):
        found = W.words(data, bounds, W.SPACED, W.LOWER)
        hashes.append(np.insert(found.hash, found.first[1:], np.uint64(END)))
        # Lower-cased like the hash, so that equal words have equal endings.
        endings.append(np.insert(ENDING[W.LOWER[data[found.end - 1]]].astype(np.int16), found.first[1:], 0))
        sizes.append(np.diff(found.first) + 1)
    if not sizes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int16), np.zeros(1, np.int64)
    return np.concatenate(hashes), np.concatenate(endings), np.append(0, np.cumsum(np.concatenate(sizes)))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, ending, n): how often each word occurs in all texts, words named by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, _ = _tokens(batch.column(0))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)),
                                   pa.array(n)], ["word", "ending", "n"])

    return (docs.select(docs[text_col].alias("text")).mapInArrow(run, "word long, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words, found from a histogram of counts, and the totals of all others."""
    level = F.floor(F.log2("n") * 16)
    histogram = {r.level: r.words for r in counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words")).collect()}
    least, total = max(histogram, default=0) + 1, 0
    for i in sorted(histogram, reverse=True):
        total += histogram[i]
        if total > FREQUENT:
            break
        least = i
    table = counts.where(level >= least).toArrow()
    word, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    ending = table["ending"].to_numpy()
    order = np.lexsort((word, -n, word != END))[:R.WORDS]  # END is the first unit
    units = np.full(len(word), -1)
    units[order] = np.arange(len(order))
    totals = np.ones(R.ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("total")).collect():
        totals[r.ending] += r.total
    np.subtract.at(totals, ending[order], n[order] + 1)
    by_word = np.argsort(word)
    return Vocabulary(word[by_word], n[by_word], units[by_word], totals)


def _units(known: Vocabulary, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(unit of each token, its row among the frequent words or -1)."""
    if not len(known.words):
        return np.where(hashes == END, R.END, R.WORDS + endings), np.full(len(hashes), -1)
    row = np.minimum(np.searchsorted(known.words, hashes), len(known.words) - 1)
    row = np.where(known.words[row] == hashes, row, -1)
    unit = np.where(row >= 0, known.units[row], -1)
    return np.where(unit >= 0, unit, np.where(hashes == END, R.END, R.WORDS + endings)), row


def train(docs: DataFrame, known: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Parameters of the network, trained on every text."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sample = sample_by_group(rows, F.lit(0), START_DOCS).select("text").toArrow()["text"].combine_chunks()
    sample = sample.take(pa.compute.sort_indices(sample))
    hashes, endings, first = _tokens(sample)
    units, _ = _units(known, hashes, endings)
    start = R.Trainer(R.initial(np.bincount(units, minlength=R.UNITS)), START_RATE)
    for _ in range(START_PASSES):
        start.learn(units, first)
    sent = docs.sparkSession.sparkContext.broadcast((known, start.flat))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = sent.value
        trainer = R.Trainer(flat, RATE)
        for batch in batches:
            hashes, endings, first = _tokens(batch.column(0))
            trainer.learn(_units(known, hashes, endings)[0], first)
        if trainer.tokens:
            yield _parameters(trainer.tokens, trainer.flat)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, flat = _average(batches)
        if total:
            yield _parameters(total, flat)

    schema = "tokens long, parameters binary"
    parts = (rows.select("text").mapInArrow(learn, schema).repartition(AVERAGES).mapInArrow(average, schema)
             .toArrow().to_batches())
    total, flat = _average(parts)
    return flat if total else start.flat


def _parameters(tokens: int, flat: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([tokens]), pa.array([flat.astype(np.float32).tobytes()], pa.binary())],
                           ["tokens", "parameters"])


def _average(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    total, flat = 0, np.zeros(R.SIZE)
    for batch in batches:
        for tokens, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total += tokens
            flat += tokens * np.frombuffer(part, np.float32).astype(np.float64)
    return total, (flat / max(total, 1)).astype(np.float32)


def score_documents(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    A text is its words and one end, so null and empty texts have one token. ``score`` is the model's
    log10 probability of the whole text, ``base_score`` that of independent words with one added to each
    count. ``n_known`` counts tokens that ``learn_from`` has. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    counts = count_words(learn_from, text_col).checkpoint()
    total, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = vocabulary(counts)
    sent = spark.sparkContext.broadcast((known, train(learn_from, known, id_col, text_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = sent.value
        for batch in batches:
            hashes, endings, first = _tokens(batch.column(1))
            unit, row = _units(known, hashes, endings)
            frequent = row >= 0
            # log10(count + 1) of the frequent words; the others follow from the join.
            counted = np.zeros(len(hashes))
            counted[frequent] = np.log10(known.counts[row[frequent]] + 1.0)
            by_ending = unit >= R.WORDS
            within = np.where(by_ending, counted, 0)
            within[by_ending] -= np.log10(known.totals[unit[by_ending] - R.WORDS])
            sums = [np.diff(np.append(0, np.cumsum(x))[first]) for x in (counted, within, frequent)]
            rare = np.flatnonzero(~frequent)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)),
                                             pa.array(hashes[rare].view(np.int64)))
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(first)), pa.array(sums[2]), pa.array(sums[0]),
                 pa.array(R.log_likelihood(flat, unit, first) / np.log(10) + sums[1]), lists],
                ["id", "n_tokens", "frequent", "counted", "model", "rare"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, frequent long, "
                                 "counted double, model double, rare array<long>")
    # Numbered after the checkpoint, so that rows keep their numbers.
    found = found.checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = (found.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + logs - F.col("n_tokens") * F.log10(F.lit(float(total + words + 1)))).alias("base_score"),
        (F.col("model") + logs).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of every document, learned from the documents outside the held-out seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_documents(docs, docs.where(~held_out))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
