"""The dataset as token ids and count vectors, with every token recoverable.

Ids below the vocabulary's size are those of the vocabulary. The four structure markers that it leaves out
follow, and then the tokens an article has that are in neither, numbered by their place in the article's own
list. The vocabulary, whose size the cap bounds, is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from absforge.functions.text import SEC_END, SEC_START, SENT_END, SENT_START
from absforge.operators import vocab as vc
from absforge.plans import build as bd
from absforge.session import ship_package

# In the order of their ids.
MARKERS = (SENT_START, SENT_END, SEC_START, SEC_END)
SCHEMA = ("path string, split string, article_ids array<int>, abstract_ids array<int>, unknown array<string>, "
          "vector_ids array<int>, vector_counts array<long>")


def encoded(tokens: pa.Array, known: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Ids of tokens, and the list of those that ``known`` lacks, in the order they first occur."""
    found = pc.index_in(tokens, value_set=known)
    ids = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int32)
    other = tokens.filter(found.is_null()).dictionary_encode()
    ids[ids < 0] = len(known) + other.indices.to_numpy()
    return ids, other.dictionary


def encode_articles(dataset: DataFrame, vocab: DataFrame) -> DataFrame:
    """(path, split, article_ids, abstract_ids, unknown, vector_ids, vector_counts) of processed articles.

    ``unknown`` lists an article's tokens outside vocabulary and markers, full text before abstract. The vector
    holds the vocabulary ids in either text, ascending, and how often each occurs in both.
    """
    spark = dataset.sparkSession
    ship_package(spark)
    table = vocab.select("token_id", "token").toArrow().sort_by("token_id")
    size = len(table)
    shared = spark.sparkContext.broadcast(pa.array([*table["token"].to_pylist(), *MARKERS], pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            texts = [pc.utf8_split_whitespace(batch.column(i).cast(pa.string())) for i in (2, 3)]
            for path, split, article, abstract in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *texts):
                parts = [t.values.filter(pc.not_equal(t.values, "")) if t.is_valid else pa.array([], pa.string())
                         for t in (article, abstract)]
                ids, unknown = encoded(pa.concat_arrays(parts), known)
                vector, counts = np.unique(ids[ids < size], return_counts=True)
                rows.append((path, split, ids[:len(parts[0])], ids[len(parts[0]):], unknown.to_pylist(), vector, counts))
            kinds = [pa.string(), pa.string(), *(pa.list_(t) for t in (pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int64()))]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[str(i) for i in range(7)])

    return dataset.select("path", "split", "processed_full_text", "processed_abstract").mapInArrow(run, SCHEMA)


def encode_dataset(dataset: DataFrame, out: str, cap: int = vc.DEFAULT_CAP) -> str:
    """Write the encoded articles of each split, and their vocabulary, as a new version below ``out``.

    ``dataset`` is a staged table of processed articles with their split; its training articles make the
    vocabulary. Returns the version's folder name.
    """
    version = bd.new_version()
    target = f"{out.rstrip('/')}/{version}"
    vocab = bd.stored(vc.build_vocab(bd.materialize(vc.count_tokens(dataset)), cap), f"{target}/vocabulary")
    bd.write_vocab(vocab, target)
    encode_articles(dataset, vocab).write.partitionBy("split").parquet(f"{target}/encoded")
    bd.publish(out, version)
    return version


def read_encoded(spark: SparkSession, out: str) -> DataFrame:
    """The encoded articles of the current version below ``out``."""
    return spark.read.schema(SCHEMA).parquet(f"{bd.current(out)}/encoded").select(
        "path", "split", "article_ids", "abstract_ids", "unknown", "vector_ids", "vector_counts")
