"""Token counts and the frequency-ranked vocabulary of the training split."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from absforge.functions import text as tx
from absforge.operators.ranking import with_global_rank
from absforge.session import materialize, ship_package

DEFAULT_CAP = 200_000
# Tokens gathered before each counting step of the frequent-token summary.
_SUMMARY_BUFFER = 500_000


def article_tokens(processed: DataFrame, *keep: str) -> DataFrame:
    """One row per white-space token of processed_abstract + ' ' + processed_full_text."""
    both = F.concat_ws(" ", F.col("processed_abstract"), F.col("processed_full_text"))
    return processed.select(*keep, F.explode(tx.split_tokens(both)).alias("token"))


def count_tokens(dataset: DataFrame, split: str | None = "train") -> DataFrame:
    """(token, freq): occurrences of each token over the articles of ``split`` (all if None).

    A plain hash aggregate: partial counts per task before the shuffle, so frequent tokens
    (markers, 'the') cost one row per task, not one per occurrence.
    """
    rows = dataset if split is None else dataset.where(F.col("split") == split)
    return article_tokens(rows).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))


def token_counts_by_split(dataset: DataFrame) -> DataFrame:
    """(split, token, freq) for every split."""
    return (article_tokens(dataset, "split").groupBy("split", "token")
            .agg(F.count(F.lit(1)).alias("freq")))


def _frequency_band(freq: Column) -> Column:
    """Bands of frequencies, 64 to each doubling: few whatever the counts, and exact for small ones."""
    return F.floor(F.log2(freq.cast("double")) * 64)


def most_frequent(counts: DataFrame, cap: int) -> DataFrame:
    """The tokens of the highest bands of frequencies that together hold ``cap`` tokens or more."""
    bands = counts.groupBy(_frequency_band(F.col("freq")).alias("band")).agg(F.count(F.lit(1)).alias("n"))
    total = 0
    for row in sorted(bands.collect(), reverse=True):
        total += row.n
        if total >= cap:
            return counts.where(_frequency_band(F.col("freq")) >= row.band)
    return counts


def build_vocab(counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """(token, freq, token_id): the ``cap`` most frequent tokens (ties by code point), minus the
    sentence and section markers, numbered from 0 in that order.

    ``counts`` is read twice, so pass a staged table: once to find the frequency that about ``cap`` tokens
    reach, then to rank those alone. The rank is exact and distributed (range partitioning). At most four
    markers are removed, so a token's id is its rank minus the number of removed markers ranked before it:
    their (at most four) ranks are read on the driver and the renumbering stays a distributed projection.
    """
    ranked = with_global_rank(most_frequent(counts, cap), [F.col("freq").desc(), F.col("token").asc()], "_rank")
    capped = ranked.where(F.col("_rank") < cap)
    is_marker = F.col("token").isin(*tx.VOCAB_DROPPED_MARKERS)
    marker_ranks = [r["_rank"] for r in capped.where(is_marker).select("_rank").collect()]
    shift = F.lit(0).cast("long")
    for r in marker_ranks:
        shift = shift + (F.col("_rank") > F.lit(r)).cast("long")
    return capped.where(~is_marker).select("token", "freq",
                                           (F.col("_rank") - shift).cast("long").alias("token_id"))


def top_tokens(counts: DataFrame, k: int = 100) -> DataFrame:
    """(rank, token, freq) of the ``k`` most frequent tokens, 1-based, ties by token."""
    top = counts.orderBy(F.col("freq").desc(), F.col("token").asc()).limit(k)
    order = Window.orderBy(F.col("freq").desc(), F.col("token").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "token", "freq")


def _misra_gries(capacity: int):
    """Per-partition frequent-items summary holding at most ``capacity`` counters.

    Each Arrow batch is counted with pandas, merged into the summary, and when the summary
    exceeds ``capacity`` the (capacity+1)-th largest count is subtracted from all counters.
    Underestimates a count by at most (tokens seen) / (capacity + 1).
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd
        summary = pd.Series(dtype="int64")
        seen = 0
        pending: list[pa.Array] = []
        buffered = 0

        def fold(summary: pd.Series) -> pd.Series:
            tokens = pa.concat_arrays(pending).to_pandas()
            summary = summary.add(tokens.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
            return summary

        for batch in batches:
            column = batch.column("token")
            seen += len(column)
            pending.append(column)
            buffered += len(column)
            if buffered >= _SUMMARY_BUFFER:        # count in large, bounded steps
                summary = fold(summary)
                pending, buffered = [], 0
        if pending:
            summary = fold(summary)
        yield pa.RecordBatch.from_pydict({
            "token": list(summary.index) + [None],
            "est": list(summary.values.astype("int64")) + [0],
            "seen": [0] * len(summary) + [seen]})
    return summarize


def approx_token_counts(dataset: DataFrame, support: float = 1e-4,
                        split: str = "train") -> DataFrame:
    """(token, est_freq) for the frequent tokens, in bounded memory per task.

    Reports every token with freq >= support*T and none below (support - e)*T, e = support/10,
    with est_freq within e*T of the exact count (T: total tokens).
    """
    error = support / 10
    capacity = int(1 / error) + 1
    tokens = article_tokens(dataset.where(F.col("split") == split))
    ship_package(dataset.sparkSession)
    summaries = materialize(
        tokens.mapInArrow(_misra_gries(capacity), "token string, est long, seen long"))
    total = summaries.agg(F.sum("seen").alias("total")).withColumn("_one", F.lit(1))
    merged = (summaries.where(F.col("token").isNotNull()).groupBy("token")
              .agg(F.sum("est").alias("est_freq")).withColumn("_one", F.lit(1)))
    return (merged.join(F.broadcast(total), "_one")
            .where(F.col("est_freq") >= F.lit(support - error) * F.col("total"))
            .select("token", "est_freq"))
