"""Which parts of an article its abstract draws on, by the pairs of neighbouring words they share.

Both jobs work within an article's row: Spark cuts and tokenizes the sections, and a small Python step per
article counts the pairs, so nothing is shuffled. Only one article of a batch at a time becomes Python objects.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absforge.functions import text as tx
from absforge.operators import extract as ex
from absforge.session import ship_package

_MARKERS = {tx.SEC_START, tx.SEC_END, tx.SENT_START, tx.SENT_END, tx.TITLE_START, tx.TITLE_END}


def _pairs(words: Sequence[str]) -> Iterable[tuple[str, str]]:
    return zip(words, words[1:])


# --------------------------------------------------------------------------- sections

def find_source(abstract: list[str], body: list[str]) -> list[dict]:
    """For each abstract section, the place of the body section that has most of its word pairs, and how many.

    Repeated pairs of the abstract section count each time. The first of equally good sections wins; without a
    shared pair the place is null.
    """
    def words(text: str) -> list[str]:
        return [w for w in text.split() if w not in _MARKERS]

    known = [set(_pairs(words(text))) for text in body]
    found = []
    for text in abstract:
        wanted = Counter(_pairs(words(text)))
        shared = [sum(n for pair, n in wanted.items() if pair in section) for section in known]
        best = max(shared, default=0)
        found.append({"place": shared.index(best) if best else None, "shared": best})
    return found


def _find_sources(abstract: pa.Array, body: pa.Array) -> pa.Array:
    return pa.array([find_source(a.as_py(), b.as_py()) for a, b in zip(abstract, body)],
                    pa.list_(pa.struct([("place", pa.int32()), ("shared", pa.int64())])))


def section_pairs(articles: DataFrame, abbreviations: Sequence[str]) -> DataFrame:
    """(path, split, abstract_section, abstract, body_section, article, shared): each kept abstract section with
    the body section it draws on most.

    ``articles`` has path, split and the kept sections. Both texts are tokenized as if theirs were the only
    section of the article. Without a shared pair of words, body_section and article are null.
    """
    ship_package(articles.sparkSession)

    def tokenized(sections: str, render) -> Column:
        return F.transform(sections, lambda s: F.struct(
            s["section_idx"].alias("section_idx"),
            tx.tokenize(render(F.array(s)), abbreviations, normalized=True).alias("text")))

    rows = articles.select("path", "split",
                           tokenized("abs_sections", lambda s: ex.render_abstract(s, abbreviations)).alias("abstract"),
                           tokenized("body_sections", ex.render_full_text).alias("body"))
    find = F.arrow_udf(_find_sources, "array<struct<place:int,shared:long>>")
    rows = rows.withColumn("found", find(F.col("abstract.text"), F.col("body.text")))

    def pair(section: Column, i: Column) -> Column:
        found = F.get("found", i)
        source = F.get("body", found["place"])
        return F.struct(section["section_idx"].alias("abstract_section"), section["text"].alias("abstract"),
                        source["section_idx"].alias("body_section"), source["text"].alias("article"),
                        found["shared"].alias("shared"))

    return rows.select("path", "split", F.inline(F.transform("abstract", pair)))


# --------------------------------------------------------------------------- sentences

def choose_sentences(abstract: list[str], body: list[str]) -> dict:
    """The body sentences that together match the abstract best, chosen one by one.

    Sentences are words joined by single spaces. A set scores twice the word pairs it shares with the abstract,
    repeats included, over all pairs of both. The sentence that raises the score most is added, the first of
    equally good ones, until none raises it. ``lead_score`` is the score of equally many opening sentences.
    """
    wanted = Counter(pair for s in abstract for pair in _pairs(s.split(" ")))
    number = {pair: i for i, pair in enumerate(wanted)}
    need = np.fromiter(wanted.values(), np.int64, len(wanted))
    size = np.zeros(len(body), np.int64)
    entries = []
    for i, sentence in enumerate(body):
        words = sentence.split(" ")
        size[i] = len(words) - 1
        entries += [(i, number[pair], n) for pair, n in Counter(_pairs(words)).items() if pair in number]
    where, pair, count = np.array(entries, np.int64).reshape(-1, 3).T

    left, open_, chosen = need.copy(), np.ones(len(where), bool), []
    shared, total, score = 0, int(need.sum()), 0.0
    while open_.any():
        # Only sentences that still add a shared pair can raise the score, and fewer do each time.
        gain = np.bincount(where[open_], np.minimum(count, left[pair])[open_], len(body)).astype(np.int64)
        scores = np.where(gain > 0, 2 * (shared + gain) / np.maximum(total + size, 1), 0.0)
        best = int(scores.argmax())
        if scores[best] <= score:
            break
        mine = where == best
        left[pair[mine]] = np.maximum(left[pair[mine]] - count[mine], 0)
        open_ &= ~mine & (left[pair] > 0)
        shared, total, score = shared + int(gain[best]), total + int(size[best]), float(scores[best])
        chosen.append(best)

    lead = where < len(chosen)
    matched = np.minimum(np.bincount(pair[lead], count[lead], len(need)), need).sum()
    pairs = int(need.sum() + size[:len(chosen)].sum())
    return {"chosen": chosen, "score": score, "lead_score": float(2 * matched / pairs) if pairs else 0.0}


def _choose_sentences(abstract: pa.Array, body: pa.Array) -> pa.Array:
    return pa.array([choose_sentences(a.as_py(), b.as_py()) for a, b in zip(abstract, body)],
                    pa.struct([("chosen", pa.list_(pa.int32())), ("score", pa.float64()),
                               ("lead_score", pa.float64())]))


def extractive_oracle(articles: DataFrame, abbreviations: Sequence[str]) -> DataFrame:
    """(path, split, chosen, score, lead_score): how well an article's own sentences can reproduce its abstract.

    ``articles`` has path, split and the kept sections. ``chosen`` numbers the body sentences from 0, in the order
    they were added. Words are runs of letters and numbers in lower case.
    """
    ship_package(articles.sparkSession)

    def words(sentence: Column) -> Column:
        for marker in (tx.TITLE_START, tx.TITLE_END):
            sentence = F.replace(sentence, F.lit(marker), F.lit(" "))
        return F.lower(F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")))

    def sentences(sections: str) -> Column:
        return F.flatten(F.transform(sections, lambda s: F.transform(
            tx.split_sentences(s["text"], abbreviations), words)))

    choose = F.arrow_udf(_choose_sentences, "struct<chosen:array<int>,score:double,lead_score:double>")
    found = articles.select("path", "split", choose(sentences("abs_sections"), sentences("body_sections")).alias("_o"))
    return found.select("path", "split", "_o.chosen", "_o.score", "_o.lead_score")
