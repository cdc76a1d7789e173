"""Ranked search against scores computed document by document. All texts are made up."""

import math
import random
import re
from collections import Counter

from absforge.llm import search


def terms(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower())


def brute(texts, queries, k):
    docs = {i + 1: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, total = len(docs), sum(sum(c.values()) for c in docs.values())
    out = []
    for item, text in queries:
        scores = []
        for doc, have in docs.items():
            m = 100 - 50 + (50 * sum(have.values()) * n) // total
            score = 0
            for t in set(terms(text)):
                df = sum(t in c for c in docs.values())
                if have[t]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (
                        (10**9 * have[t]) // (1000 * have[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def sample():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Über", "x9", "THE"]
    odds = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", "... !!", "the", "w1 " * 500, "ends\x00here", "9"]
    texts += [" ".join(rng.choices(words, odds, k=rng.choice([1, 5, 40, 300]))) for _ in range(250)]
    texts += [texts[40]] * 30  # copies: ties beyond the number asked for
    queries = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(15)]
    queries += [(3, texts[40]), (3, texts[40]), (90, None), (91, ""), (92, "absent"), (None, "W1 über")]
    return texts, queries


def found(spark, docs, texts, queries, k=10):
    index = search.build_index(docs(texts, score=[5] * len(texts), rank=[5] * len(texts)).repartition(3))
    asked = spark.createDataFrame(queries, "item long, text string")
    got = search.search(index, asked, k).collect()
    return sorted(((r.item, r.rank, r.id, r.score) for r in got), key=str)


def test_ranking_equals_scoring_all_documents(spark, docs):
    texts, queries = sample()
    assert found(spark, docs, texts, queries) == brute(texts, queries, 10)


def test_blocks_of_queries_and_small_groups_give_the_same(spark, docs, monkeypatch):
    texts, queries = sample()
    monkeypatch.setattr(search, "QUERY_BYTES", 300)
    monkeypatch.setattr(search, "GROUP_DOCS", 7)
    assert found(spark, docs, texts, queries[:8], 3) == brute(texts, queries[:8], 3)


def test_bounds_exclude_most_documents():
    """A group's bounds are never below the scores, and few documents without a rare term reach them."""
    texts, _ = sample()
    rows = search.pa.record_batch([search.pa.array(range(len(texts))), search.pa.array(texts, search.pa.string())],
                                  ["id", "text"])
    for batch in search._grouped(iter([rows])):
        terms_of = search.np.unique(batch.column("terms")[0].values.to_numpy().view(search.TERM))
        weights = search.np.arange(1, len(terms_of) + 1)
        queries = search.Queries(None, terms_of, weights, [], len(texts), 10_000)
        group = search._Group(batch, 0, queries)
        for i in range(0, len(terms_of), 5):
            own = search.np.arange(i, min(i + 5, len(terms_of)))
            bound = group.bounds(own, weights[own])
            exact = group.scores(search.np.arange(group.n), terms_of[own], weights[own])
            assert (bound >= exact).all()
            assert ((bound > 0) & (exact == 0)).sum() <= 0.2 * group.n + 2


def test_empty_tables(spark, docs):
    assert found(spark, docs, [None, "..."], [(1, "a")]) == []
    assert found(spark, docs, ["a"], [(1, None)]) == []
