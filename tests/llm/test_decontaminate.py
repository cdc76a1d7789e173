"""Benchmark windows in documents against a word-by-word search."""

import random
import re

from absforge.llm import decontaminate


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == w[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(doc), sorted(hit), sorted(found)


def sample():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Über", "x9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([9, 10, 11, 25])))) for i in range(12)]
    items += [(20, "rareword"), (21, "Two, Words!"), (22, ""), (23, None), (24, "..."), (1, items[1][1]),
              (25, "a a a a a a a a a a a a")]
    texts = [None, "", "rareword", "xrareword", "two words", "two", "a " * 30, "--- Rareword; two WORDS"]
    for _ in range(150):
        text = rng.choices(vocabulary, k=rng.choice([3, 30, 200]))
        if rng.random() < 0.7:
            passage = (items[rng.randrange(12)][1]).split()
            cut = rng.randrange(5)
            at = rng.randrange(len(text))
            text[at:at] = passage[cut:cut + rng.choice([8, 10, 14, 30])]
        texts.append(rng.choice([" ", ", ", "-"]).join(text))
    return texts, items


def check(spark, docs):
    texts, items = sample()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs(texts), benchmark).collect()
    assert {r.id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in got} == \
        {i + 1: brute(t, items) for i, t in enumerate(texts)}
    assert sum(bool(r.hits) for r in got) > 15


def test_matches_word_by_word_search(spark, docs):
    check(spark, docs)


def test_several_blocks_give_the_same(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 800)
    check(spark, docs)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    got = decontaminate.contamination(docs(["a b c", None]), none).collect()
    assert sorted((r.n_words, r.hits, r["items"]) for r in got) == [(0, [], []), (3, [], [])]
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.contamination(docs([]), one).count() == 0


def test_rows_that_share_an_id_stay_apart(spark, monkeypatch):
    items = [(1, "one two three"), (2, "four five six"), (3, "seven eight nine")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(7, "one two three four"), (7, "four five six"), (None, "clean"), (None, "clean")],
                                 "doc_id long, text string")
    want = [(7, 3, [0, 1, 2], [2]), (7, 4, [0, 1, 2], [1]), (None, 1, [], []), (None, 1, [], [])]
    for size in (1 << 20, 16):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = decontaminate.contamination(docs, benchmark).collect()
        assert sorted(((r.id, r.n_words, r.hits, r["items"]) for r in got), key=str) == want


def test_long_repetitive_texts(spark, docs):
    """Equal windows of an item count once, so the work does not grow with the product of both lengths."""
    benchmark = spark.createDataFrame([(i, "same " * 4000) for i in range(3)], "item_id long, text string")
    row = decontaminate.contamination(docs(["same " * 300_000]), benchmark).first()
    assert (row.n_words, len(row.hits), sorted(row["items"])) == (300_000, 300_000, [0, 1, 2])
