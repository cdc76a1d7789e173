"""Repeated passages against a search over every window of fifty words."""

import hashlib
import random
import re

from absforge.llm import repeats


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute(rows):
    """rows: (id, text); the kept words and the number removed of each."""
    owner = {}
    for i, text in rows:
        w = words(text)
        for at in range(len(w) - 49):
            key = tuple(w[at:at + 50])
            owner[key] = min(i, owner.get(key, i))
    out = {}
    for i, text in rows:
        w = words(text)
        gone = set()
        for at in range(len(w) - 49):
            if owner[tuple(w[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = [x for at, x in enumerate(w) if at not in gone]
        out[i] = (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


def texts():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ä", "a", "a"]
    passages = [rng.choices(vocabulary, k=k) for k in (49, 50, 51, 53, 60, 75, 120)]
    passages += [["Sich"] * 70, ["x", "y"] * 45, ["p", "q", "r"] * 30]
    out = [None, "", "short text", "\n"]
    for _ in range(120):
        text = rng.choices(vocabulary, k=rng.choice([0, 10, 60, 300]))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, 1, 3])
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[cut:] if rng.random() < 0.8 else passage + passage[-1:] * 9
        out.append(rng.choice([" ", "\n", "\t "]).join(text))
    return out + rng.sample(out, 12)


def test_matches_search_of_every_window(docs):
    rows = texts()
    got = repeats.remove_repeats(docs(rows)).collect()
    want = brute(list(enumerate(rows, 1)))
    assert {r.id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 60
    for r in got:
        if not r.n_removed:
            assert r.kept_text == rows[r.id - 1]


def test_rows_with_one_id_and_without(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = spark.createDataFrame([(1, text), (1, text), (1, "other"), (None, text), (2, text + " end")],
                                 "doc_id long, text string")
    got = sorted((str(r.id), r.n_words, r.n_removed) for r in repeats.remove_repeats(rows).collect())
    assert got == [("1", 1, 0), ("1", 80, 0), ("1", 80, 0), ("2", 81, 80), ("None", 80, 0)]


def test_empty_table(docs):
    assert repeats.remove_repeats(docs([])).count() == 0
