"""Sketches against exact sets of shingles."""

import random

from pyspark.sql import functions as F

from absforge.llm import sketches


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def pairs():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(500)]
    out = [(None, ""), ("", "a b"), ("a b", "A  b"), ("a b c d e", "a b c d e f"), ("x " * 20_000, "x x x x x")]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.choice([30, 400, 3000]))
        cut = rng.randrange(len(text))
        out.append((" ".join(text), " ".join(text[:cut] + rng.choices(vocabulary, k=rng.randrange(200)))))
    return out


def test_estimates(spark):
    rows = spark.createDataFrame(pairs(), "a string, b string").select(
        "a", "b", sketches.sketch(F.col("a")).alias("x"), sketches.sketch(F.col("b")).alias("y"))
    got = rows.select("a", "b", "x", sketches.resemblance(F.col("x"), F.col("y")).alias("near"),
                      sketches.containment(F.col("x"), F.col("y")).alias("within"),
                      sketches.distinct_shingles(F.col("x")).alias("n")).collect()
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        small = len(a | b) <= sketches.SIZE
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < (1e-9 if small else 0.2)
        assert abs(r.within - (len(a & b) / len(a) if a else 1)) < (1e-9 if small else 0.35)
        assert abs(r.n - len(a)) <= (0 if len(a) < sketches.SIZE else 0.4 * len(a))
        assert r.x == sorted(set(r.x))


def test_merging_parts_equals_the_whole(spark):
    rng = random.Random(8)
    rows = [(i % 3, rng.choices(range(-10**18, 10**18), k=rng.choice([0, 10, 300]))) for i in range(60)]
    frame = spark.createDataFrame(rows, "part long, hashes array<long>")
    small = frame.select("part", sketches._smallest(F.col("hashes"), 128).alias("s"))
    got = {r.part: r.s for r in sketches.merge_by(small, ["part"], "s").collect()}
    assert got == {p: sorted({h for q, x in rows if q == p for h in x})[:128] for p in range(3)}


def test_equal_texts_have_equal_strings(docs):
    rows = docs(["Some text here", "some  TEXT here", None, ""]).select(
        sketches.encoded(sketches.sketch(F.col("text"))).alias("s")).collect()
    assert rows[0].s == rows[1].s and len(rows[0].s) == 16 and rows[2].s == rows[3].s == ""
