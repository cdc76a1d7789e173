"""Learning from confirmed toxic documents and unlabelled text: held-out accuracy and odd tables."""

import random

import numpy as np

from absforge.llm import toxicity


def table(docs, n=900):
    """Made-up words; a fifth of the texts holds one or two of the bad ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    bad = [rng.random() < 0.2 for _ in range(n)]
    texts = []
    for toxic in bad:
        text = rng.choices(words, k=rng.randint(5, 60))
        for _ in range(toxic * rng.randint(1, 2)):
            text.insert(rng.randrange(len(text)), rng.choice(["badword", "nastyx", "nastyy", "nastyz"]))
        texts.append(" ".join(text))
    return bad, docs(texts)


def test_held_out_accuracy(spark, docs):
    bad, rows = table(docs)
    # A third of the toxic documents outside the held-out part is confirmed; nothing else is labelled.
    confirmed = spark.createDataFrame([(i + 1,) for i, b in enumerate(bad) if b and i % 3 == 1], "id long")
    model = toxicity.fit(rows.where("doc_id % 3 <> 1"), confirmed, 0.2)
    got = {r.id: r.score for r in toxicity.with_toxicity(rows, model).collect()}
    held = [i for i in got if i % 3 == 1]
    assert sum((got[i] >= 0.5) == bad[i - 1] for i in held) >= 0.97 * len(held)


def test_odd_tables(spark, docs):
    none = spark.createDataFrame([], "id long")
    model = toxicity.fit(docs(["some text", None]), none, 0.1)
    got = toxicity.with_toxicity(docs([None, "", "w " * 300_000]), model).collect()
    assert len(got) == 3 and all(0 <= r.score < 0.5 for r in got)
    assert toxicity.with_toxicity(docs([]), model).count() == 0
    assert toxicity.fit(docs([]), none, 0.1).bias < 0


def test_rare_toxic_words_count():
    # Feature 0 is in most confirmed documents, 1 in five of them, the others are ordinary words.
    rng = np.random.default_rng(5)
    words = [np.unique(rng.integers(2, 100, 20)) for _ in range(440)]
    positive = [np.append(w, 1 if i < 5 else 0) for i, w in enumerate(words[:40])]
    model = toxicity.train(positive, words[40:] + positive, 0.1)
    assert model.weights[1] + model.bias > 0 > model.bias
