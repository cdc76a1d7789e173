"""Random text: the Spark sentence rule and tokenizer agree with the brute-force scanners."""

import random

from pyspark.sql import functions as F

import brute
from absforge.functions import text as tx

ABBREVS = ["e.g.", "i.e.", "al.", "Fig.", "vs.", "Dr.", "No."]
PIECES = ["The", "mice", "Dr.", "e.g.", "Fig.", "al.", "A.", "x.", "3.5", "1,200", "10:30", "a,b",
          "can", "not", "cannot", "Cannot", "don't", "it's", "students'", "I'm", "we'll", "'s",
          "\"", "\"Yes", "no\"", "(", ")", "[", "]", "{x}", "<t>", "</t>", "<S>", "--", "...",
          "wait...", ".", "!", "?", "end.", "end.)", "end.\"", "(Fig.", "é.", "Ωmega", "p", "=",
          ".05", ";", "@", "#", "$", "%", "&", "x/y", "well-known", "’", "“quoted”"]
SPACES = [" ", " ", " ", " ", "  ", "\n", "\t", " ", "   "]


def make_texts(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = [rng.choice(PIECES) for _ in range(rng.randint(0, 14))]
        glue = [rng.choice(SPACES) if rng.random() < 0.85 else "" for _ in words]
        out.append("".join(w + g for w, g in zip(words, glue)))
    return out


def test_tokenizer_and_sentences_match_scanner(spark):
    texts = make_texts(3000, 7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", tx.tokenize(F.col("t"), ABBREVS).alias("tok"),
                     tx.split_sentences(tx.normalize_ws(F.col("t")), ABBREVS).alias("sents")
                     ).collect()
    abbrevs = set(ABBREVS)
    bad = []
    for r in rows:
        text = texts[r.i]
        if r.tok != brute.tokenize(text, abbrevs):
            bad.append(("tok", text, r.tok, brute.tokenize(text, abbrevs)))
        norm = brute.norm(text)
        if norm and r.sents != brute.sentences(norm, abbrevs):
            bad.append(("sent", text, r.sents, brute.sentences(norm, abbrevs)))
    assert not bad, bad[:5]
