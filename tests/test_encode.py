"""Encoded articles turn back into their tokens."""

import tempfile
from collections import Counter

import pytest

from absforge.plans import encode, jobs
from absforge.session import materialize

from tables import data_dir


@pytest.mark.parametrize("scale, cap", [("sf0.01", 300), ("odd", 200_000)])
def test_ids_give_back_both_texts(spark, scale, cap):
    dataset = materialize(jobs.dataset_of(spark, data_dir(scale)))
    out = tempfile.mkdtemp(prefix="absforge-encoded-")
    version = encode.encode_dataset(dataset, out, cap)
    with open(f"{out}/{version}/vocab", encoding="utf-8") as src:
        vocab = [line.rsplit(" ", 1)[0] for line in src.read().splitlines()]
    assert len(vocab) > 200
    known = [*vocab, "<s>", "</s>", "<sec>", "</sec>"]
    texts = {r.path: r for r in dataset.collect()}
    rows = encode.read_encoded(spark, out).collect()
    assert {r.path: r.split for r in rows} == {p: r.split for p, r in texts.items()} and len(rows) == len(texts)
    for r in rows:
        own = [*known, *r.unknown]
        source = texts[r.path]
        assert [own[i] for i in r.article_ids] == source.processed_full_text.split()
        assert [own[i] for i in r.abstract_ids] == source.processed_abstract.split()
        both = source.processed_full_text.split() + source.processed_abstract.split()
        assert r.unknown == [t for t in dict.fromkeys(both) if t not in set(known)]
        counts = Counter(i for i in [*r.article_ids, *r.abstract_ids] if i < len(vocab))
        assert list(zip(r.vector_ids, r.vector_counts)) == sorted(counts.items())


def test_made_up_articles(spark):
    vocab = spark.createDataFrame([("b", 1), ("a", 0)], "token string, token_id long")
    rows = [("p", "val", "a x <s> b x", "y x a"), ("q", "val", "", None)]
    table = spark.createDataFrame(rows, "path string, split string, processed_full_text string, processed_abstract string")
    got = {r.path: tuple(r)[2:] for r in encode.encode_articles(table, vocab).collect()}
    assert got == {"p": ([0, 6, 2, 1, 6], [7, 6, 0], ["x", "y"], [0, 1], [2, 1]), "q": ([], [], [], [], [])}
