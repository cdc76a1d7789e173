"""Mixes: realised weights, repetition limits, even spread and odd tables."""

import math
import random

from absforge.llm import mixing


def table(docs):
    rng = random.Random(9)
    sources = rng.choices(["big", "mid", "small", None], weights=[80, 15, 4, 1], k=3000)
    return docs([" ".join(["w"] * rng.randint(1, 9)) for _ in sources], source=sources)


def by_source(rows):
    out = {}
    for r in rows:
        out.setdefault(r.mix_source, []).append(r)
    return out


def test_weights_are_met_and_spread_evenly(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 50)
    rows = table(docs)
    natural = by_source(mixing.mix(rows, evenness=0.0).collect())
    sizes = {s: sum(r.mix_tokens for r in x) for s, x in natural.items()}
    assert sum(map(len, natural.values())) == 3000  # natural shares use every document once
    got = by_source(mixing.mix(rows, evenness=0.7, repeats=20).collect())
    total = sum(sizes.values())
    weights = {s: x[0].mix_weight for s, x in got.items()}
    assert abs(sum(weights.values()) - 1) < 1e-9
    entropy = -sum(w * math.log(w) for w in weights.values())
    assert abs(entropy - 0.7 * math.log(4)) < 1e-3
    powers = {round(math.log(weights[s] / weights["big"]) / math.log(sizes[s] / sizes["big"]), 6)
              for s in ("mid", "small", "(none)")}
    assert len(powers) == 1  # one exponent for all
    for s, x in got.items():
        assert abs(sum(r.mix_tokens for r in x) - weights[s] * total) <= 9
        uses = {}
        for r in x:
            uses[r.doc_id] = uses.get(r.doc_id, 0) + 1
        assert max(uses.values()) - min(uses.values() if len(uses) == len(natural[s]) else [0]) <= 1
        assert all(0 <= r.mix_at <= 1 for r in x)
    early = by_source(r for x in got.values() for r in x if r.mix_at < 0.5)
    for s in ("big", "mid"):
        assert abs(sum(r.mix_tokens for r in early[s]) / (weights[s] * total) - 0.5) < 0.12


def test_repetition_limit(docs):
    got = by_source(mixing.mix(table(docs), evenness=1.0, repeats=3.0).collect())
    most = max(r.mix_pass for x in got.values() for r in x)
    assert most == 2 or most == 3


def test_odd_tables(docs):
    assert mixing.mix(docs([], source=[])).count() == 0
    rows = docs([None, "", "a b"], source=["x", None, "x"])
    assert sorted((r.doc_id, r.mix_tokens) for r in mixing.mix(rows).collect()) == [(1, 0), (2, 0), (3, 2)]
    assert mixing.mix(docs([None], source=["x"])).count() == 1


def test_columns_of_any_name_come_back(docs):
    names = ["s", "b", "size", "weight", "passes", "whole", "rest", "upto", "tokens", "mix_block"]
    rows = docs(["a b", "c", None], source=["x", "y", "x"], **{n: [7, 8, 9] for n in names})
    got = mixing.mix(rows, evenness=0.0)
    assert got.columns == [*rows.columns, "mix_source", "mix_tokens", "mix_weight", "mix_pass", "mix_at"]
    assert sorted(tuple(r[n] for n in ["doc_id", *names]) for r in got.collect()) == [(i, *[i + 6] * 10) for i in (1, 2, 3)]
