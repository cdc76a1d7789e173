"""The trie of conversations against one built turn by turn. All chat turns are made up."""

import random
from collections import defaultdict

import pytest

from absforge.llm import trie


def brute(rows, more=()):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), {}
    for conv in set(convs) | set(more):
        path = tuple(t[2:] for t in sorted(convs.get(conv, [])))
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
        ends[conv] = path
    children = defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below = [sums[c] for c in children[path]]
        sums[path] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    nodes = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *sums[p])
             for p, m in members.items()}
    return nodes, {(c, min(members[p]), len(p)) for c, p in ends.items()}


def made_up(rng, convs=60):
    rows = []
    for conv in range(convs):
        path = [rng.choice("ab") for _ in range(rng.choice([1, 2, 5, 9]))]
        rows += [(conv * 3, i if i else None, "user" if i % 2 == 0 else None, t * (i % 4)) for i, t in enumerate(path)]
    return rows


CASES = {
    "branches": made_up(random.Random(2)),
    "long chain": [(7, i, "user", str(i % 3)) for i in range(700)] + [(8, i, "user", str(i % 3)) for i in range(650)],
    "copies": [(c, i, "user", "same") for c in range(80) for i in range(3)],
    "odd": [(1, None, None, None), (1, 4, "", ""), (2, 0, None, ""), (None, 1, "user", "nobody's"), (3, 5, "a", "b"), (3, 5, "a", "b")],
    "none": [],
}


@pytest.mark.parametrize("name", CASES)
def test_nodes_and_ends_match(spark, name):
    rows = CASES[name]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    more = [1000, 2, None] if name == "odd" else []
    ids = spark.createDataFrame([(c,) for c in more], "conv_id long")
    nodes, ends = trie.prefix_trie(turns.repartition(3), ["turn"], ids)
    want = brute(rows, [c for c in more if c is not None])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    got = [tuple(r) for r in nodes.select(*columns).collect()]
    assert len(got) == len(set(got)) and set(got) == want[0]
    assert {tuple(r) for r in ends.collect()} == want[1]
