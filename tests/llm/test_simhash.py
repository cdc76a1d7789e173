"""SimHash fingerprints and groups against a bit-by-bit, all-pairs version."""

import random
import re

import xxhash

from absforge.llm import simhash


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over fingerprints at most three bits apart."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "ß", "İ"]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    out = [None, "", " \t\n", "a", "a b", "a b c", "A\x0bb\x0cC", "one word", "x " * 3000]
    for text in base:
        out += [text, text.upper()]
        for _ in range(6):
            changed = text.split()
            for _ in range(rng.choice([1, 1, 2, 3])):
                changed[rng.randrange(400)] = rng.choice(words)
            out.append(" ".join(changed))
    return out


def test_groups_match_all_pairs(docs):
    rows = texts()
    got = simhash.near_duplicate_groups(docs(rows)).collect()
    prints = {i + 1: brute_fingerprint(t) for i, t in enumerate(rows)}
    assert {r.id: r.fp % (1 << 64) for r in got} == prints
    assert {r.id: r.component for r in got} == brute_groups(prints)
    assert len({r.component for r in got}) < len(rows) - 20


def test_links_at_exactly_the_limit(spark):
    rng = random.Random(1)
    rows = []
    for i in range(0, 300, 3):
        fp = rng.getrandbits(64)
        for j, bits in enumerate((0, 3, 4)):
            other = fp
            for b in rng.sample(range(64), bits):
                other ^= 1 << b
            rows.append((simhash._signed(other), i + j))
    got = {tuple(sorted(r)) for r in simhash.links(spark.createDataFrame(rows, "fp long, node long")).collect()}
    near = {tuple(sorted((a, b))) for x, a in rows for y, b in rows
            if a < b and ((x ^ y) % (1 << 64)).bit_count() <= 3}
    assert got == near and len(got) >= 100


def test_empty_table_repeated_rows_and_missing_ids(spark, docs):
    assert simhash.near_duplicate_groups(docs([])).count() == 0
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other words here now")],
                                 "doc_id long, text string")
    got = sorted((str(r.id), str(r.component)) for r in simhash.near_duplicate_groups(rows).collect())
    assert got == [("1", "1"), ("1", "1"), ("None", "1"), ("None", "None")]
