"""Licence notices against a comparison of every passage with every template."""

import random
import re

from absforge.llm import licenses


def brute(text):
    if text is None:
        return {}
    out = {}
    passages = ([text] if "\n" in text else [None]) + text.split("\n")
    for line, passage in enumerate(passages):
        words = re.findall(r"[^\W_]+", (passage or "").lower())
        mine = set(zip(words, words[1:]))
        best = (0, "")
        for name, notice in licenses.NOTICES:
            words = re.findall(r"[^\W_]+", notice.lower())
            other = set(zip(words, words[1:]))
            best = max(best, (2 * len(mine & other) / (len(mine) + len(other)), name))
        if best[0] >= 0.8:
            out[line] = best[1]
    return out


def test_matches_all_comparisons(docs):
    rng = random.Random(12)
    texts = [None, "", "MIT", "\n", "the " * 5000]
    for _ in range(120):
        name, notice = rng.choice(licenses.NOTICES)
        words = notice.split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(["foo", "License", "the"])
        lines = [" ".join(rng.choices(["some", "other", "words", "here"], k=rng.randint(0, 30)))
                 for _ in range(rng.randint(0, 3))]
        lines.insert(rng.randrange(len(lines) + 1), rng.choice([" ".join(words), " ".join(words).upper() + " !!"]))
        texts.append("\n".join(lines))
    texts += [licenses.NOTICES[13][1].replace(", ", ",\n")]
    got = {}
    for r in licenses.license_notices(docs(texts)).collect():
        got.setdefault(r.id, {})[r.line] = r.license
    assert got == {i: found for i, t in enumerate(texts, 1) if (found := brute(t))}
    assert len(got) > 60
    assert licenses.license_notices(docs([])).count() == 0


def test_wrapped_and_embedded_notices(docs):
    texts = dict(licenses.full_texts())
    before = "some words of a longer document\nand more of them, before it says: "
    after = " and then it goes on for a while,\n" + "\n".join(f"with w{i}" for i in range(200))
    long = "\n".join(f"with w{i}" for i in range(3000)) + "\n"
    short = "This work is licensed under the GNU Lesser General Public License, version 3."
    cases = [
        (before + short + after, "LGPL-3.0", 2),
        (before + short.replace("GNU ", "GNU\n  ").replace("Public ", "Public\n  ") + after, "LGPL-3.0", 2),
        ("Copyright (c) 2020 A. Name\n\n" + texts["MIT"], "MIT", 0),
        (before + "\n\n" + texts["MIT"] + after, "MIT", 4),
        (before + "\n" + texts["BSD-2-Clause"] + after, "BSD-2-Clause", 3),
        (before + "\n" + texts["BSD-3-Clause"] + after, "BSD-3-Clause", 3),
        (texts["GPL-3.0"] + after, "GPL-3.0", 0),
        (long + texts["Apache-2.0"], "Apache-2.0", 3002),
    ]
    got = {}
    for r in licenses.license_notices(docs([text for text, *_ in cases])).collect():
        got.setdefault(r.id, []).append((r.license, r.line, r.notice))
    for i, (text, name, line) in enumerate(cases, 1):
        # The full texts may hold lines that are short notices of the same licence.
        assert {found[0] for found in got[i]} == {name}, (i, got[i])
        _, first, notice = max(got[i], key=lambda found: len(found[2]))
        assert (first, notice in text) == (line, True), (i, notice[:90], notice[-90:])
    assert got[1][0][2] == short
