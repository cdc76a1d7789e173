"""Learned sentence ends: what is learned, how well it splits, and how it compares with the fixed list."""

import re
from collections import Counter

import pytest

from absforge.operators import punkt
from absforge.plans import jobs

from tables import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def made_up_texts(spark):
    # Made-up sentences: 'approx.' always carries its period, mid-sentence; 'moreover' opens sentences.
    rows = []
    for i in range(300):
        rows += [f"The value was approx. {i} units and it grew. Moreover it grew here slowly.",
                 f"We saw (approx. {i}) cells here. Moreover they grew here quickly.",
                 "Cells grew quickly here and slowly there when they grew slowly.", None, ""]
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "doc long, text string, word string")


def test_learns_abbreviation(spark):
    learned = punkt.learn_sentence_splitter(made_up_texts(spark))
    assert learned.columns == ["kind", "token", "score", "occurrences"]
    found = {(r.kind, r.token): r.occurrences for r in learned.collect()}
    assert found["abbreviation", "approx."] == 600
    assert found["sentence_starter", "moreover"] == 600
    assert ("abbreviation", "grew.") not in found and ("abbreviation", "here.") not in found
    assert punkt.learn_sentence_splitter(made_up_texts(spark).limit(0)).count() == 0


def test_starters_end_abbreviations_and_collocations_do_not_break(spark):
    entries = [("abbreviation", "approx."), ("collocation", "2. fig"), ("sentence_starter", "moreover")]
    learned = spark.createDataFrame([(*e, 1.0, 9) for e in entries], "kind string, token string, score double, occurrences long")
    texts = [(1, "It was Approx. 5 or so. Yes."), (2, "It was approx. Moreover it ran."), (3, "As in 2. Fig is a fruit."),
             (4, "Said A. Smith (approx.) [9]. Fine!"), (5, "One"), (6, "In 2. Then.")]
    table = spark.createDataFrame(texts, "doc long, text string")
    got = {}
    for r in punkt.split_sentences(table, learned, ["doc"]).orderBy("doc", "sentence_idx").collect():
        got.setdefault(r.doc, []).append(r.sentence)
    assert got == {1: ["It was Approx. 5 or so.", "Yes."], 2: ["It was approx.", "Moreover it ran."],
                   3: ["As in 2. Fig is a fruit."], 4: ["Said A. Smith (approx.) [9].", "Fine!"], 5: ["One"],
                   6: ["In 2.", "Then."]}


def breaks(rows):
    """Sections with the places of their breaks."""
    sections = {}
    for r in sorted(rows, key=lambda r: (r.path, r.section_idx, r.sentence_idx)):
        sections.setdefault((r.path, r.section_idx), []).append(r.sentence)
    ends = {(k, len(" ".join(s[:i]))) for k, s in sections.items() for i in range(1, len(s))}
    return {k: " ".join(s) for k, s in sections.items()}, ends, sections


def test_splits_agree_with_the_fixed_rule(spark, folder):
    text, learned, sentences = breaks(jobs.split_sentences_learned(spark, folder).collect())
    fixed_text, fixed, _ = breaks(jobs.split_sentences(spark, folder).collect())
    assert text == fixed_text and all(x for s in sentences.values() for x in s)
    assert all(re.search(r"[.!?][\")\]]*$", x) for s in sentences.values() for x in s[:-1])
    assert len(learned & fixed) >= 0.95 * max(len(learned), len(fixed))
    known = {r.token for r in jobs.learn_sentence_splitter(spark, folder).where("kind = 'abbreviation'").collect()}
    listed = set(jobs.abbreviations_of(spark, folder))
    spared = broken = 0
    for key, words in text.items():
        for m in re.finditer(r"(\S+) (?=[A-Z0-9\"(\[<])", words):
            word = m.group(1).strip('"()[]')
            if word in listed and word.lower() in known and (key, m.end() - 1) not in fixed:
                spared += 1
                broken += (key, m.end() - 1) in learned
    assert broken <= 0.2 * spared


def test_agreement_with_the_list(spark, folder):
    rows = jobs.learned_abbreviation_agreement(spark, folder).collect()
    counts = Counter()
    for r in jobs.flatten_sections(spark, folder).collect():
        counts.update(w.strip('"()[]').lower() for w in r.text.replace("<t>", " ").replace("</t>", " ").split())
    listed = {a.lower() for a in jobs.abbreviations_of(spark, folder)}
    learned = {r.token for r in jobs.learn_sentence_splitter(spark, folder).where("kind = 'abbreviation'").collect()}
    assert len(rows) == len(listed | learned)
    for r in rows:
        assert (r.listed, r.learned) == (r.abbrev in listed, r.abbrev in learned)
        assert (r.with_period, r.without_period) == (counts[r.abbrev], counts[r.abbrev[:-1]])
        assert not (r.learned and r.with_period + r.without_period >= 40 and r.without_period > r.with_period)
    frequent = [r for r in rows if r.listed and r.with_period >= 40 and r.without_period == 0]
    assert frequent and sum(r.learned for r in frequent) >= 0.9 * len(frequent)
