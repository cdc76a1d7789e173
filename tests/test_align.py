"""Section pairs and extractive summaries against plain-Python versions over whole tables."""

import os
from collections import Counter
from fractions import Fraction

import pytest
import regex

import brute
from absforge.operators import align
from absforge.plans import jobs
from test_reports_vs_brute import Corpus

MARKERS = ("<s>", "</s>", "<sec>", "</sec>", "<t>", "</t>")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request):
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def pairs(words):
    return Counter(zip(words, words[1:]))


def score(abstract, chosen):
    total = sum(abstract.values()) + sum(chosen.values())
    return Fraction(2 * sum((abstract & chosen).values()), total) if total else Fraction(0)


def greedy(abstract, body):
    """Every set one sentence larger is scored anew, in exact fractions."""
    chosen, best = [], Fraction(0)
    while True:
        have = sum((body[i] for i in chosen), Counter())
        tried = [(score(abstract, have + body[i]), -i) for i in range(len(body)) if i not in chosen]
        if not tried or max(tried)[0] <= best:
            lead = score(abstract, sum(body[:len(chosen)], Counter()))
            return chosen, float(best), float(lead)
        best, i = max(tried)
        chosen.append(-i)


def sentence_pairs(text):
    return pairs([w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", text.replace("<t>", " ").replace("</t>", " "))])


def test_extractive_oracle(spark, corpus):
    got = {r.path: r for r in jobs.extractive_oracle(spark, corpus.folder).collect()}
    assert set(got) == set(corpus.complete)
    for path, e in corpus.complete.items():
        abstract, body = ([sentence_pairs(s) for _, text in e[part] for s in brute.sentences(text, corpus.abbrevs)]
                          for part in ("abs_sections", "body_sections"))
        want = greedy(sum(abstract, Counter()), body)
        assert (got[path].chosen, got[path].score, got[path].lead_score) == want, path
        assert got[path].split == corpus.split[path]


def test_section_pairs(spark, corpus):
    want = {}
    for path, e in corpus.complete.items():
        body = [(i, brute.tokenize(brute.render_full_text([text]), corpus.abbrevs)) for i, text in e["body_sections"]]
        known = [pairs([w for w in text.split() if w not in MARKERS]) for _, text in body]
        for i, text in e["abs_sections"]:
            abstract = brute.tokenize(brute.render_abstract([text], corpus.abbrevs), corpus.abbrevs)
            mine = pairs([w for w in abstract.split() if w not in MARKERS])
            shared = [sum(n for p, n in mine.items() if p in k) for k in known]
            source = body[shared.index(max(shared))] if any(shared) else (None, None)
            want[(path, i)] = (corpus.split[path], abstract, *source, max(shared, default=0))
    got = {(r.path, r.abstract_section): (r.split, r.abstract, r.body_section, r.article, r.shared)
           for r in jobs.build_section_dataset(spark, corpus.folder).collect()}
    assert got == want


def test_choice_among_made_up_sentences():
    # Equal sentences: the first is taken, the second would only add words.
    assert align.choose_sentences(["a b c"], ["x y", "a b c", "a b c"]) == \
        {"chosen": [1], "score": 1.0, "lead_score": 0.0}
    # A pair that the abstract has twice is worth two sentences.
    assert align.choose_sentences(["a b", "a b"], ["a b", "a b", "a b"])["chosen"] == [0, 1]
    nothing = {"chosen": [], "score": 0.0, "lead_score": 0.0}
    for abstract, body in [([], []), ([""], ["a b"]), (["a"], ["a"]), (["a b"], []), (["a b"], ["", "b a"])]:
        assert align.choose_sentences(abstract, body) == nothing


def test_source_among_made_up_sections():
    # Repeated pairs count each time, markers do not part words, and the first of equals wins.
    assert align.find_source(["<s> a b </s> <s> a b </s>", "z"], ["b a", "a <s> b", "a b"]) == \
        [{"place": 1, "shared": 2}, {"place": None, "shared": 0}]
    assert align.find_source(["a b"], []) == [{"place": None, "shared": 0}]
    assert align.find_source([], ["a b"]) == []
