"""The counts behind document likelihoods against a plain count of lower-cased words."""

import math
import re
from collections import Counter

from absforge.llm import likelihood


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_words_in_any_case_are_one_word(spark, docs):
    # Made-up texts: the same words with other last letters, nulls and empty texts.
    texts = ["DNA dna dnA Dna", "the dna OF a CELL", None, "", "of THE cell, É é", "cell CELL"]
    rows = docs(texts)
    counts = Counter(t for text in texts for t in tokens(text))
    total = sum(counts.values())
    found = {r.id: r for r in likelihood.score_documents(rows.repartition(3), rows.repartition(4)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens(text)),) * 2 + (total,)
        assert abs(found[i].base_score - want) < 1e-9
