"""Language models: proper distributions, held-out accuracy and odd texts."""

import random

import numpy as np

from absforge.llm import language

# Made-up words; each language has its own syllables and some common ones.
SYLLABLES = {"aa": ["ka", "lo", "mi", "su", "re"], "bb": ["sch", "ung", "ei", "lo", "re"], "cc": ["éa", "ou", "mi", "ç", "que"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def table(docs, n=240):
    rng = random.Random(2)
    langs = [rng.choice(sorted(SYLLABLES)) for _ in range(n)]
    return langs, docs([text(rng, lang, rng.randint(4, 80)) for lang in langs], lang=langs)


def test_probabilities_sum_to_one():
    rng = random.Random(3)
    models = language.build({lang: [text(rng, lang, 50) for _ in range(5)] for lang in SYLLABLES})
    alphabet = sorted({c for s in sum(SYLLABLES.values(), []) for c in s} | {" "})
    for before in ("kal", "sch", "qqq", " ou", "xyz"):
        total = 0
        for c in [*alphabet, "Ж"]:  # one letter for all unseen characters
            codes = np.frombuffer((before + c).encode("utf-32-le"), np.uint32)
            total += np.exp(language.log_probabilities(models, codes, language.gram_hashes(codes))[-1])
        assert np.allclose(total, 1, atol=1e-4)


def test_held_out_accuracy(spark, docs):
    langs, rows = table(docs)
    models = language.fit(rows, rows["doc_id"] % 3 != 0)
    got = {r.doc_id: r for r in language.with_language(rows, models).collect()}
    held = [i for i in got if i % 3 == 0]
    assert sum(got[i].lang_pred == langs[i - 1] for i in held) >= 0.97 * len(held)
    assert not any(r.lang_rejected for r in got.values())


def test_odd_texts_and_other_columns(spark, docs):
    _, rows = table(docs)
    models = language.fit(rows)
    odd = docs([None, "", "123 !?", "KALOMI SU", "Ж" * 500, "ka " * 400_000])
    got = {r.doc_id: r for r in language.with_language(odd, models).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 6)] == ["und", "und", "und", "aa", "aa"]
    assert [got[i].lang_rejected for i in range(1, 6)] == [True, True, True, False, True]
    assert got[1].lang_score == 0 and got[1].id == "x"
    assert language.with_language(docs([]), models).count() == 0
    none = language.fit(docs(["a"], lang=[None]))
    assert language.with_language(odd, none).where("lang_pred = 'und' and lang_rejected").count() == 6


def test_short_texts_in_unknown_languages_are_rejected(spark, docs):
    _, rows = table(docs)
    rng = random.Random(8)
    other = " ".join("".join(rng.choices("абвгдежзиклмнопрст", k=6)) for _ in range(21))
    known = [text(rng, lang, n) for lang in SYLLABLES for n in (1, 2, 4, 8, 16)]
    got = language.with_language(docs([other, other[:60], *known]), language.fit(rows)).orderBy("doc_id").collect()
    assert [r.lang_rejected for r in got] == [True, True] + [False] * len(known)


def test_a_text_scores_the_same_in_any_company(spark, docs):
    _, rows = table(docs)
    models = language.fit(rows)
    rng = random.Random(5)
    texts = ["ka", "lo re", "mi", *[text(rng, lang, n) for lang in SYLLABLES for n in (1, 3, 30)]]
    alone = [language.score(models, [t])[0][0] for t in texts]
    for _ in range(3):
        order = rng.sample(range(len(texts)), len(texts))
        together = language.score(models, [texts[i] for i in order])[0]
        assert np.allclose(together, [alone[i] for i in order], rtol=1e-12)
    one, many = ({r.doc_id: (r.lang_pred, round(r.lang_score, 9)) for r in language.with_language(
        docs(texts).repartition(n), models).collect()} for n in (1, 50))
    assert one == many
