"""The pipeline from documents to a training mix, over a small made-up corpus."""

import random

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "lo", "mi", "su", "re"], "bb": ["sch", "ung", "ei", "lo", "re"]}


def test_steps_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(21)

    def text(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(n))

    passage, item = text("aa", 60), text("bb", 30)
    rows = [(i, text(lang, 120), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, "... 123", None), (201, None, None), (202, rows[5][1], "bb"), (203, rows[6][1].upper(), "aa"),
             (204, text("aa", 80) + " " + passage, "aa"), (205, text("aa", 90) + "\n" + passage + " end", "aa"),
             (206, text("bb", 50) + " " + item, "bb")]
    docs = [(i, t, lang, f"src{i % 3}", len(t or "")) for i, t, lang in rows]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        folder + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")

    kept = spark.read.parquet(folder + "/documents.parquet")
    columns, gone = kept.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in kept.collect()}
        kept = stage(spark, kept, folder)
        assert kept.columns == columns, name
        kept = spark.createDataFrame(kept.collect(), kept.schema)
        gone.append(before - {r.doc_id for r in kept.collect()})
    assert gone == [{200, 201}, {202, 203}, set(), {206}]
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert passage in texts[204][0] and passage not in texts[205][0]
    assert texts[205][1] == len(texts[205][0]) and texts[7][0] == rows[7][1]
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert mixed <= set(texts) and len(mixed) > 0.8 * len(texts)


def test_near_duplicates_are_told_apart_by_row(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(f"w{rng.randrange(500)}" for _ in range(200)) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c + " "), (None, "alone on the page"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(1, a), (2, b), (None, c + " "), (None, "alone on the page"), (4, None)], key=str)
