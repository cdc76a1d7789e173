"""Spark extraction, sentences, tokens, split and vocabulary against the brute-force rules,
over whole tables (sf0.01 and the odd copy with nulls and repeats)."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from absforge.plans import jobs


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def expected_fields(folder):
    abbrevs = {r["abbrev"] for r in table(folder, "sentence_abbreviations")}
    out = {}
    for row in table(folder, "nxml_files"):
        if row["path"].rsplit("/", 1)[-1].endswith(".nxml"):
            out[row["path"]] = brute.extract(row["content"], abbrevs)
    return out, abbrevs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    exp, abbrevs = expected_fields(folder)
    return folder, exp, abbrevs


def test_article_fields(spark, case):
    folder, exp, _ = case
    got = {r.path: r for r in jobs.article_fields(spark, folder).collect()}
    assert set(got) == set(exp)
    for path, e in exp.items():
        g = got[path]
        assert (g.pmc_id, g.abstract, g.full_text) == (e["pmc_id"], e["abstract"], e["full_text"]), path
        assert g.file_name == path.rsplit("/", 1)[-1]


def test_sections(spark, case):
    folder, exp, _ = case
    got_abs = {(r.path, r.section_idx, r.text)
               for r in jobs.select_abstract_sections(spark, folder).collect()}
    want_abs = {(p, i, t) for p, e in exp.items() for i, t in (e["abs_sections"] or [])}
    assert got_abs == want_abs
    got_body = {(r.path, r.section_idx, r.text)
                for r in jobs.select_body_sections(spark, folder).collect()}
    want_body = {(p, i, t) for p, e in exp.items() for i, t in (e["body_sections"] or [])}
    assert got_body == want_body


def test_split_sentences_laws(spark, case):
    folder, exp, abbrevs = case
    rows = jobs.split_sentences(spark, folder).collect()
    by_section = {}
    for r in rows:
        assert r.sentence != ""
        by_section.setdefault((r.path, r.section_idx), []).append((r.sentence_idx, r.sentence))
    for (path, idx), sents in by_section.items():
        text = dict(exp[path]["abs_sections"])[idx]
        ordered = [s for _, s in sorted(sents)]
        assert ordered == brute.sentences(text, abbrevs)
        assert " ".join(ordered) == text


def test_tokenize_and_split(spark, case):
    folder, exp, abbrevs = case
    got = {r.path: r for r in jobs.process_articles(spark, folder).collect()}
    complete = {p: e for p, e in exp.items()
                if e["pmc_id"] is not None and e["abstract"] is not None
                and e["full_text"] is not None}
    assert set(got) == set(complete)
    for path, e in complete.items():
        assert got[path].processed_abstract == brute.tokenize(e["abstract"], abbrevs), path
        assert got[path].processed_full_text == brute.tokenize(e["full_text"], abbrevs), path
    splits = {r.path: r.split for r in jobs.split_dataset(spark, folder).collect()}
    assert splits == {p: brute.split_of(e["pmc_id"]) for p, e in complete.items()}


def test_counts_and_vocab(spark, case):
    folder, exp, abbrevs = case
    rows = [(brute.tokenize(e["abstract"], abbrevs), brute.tokenize(e["full_text"], abbrevs))
            for e in exp.values()
            if e["pmc_id"] is not None and e["abstract"] is not None
            and e["full_text"] is not None and brute.split_of(e["pmc_id"]) == "train"]
    counts = brute.count_tokens(rows)
    got = {r.token: r.freq for r in jobs.count_tokens(spark, folder).collect()}
    assert got == dict(counts)
    vocab = [(r.token, r.freq, r.token_id) for r in jobs.build_vocab(spark, folder).collect()]
    want = brute.vocab(counts, 200_000)
    assert sorted(vocab, key=lambda x: x[2]) == [(t, f, i) for i, (t, f) in enumerate(want)]
    top = [(r.rank, r.token, r.freq) for r in jobs.top_training_tokens(spark, folder).collect()]
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert sorted(top) == [(i + 1, t, f) for i, (t, f) in enumerate(order)]


def test_documents(spark, sf001):
    docs = table(sf001, "documents")
    abbrevs = {r["abbrev"] for r in table(sf001, "sentence_abbreviations")}
    got = {r.doc_id: r.tokens for r in jobs.tokenize_documents(spark, sf001).collect()}
    for d in docs:
        assert got[d["doc_id"]] == brute.tokenize(d["text"], abbrevs), d["doc_id"]
    sents = {}
    for r in jobs.split_document_sentences(spark, sf001).collect():
        sents.setdefault(r.doc_id, []).append((r.sentence_idx, r.sentence))
    for d in docs:
        norm = brute.norm(d["text"] or "")
        if not norm:
            assert d["doc_id"] not in sents
            continue
        assert [s for _, s in sorted(sents[d["doc_id"]])] == brute.sentences(norm, abbrevs)
