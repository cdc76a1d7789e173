"""Merges that stop half-way, and text and XML rules on hand-made cases."""

import tempfile
from collections import Counter

import pytest

from absforge.functions import text as tx
from absforge.operators import stats as st
from absforge.operators.parse import parse_document
from absforge.streaming import merge
from pyspark.sql import functions as F

from test_golden import ARTICLE


def batch(spark, *ids):
    """Made-up article files with the given ids."""
    rows = [(f"J/{i}.nxml", 1, ARTICLE.replace(b">123<", b">%d<" % i)) for i in ids]
    return spark.createDataFrame(rows, "path string, t long, content binary").select(
        "path", F.timestamp_seconds("t").alias("modification_time"), "content")


def test_merge_after_a_stop_between_its_writes(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="absforge-merge-")
    first, second = batch(spark, *range(1, 9)), batch(spark, *range(20, 31))
    write = merge._write

    def stopping(df, folder, table, version):
        if table == "counts":
            raise KeyboardInterrupt
        write(df, folder, table, version)

    monkeypatch.setattr(merge, "_write", stopping)
    with pytest.raises(KeyboardInterrupt):
        merge.merge_batch(spark, store, first, [], buckets=4)
    monkeypatch.setattr(merge, "_write", write)
    merge.merge_batch(spark, store, second, [], buckets=4)
    assert merge.read_articles(spark, store).count() == 11
    merge.merge_batch(spark, store, first, [], buckets=4)
    stored = merge.read_articles(spark, store)
    assert stored.count() == 19
    train = stored.where(merge.sp.split_of(F.col("pmc_id")) == "train").collect()
    want = Counter(t for r in train for t in f"{r.processed_abstract} {r.processed_full_text}".split())
    assert {r.token: r.freq for r in merge.read_counts(spark, store).collect()} == want


def test_counts_follow_a_text_replaced_under_the_same_path_and_time(spark):
    store = tempfile.mkdtemp(prefix="absforge-merge-")
    first = batch(spark, *range(1, 9))
    # Made-up correction: more text in files of the same name and age.
    second = first.withColumn("content", F.expr("replace(cast(content AS string), '<p>', '<p>zzz ')").cast("binary"))
    for files in (first, second, first):
        merge.merge_batch(spark, store, files, [], buckets=4)
    train = merge.read_articles(spark, store).where(merge.sp.split_of(F.col("pmc_id")) == "train").collect()
    want = Counter(t for r in train for t in f"{r.processed_abstract} {r.processed_full_text}".split())
    assert want["zzz"] > 0
    assert {r.token: r.freq for r in merge.read_counts(spark, store).collect()} == want


def test_a_merge_writes_one_file_a_bucket(spark):
    store = tempfile.mkdtemp(prefix="absforge-merge-")
    rows = spark.range(400).repartition(8).select((F.col("id") % 5).alias("bucket"), "id")
    merge._write(rows, store, "counts", 1)
    written = spark.read.parquet(f"{store}/counts")
    assert written.count() == 400
    assert written.select(F.input_file_name()).distinct().count() == 5


def test_control_characters_stay_inside_words(spark):
    df = spark.createDataFrame([("a\x01b c\x02d. E ... f.",)], "text string")
    row = df.select(tx.tokenize(F.col("text"), []).alias("t"),
                    tx.split_sentences(tx.normalize_ws(F.col("text")), []).alias("s")).first()
    assert row.t == "a\x01b c\x02d . e ... f ."
    assert row.s == ["a\x01b c\x02d.", "E ... f."]


def test_sentences_run_to_the_next_end_marker(spark):
    text = "<sec> <s> one . </s> <s> tags <t> and <s> go . </s> </sec> <sec> <s> open </sec>"
    df = spark.createDataFrame([("p", text)], "path string, processed_abstract string")
    assert sorted(tuple(r)[1:] for r in st.abstract_sentences(df).collect()) == [
        (0, 0, "one ."), (0, 1, "tags <t> and <s> go ."), (0, 2, "go ."), (1, 0, "open </sec>")]


@pytest.mark.parametrize("encoding", ["gb2312", "shift_jis", "euc-jp", "big5", "utf-16", "iso-8859-1"])
def test_declared_encodings(encoding):
    word = "é" if encoding == "iso-8859-1" else "中"
    data = f'<?xml version="1.0" encoding="{encoding}"?><a><article-id>{word}</article-id></a>'.encode(encoding)
    row = parse_document(data)
    assert row["well_formed"] and row["ids"][0]["value"] == word


@pytest.mark.parametrize("body, fine", [
    ('<a b="&nbsp;"/>', False), ("<a>&nbsp;</a>", False), ('<a b="&amp;&#160;"/>', True),
    ("<a><!-- &nbsp; --><![CDATA[&nbsp;]]></a>", True)])
def test_undefined_entities(body, fine):
    for doctype in ("", '<!DOCTYPE a SYSTEM "a.dtd">', '<!-- x --><!DOCTYPE a PUBLIC "-//A//B" \'a.dtd\' >'):
        assert parse_document(f"<?xml version='1.0'?>\n{doctype}{body}".encode())["well_formed"] == fine
    declared = '<!DOCTYPE a SYSTEM "a.dtd" [<!ENTITY nbsp "x">]>'
    assert parse_document((declared + body).encode())["well_formed"]


def test_an_unfinished_declared_encoding_is_reported():
    bad = '<?xml version="1.0" encoding="shift_jis"?><a>中</a>'.encode("shift_jis").replace(b"\x92\x86", b"\x92\xff")
    assert parse_document(bad)["parse_error"].startswith("cannot decode")
