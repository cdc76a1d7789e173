"""Hand-traced cases: one article end to end, edge cases of each rule, and record bytes."""

import pytest
from pyspark.sql import functions as F

from absforge.functions import codec
from absforge.functions import text as tx
from absforge.operators import extract as ex
from absforge.operators.parse import parse_articles

# A made-up article for the test.
ARTICLE = b"""<article>
  <front><article-meta>
    <article-id pub-id-type="pmid">999</article-id>
    <article-id pub-id-type="pmc">123</article-id>
    <abstract>
      <sec><title>Background</title><p>Mice were weighed. They grew.</p></sec>
      <sec><title>Results</title><p>Weight rose sharply.</p></sec>
    </abstract>
  </article-meta></front>
  <body>
    <p>This loose paragraph is never read at all.</p>
    <sec><title>Methods</title><p>We fed <italic>Mus</italic> mice daily [<xref>1</xref>], then weighed them (<xref>Fig 1</xref>).</p></sec>
    <sec><title>Note</title><p>Too short to keep.</p></sec>
  </body>
</article>"""

ABSTRACT = ("<sec><s><t>Background</t> Mice were weighed. </s> <s>They grew. </s></sec> "
            "<sec><s><t>Results</t> Weight rose sharply. </s></sec>")
FULL_TEXT = "<sec> <t>Methods</t> We fed mice daily, then weighed them. </sec>"
ABBREVS = ["e.g.", "i.e.", "al.", "Fig.", "vs.", "Dr."]


def fields(spark, docs):
    df = spark.createDataFrame([(f"j/{i}.nxml", bytearray(d)) for i, d in enumerate(docs)],
                               "path string, content binary")
    rows = ex.article_fields(parse_articles(df), ABBREVS).orderBy("path").collect()
    return [(r.pmc_id, r.abstract, r.full_text) for r in rows]


def test_article_end_to_end(spark):
    [(pmc, abstract, full_text)] = fields(spark, [ARTICLE])
    assert (pmc, abstract, full_text) == ("123", ABSTRACT, FULL_TEXT)
    df = spark.createDataFrame([(abstract, full_text)], "a string, f string")
    row = df.select(tx.tokenize(F.col("a"), ABBREVS), tx.tokenize(F.col("f"), ABBREVS)).first()
    assert row[0] == ("<sec> <s> <t> background </t> mice were weighed . </s> <s> they grew . "
                      "</s> </sec> <sec> <s> <t> results </t> weight rose sharply . </s> </sec>")
    assert row[1] == "<sec> <t> methods </t> we fed mice daily , then weighed them . </sec>"


def test_namespaces_doctype_and_failures(spark):
    # Broken and variant documents below are made up for the test.
    namespaced = ARTICLE.replace(b"<article>", b'<article xmlns="http://example.org/ns">')
    doctype = b'<!DOCTYPE article PUBLIC "-//X//DTD//EN" "absent.dtd">\n' + ARTICLE
    truncated = ARTICLE[:-12]
    no_body = ARTICLE.split(b"<body>")[0] + b"</article>"
    entity = ARTICLE.replace(b"Weight rose", b"Weight&nbsp;rose")
    got = fields(spark, [namespaced, doctype, truncated, no_body, entity, b""])
    assert got[0] == ("123", ABSTRACT, FULL_TEXT)
    assert got[1] == ("123", ABSTRACT, FULL_TEXT)
    assert got[2] == (None, None, None)
    assert got[3] == ("123", ABSTRACT, None)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)


@pytest.mark.parametrize("ids,expected", [
    ('<article-id pub-id-type="pmc">1</article-id><article-id pub-id-type="pmc">2</article-id>', "2"),
    ('<article-id pub-id-type="pmc">1</article-id><article-id>9</article-id>', None),
    ('<article-id pub-id-type="pmid">1</article-id>', None),
    ('<article-id pub-id-type="pmcid">PMC1</article-id>', None),
    ('<article-id pub-id-type="pmc"> 7 </article-id>', " 7 "),
    ('<article-id pub-id-type="pmc"/>', None),
])
def test_article_id(spark, ids, expected):
    doc = ARTICLE.replace(b'<article-id pub-id-type="pmid">999</article-id>\n'
                          b'    <article-id pub-id-type="pmc">123</article-id>', ids.encode())
    assert fields(spark, [doc])[0][0] == expected


def test_fragments_titles_and_captions(spark):
    body = (b"<body><sec><title>Role of <italic>p53</italic> in mice</title>"
            b"<p>as shown<xref>1</xref>. More words follow here for length</p>"
            b"<fig><label>F1</label><caption><p>A plot of things</p></caption></fig></sec></body>")
    doc = ARTICLE.split(b"<body>")[0] + body + b"</article>"
    full_text = fields(spark, [doc])[0][2]
    assert full_text == ("<sec> <t>Role of</t> <t> in mice</t> as shown. More words follow here "
                         "for length A plot of things </sec>")


def test_abstract_rules(spark):
    def with_abstract(inner: bytes) -> bytes:
        head, rest = ARTICLE.split(b"<abstract>")
        return head + b"<abstract>" + inner + b"</abstract>" + rest.split(b"</abstract>")[1]
    one_child = with_abstract(b"<sec><title>A</title><p>Only one section here.</p></sec>")
    plain = with_abstract(b"<p>First plain paragraph.</p><p>Second plain paragraph.</p>")
    titled = with_abstract(b"<title>Abstract</title><sec><p>One section.</p></sec>")
    got = fields(spark, [one_child, plain, titled])
    assert got[0][1] is None
    assert got[1][1] is None
    assert got[2][1] == "<sec><s>One section. </s></sec>"


def test_body_word_threshold_and_punctuation(spark):
    body = (b"<body><sec><p>one two three four five</p></sec>"
            b"<sec><p>It was significant at p = .05 overall</p></sec></body>")
    doc = ARTICLE.split(b"<body>")[0] + body + b"</article>"
    assert fields(spark, [doc])[0][2] == "<sec> It was significant at p =.05 overall </sec>"
    empty = ARTICLE.split(b"<body>")[0] + b"<body/></article>"
    assert fields(spark, [empty])[0][2] is None


def test_sentence_rule(spark):
    rows = [("He said so. Then Dr. Smith left (Fig. 2). 3 mice died.",),
            ("Is it? \"Yes!\" [Done.] <t>x</t>",), ("A. B. Smith et al. agreed e.g. Here.",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(tx.split_sentences(F.col("s"), ABBREVS)).collect()]
    assert got[0] == ["He said so.", "Then Dr. Smith left (Fig. 2).", "3 mice died."]
    assert got[1] == ["Is it?", "\"Yes!\"", "[Done.]", "<t>x</t>"]
    assert got[2] == ["A. B. Smith et al. agreed e.g. Here."]


def test_tokenizer_rules(spark):
    rows = [("I can't go; they're here, cannot wait... ok -- fine: 3:45, 1,200 students' \"x\".",),
            (None,), ("",), ("Literal <S> and <t> become markers.",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(tx.tokenize(F.col("s"), ABBREVS)).collect()]
    assert got[0] == ("i ca n't go ; they 're here , can not wait ... ok -- fine : 3:45 , 1,200 "
                      "students ' `` x '' .")
    assert got[1] is None
    assert got[2] == ""
    assert got[3] == "literal <s> and <t> become markers ."


def test_record_bytes():
    record = codec.encode_record("a b", "c")
    assert record.hex() == (
        "2900000000000000" "0a27"
        "0a11" "0a08616273747261637412050a030a0163"
        "0a12" "0a0761727469636c6512070a050a03612062")
    assert list(codec.iter_records("x", record)) == [(0, 0, "a b", "c")]
    with pytest.raises(codec.ShardFormatError, match="offset 0"):
        list(codec.iter_records("x", record[:-1]))


def test_vocabulary_of_one_article(spark):
    from absforge.operators import vocab as vc
    pa = ("<sec> <s> <t> background </t> mice were weighed . </s> <s> they grew . </s> </sec> "
          "<sec> <s> <t> results </t> weight rose sharply . </s> </sec>")
    pf = "<sec> <t> methods </t> we fed mice daily , then weighed them . </sec>"
    df = spark.createDataFrame([("train", pa, pf)],
                               "split string, processed_abstract string, processed_full_text string")
    counts = vc.count_tokens(df)
    assert counts.count() == 24
    vocab = sorted((r.token_id, r.token) for r in vc.build_vocab(counts).collect())
    assert len(vocab) == 20
    assert [t for _, t in vocab[:6]] == [".", "</t>", "<t>", "mice", "weighed", ","]
    assert [i for i, _ in vocab] == list(range(20))
    assert [t for _, t in sorted((r.token_id, r.token) for r in vc.build_vocab(counts, 7).collect())] \
        == [".", "</t>", "<t>"]
