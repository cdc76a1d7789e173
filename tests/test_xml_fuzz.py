"""Random article documents: Spark extraction agrees with the DOM-walk brute force."""

import random

import brute
from absforge.operators import extract as ex
from absforge.operators.parse import parse_articles

ABBREVS = ["e.g.", "al.", "Fig."]
WORDS = ["Mice", "grew", "fast.", "We", "saw", "e.g.", "Fig.", "2.", "The", "end.", "p", "=",
         ".05", "(", ")", "[", "]", "[1]", "(n", "=", "3)", "x", "µg", "±", "αβ", "&amp;", "&lt;t&gt;",
         "Results.", "A.", "values,", "a", "b", "c", "d", "e", "f"]
SPACES = [" ", " ", " ", "\n  ", "\t", "&#160;", "  "]


def text(rng, n=None):
    n = rng.randint(0, 8) if n is None else n
    return "".join(rng.choice(WORDS) + rng.choice(SPACES) for _ in range(n))


def inline(rng):
    parts = []
    for _ in range(rng.randint(0, 4)):
        kind = rng.random()
        if kind < 0.45:
            parts.append(text(rng))
        elif kind < 0.6:
            parts.append(f"<italic>{text(rng, 2)}</italic>")
        elif kind < 0.72:
            parts.append(f"<xref ref-type='bibr'>{rng.randint(1, 9)}</xref>")
        elif kind < 0.8:
            parts.append("<!-- note -->")
        elif kind < 0.85:
            parts.append("<?pi x?>")
        else:
            parts.append(rng.choice(["[", "(", ")", "]", " [", "] ", ".", ","]))
    return "".join(parts)


def section(rng, depth=0):
    kids = []
    if rng.random() < 0.8:
        kids.append(f"<title>{inline(rng)}</title>")
    for _ in range(rng.randint(0, 3)):
        r = rng.random()
        if r < 0.55:
            kids.append(f"<p>{inline(rng)}</p>")
        elif r < 0.7 and depth < 2:
            kids.append(section(rng, depth + 1))
        elif r < 0.8:
            kids.append(f"<fig><label>F1</label><caption><p>{inline(rng)}</p></caption></fig>")
        elif r < 0.9:
            kids.append(text(rng, 2))
        else:
            kids.append("<!-- c -->")
    return "<sec>" + "".join(kids) + "</sec>"


def children(rng, n):
    out = []
    for _ in range(n):
        r = rng.random()
        out.append(section(rng) if r < 0.7 else (f"<p>{inline(rng)}</p>" if r < 0.85 else
                                                  rng.choice(["<!-- x -->", "<?y z?>", text(rng, 3)])))
    return "".join(out)


def document(rng):
    ids = []
    for _ in range(rng.randint(0, 3)):
        kind = rng.choice(["pmc", "pmc", "pmid", "doi", "pmcid", None])
        attr = f" pub-id-type='{kind}'" if kind else ""
        value = rng.choice(["123", " 45 ", "", "7<!--c-->8"])
        ids.append(f"<article-id{attr}>{value}</article-id>")
    ns = " xmlns='http://example.org/x'" if rng.random() < 0.3 else ""
    abstract = f"<abstract>{children(rng, rng.randint(0, 4))}</abstract>" if rng.random() < 0.9 else ""
    body = f"<body>{children(rng, rng.randint(0, 5))}</body>" if rng.random() < 0.9 else ""
    sub = ("<sub-article><front-stub><article-id pub-id-type='pmc'>999</article-id></front-stub>"
           "</sub-article>") if rng.random() < 0.15 else ""
    doc = f"<article{ns}><front><article-meta>{''.join(ids)}{abstract}</article-meta></front>{body}{sub}</article>"
    if rng.random() < 0.05:
        doc = doc[: rng.randint(0, len(doc))]          # a cut-off file
    return doc.encode("utf-8")


def test_extraction_matches_dom_walk(spark):
    # Documents generated here are made up for the test, some cut off on purpose.
    rng = random.Random(11)
    docs = [document(rng) for _ in range(1500)]
    df = spark.createDataFrame([(f"d/{i}.nxml", bytearray(d)) for i, d in enumerate(docs)],
                               "path string, content binary")
    got = {r.path: (r.pmc_id, r.abstract, r.full_text)
           for r in ex.article_fields(parse_articles(df), ABBREVS).collect()}
    bad = []
    for i, d in enumerate(docs):
        e = brute.extract(d, set(ABBREVS))
        want = (e["pmc_id"], e["abstract"], e["full_text"])
        if got[f"d/{i}.nxml"] != want:
            bad.append((d.decode("utf-8", "replace"), got[f"d/{i}.nxml"], want))
    assert not bad, bad[:3]
