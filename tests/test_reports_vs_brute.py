"""Statistics, reports, splits and shard queries against plain-Python versions over whole tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from absforge.functions import codec
from absforge.plans import jobs

SCALES = ["sf0.01", "odd"]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class Corpus:
    """Everything the brute-force checks need about one folder of tables."""

    def __init__(self, folder):
        self.folder = folder
        self.abbrevs = {r["abbrev"] for r in table(folder, "sentence_abbreviations")}
        self.files = table(folder, "nxml_files")
        self.fields = {}
        for row in self.files:
            if row["path"].rsplit("/", 1)[-1].endswith(".nxml"):
                self.fields[row["path"]] = brute.extract(row["content"], self.abbrevs)
        self.complete = {p: e for p, e in self.fields.items()
                         if e["pmc_id"] is not None and e["abstract"] is not None
                         and e["full_text"] is not None}
        self.processed = {p: (brute.tokenize(e["abstract"], self.abbrevs),
                              brute.tokenize(e["full_text"], self.abbrevs))
                          for p, e in self.complete.items()}
        self.split = {p: brute.split_of(e["pmc_id"]) for p, e in self.complete.items()}


@pytest.fixture(scope="module", params=SCALES)
def corpus(request):
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def bag(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_parse_articles(spark, corpus):
    got = {r.path: r for r in jobs.parse_articles(spark, corpus.folder).collect()}
    assert set(got) == set(corpus.fields)
    for path, e in corpus.fields.items():
        g = got[path]
        assert g.well_formed == e["well_formed"], path
        if not e["well_formed"]:
            assert (g.ids, g.abstract_children, g.body_children) == (None, None, None)
            continue
        assert g.ids == len(e["ids"])


def test_parse_error_report(spark, corpus):
    got = {(r.path, r.length) for r in jobs.parse_error_report(spark, corpus.folder).collect()}
    lengths = {r["path"]: r["length"] for r in corpus.files}
    assert got == {(p, lengths[p]) for p, e in corpus.fields.items() if not e["well_formed"]}


def test_incomplete_report(spark, corpus):
    got = {r.path: (r.well_formed, r.no_pmc_id, r.no_abstract, r.no_full_text)
           for r in jobs.incomplete_article_report(spark, corpus.folder).collect()}
    want = {p: (e["well_formed"], e["pmc_id"] is None, e["abstract"] is None,
                e["full_text"] is None)
            for p, e in corpus.fields.items() if p not in corpus.complete}
    assert got == want


def test_lengths_and_statistics(spark, corpus):
    got = {r.path: r for r in jobs.tokens_per_article(spark, corpus.folder).collect()}
    per_split = defaultdict(list)
    for path, (pa, pf) in corpus.processed.items():
        a, f = pa.split(), pf.split()
        g = got[path]
        assert (g.split, g.abstract_tokens, g.article_tokens) == (corpus.split[path], len(a), len(f))
        assert (g.abstract_sections, g.abstract_sentences, g.body_sections) == \
            (a.count("<sec>"), a.count("<s>"), f.count("<sec>"))
        per_split[corpus.split[path]].append((len(a), len(f)))
    stats = {r.split: r for r in jobs.dataset_statistics(spark, corpus.folder).collect()}
    assert set(stats) == set(per_split)
    for split, vals in per_split.items():
        assert stats[split].articles == len(vals)
        assert stats[split].max_article_tokens == max(v[1] for v in vals)
        assert math.isclose(stats[split].mean_abstract_tokens, sum(v[0] for v in vals) / len(vals))
    exact = {(r.split, r.field): (r.p50, r.p90, r.p99)
             for r in jobs.length_quantiles(spark, corpus.folder).collect()}
    approx = {(r.split, r.field): (r.p50, r.p90, r.p99)
              for r in jobs.approx_length_quantiles(spark, corpus.folder).collect()}
    for split, vals in per_split.items():
        for field, idx in (("abstract", 0), ("article", 1)):
            xs = sorted(v[idx] for v in vals)
            n = len(xs)
            want = tuple(xs[math.ceil(q * n / 100) - 1] for q in (50, 90, 99))
            assert exact[(split, field)] == want
            for q, got_q in zip((0.5, 0.9, 0.99), approx[(split, field)]):
                lo = xs[max(1, math.floor((q - 0.01) * n)) - 1]
                hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
                assert lo <= got_q <= hi and got_q in xs


def test_abstract_sentences(spark, corpus):
    want = Counter()
    for path, (pa, _) in corpus.processed.items():
        sec, sent, tokens = -1, -1, pa.split()
        for i, tok in enumerate(tokens):
            if tok == "<sec>":
                sec, sent = sec + 1, -1
            elif tok == "<s>":
                sent += 1
                want[(path, sec, sent, " ".join(tokens[i + 1:tokens.index("</s>", i)]))] += 1
    got = bag(jobs.abstract_sentences(spark, corpus.folder),
              "path", "section_idx", "sentence_idx", "sentence")
    assert got == want


def test_section_reports(spark, corpus):
    hist = Counter(len(e["abs_sections"]) for e in corpus.complete.values())
    assert bag(jobs.abstract_section_histogram(spark, corpus.folder), "sections", "articles") == \
        Counter({(k, v): 1 for k, v in hist.items()})
    titles, articles = Counter(), defaultdict(set)
    for path, e in corpus.complete.items():
        for part, secs in (("abstract", e["abs_sections"]), ("body", e["body_sections"])):
            for _, text in secs:
                m = re.search(r"<t>(.*?)</t>", text)
                if m:
                    key = (part, brute.norm(m.group(1)))
                    titles[key] += 1
                    articles[key].add(path)
    got = {(r.part, r.title): (r.sections, r.articles)
           for r in jobs.section_title_counts(spark, corpus.folder).collect()}
    assert got == {k: (v, len(articles[k])) for k, v in titles.items()}


def test_journal_and_corpus_summaries(spark, corpus):
    def directory(p):
        return p.split("/", 1)[0] if "/" in p else ""
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for p in corpus.fields:
        w = want[directory(p)]
        w[0] += 1
        if p in corpus.complete:
            w[1] += 1
            w[2 + ("train", "val", "test").index(corpus.split[p])] += 1
    got = {r.directory: [r.article_files, r.complete, r.train, r.val, r.test]
           for r in jobs.journal_article_counts(spark, corpus.folder).collect()}
    assert got == dict(want)
    summary = {r.directory: (r.files, r.article_files, r.bytes, r.empty_files)
               for r in jobs.corpus_file_summary(spark, corpus.folder).collect()}
    expect = defaultdict(lambda: [0, 0, 0, 0])
    for f in corpus.files:
        e = expect[directory(f["path"])]
        e[0] += 1
        e[1] += f["path"].rsplit("/", 1)[-1].endswith(".nxml")
        e[2] += f["length"]
        e[3] += f["length"] == 0
    assert summary == {k: tuple(v) for k, v in expect.items()}


def test_splits_and_counts(spark, corpus):
    got = {r.split: (r.articles, r.distinct_ids) for r in jobs.split_counts(spark, corpus.folder).collect()}
    want = defaultdict(lambda: [0, set()])
    for p, e in corpus.complete.items():
        want[corpus.split[p]][0] += 1
        want[corpus.split[p]][1].add(e["pmc_id"])
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}
    shards = jobs.assign_shards(spark, corpus.folder).collect()
    per = Counter((r.split, r.shard) for r in shards)
    sizes = Counter(r.split for r in shards)
    for (split, shard), n in per.items():
        assert 0 <= shard < 1000
        assert n <= 2 * math.ceil(sizes[split] / 1000) + 3
    sample = {r.path for r in jobs.sample_articles(spark, corpus.folder).collect()}
    assert sample <= set(corpus.complete)
    n = len(corpus.complete)
    assert abs(len(sample) - n * 0.5) <= 4 * math.sqrt(n * 0.25) + 1
    assert sample == {r.path for r in jobs.sample_articles(spark, corpus.folder).collect()}


def test_duplicates_and_manifest(spark, corpus):
    content = {r["path"]: r["content"] for r in corpus.files}
    by_id = defaultdict(list)
    for p, e in corpus.complete.items():
        by_id[e["pmc_id"]].append(p)
    want = {k: (len(v), sorted(v, key=lambda s: s.encode()),
                len({hashlib.sha256(content[p]).digest() for p in v}) == 1)
            for k, v in by_id.items() if len(v) > 1}
    got = {r.pmc_id: (r.files, list(r.paths), r.identical)
           for r in jobs.duplicate_pmc_ids(spark, corpus.folder).collect()}
    assert got == want

    paths = {r["path"] for r in corpus.files}
    seen, expect = set(), {}
    for line in sorted(table(corpus.folder, "manifest"), key=lambda r: r["line_no"]):
        p = line["path"]
        p = p[:-1] if p.endswith("\r") else p
        p = p[2:] if p.startswith("./") else p
        problem = None
        if p == "":
            problem = "empty"
        elif p not in paths:
            problem = "missing"
        elif not p.rsplit("/", 1)[-1].endswith(".nxml"):
            problem = "not_article"
        elif p in seen:
            problem = "repeated"
        seen.add(p)
        if problem:
            expect[line["line_no"]] = (p, problem)
    got = {r.line_no: (r.path, r.problem) for r in jobs.manifest_check(spark, corpus.folder).collect()}
    assert got == expect


def test_published_ids(spark, corpus):
    names = {"train_ids.txt": "train", "val_ids.txt": "val", "test_ids.txt": "test"}
    named = defaultdict(lambda: [set(), 0])
    for r in table(corpus.folder, "published_ids"):
        m = re.fullmatch(r"(?i:pmc)([0-9]+)", r["line"].strip())
        if m and r["file"] in names:
            named[m.group(1)][0].add(names[r["file"]])
            named[m.group(1)][1] += 1
    complete_ids = {e["pmc_id"].strip() for e in corpus.complete.values()}
    got = {r.pmc_id: (list(r.lists), r.lines, r.complete)
           for r in jobs.published_ids_check(spark, corpus.folder).collect()}
    assert got == {k: (sorted(v[0]), v[1], k in complete_ids) for k, v in named.items()}
    want_rows = Counter()
    for p, e in corpus.complete.items():
        for split in named.get(e["pmc_id"].strip(), [set()])[0]:
            want_rows[(p, e["pmc_id"], split)] += 1
    assert bag(jobs.split_by_published_ids(spark, corpus.folder), "path", "pmc_id", "split") == \
        want_rows
    agree = Counter()
    for (p, _, split), n in want_rows.items():
        agree[(split, corpus.split[p])] += n
    got_agree = {(r.published, r.computed): r.articles
                 for r in jobs.published_split_agreement(spark, corpus.folder).collect()}
    assert got_agree == dict(agree)


def test_marker_balance(spark, corpus):
    want = set()
    for p, (pa, pf) in corpus.processed.items():
        for field, text in (("abstract", pa), ("full_text", pf)):
            t = text.split()
            c = [t.count(m) for m in ("<sec>", "</sec>", "<s>", "</s>", "<t>", "</t>")]
            if c[0] != c[1] or c[2] != c[3] or c[4] != c[5]:
                want.add((p, field, *c))
    got = {(r.path, r.field, r.sec_open, r.sec_close, r.s_open, r.s_close, r.t_open, r.t_close)
           for r in jobs.marker_balance_check(spark, corpus.folder).collect()}
    assert got == want


def test_shard_queries(spark, corpus):
    shards = table(corpus.folder, "shard_files")
    checks = {r["path"]: codec.check_shard(r["path"], r["content"])
              for r in shards if r["path"].endswith(".bin")}
    got = {r.path: (r.records, r.valid, r.bad_offset)
           for r in jobs.validate_shards(spark, corpus.folder).collect()}
    assert got == checks
    valid = [r for r in shards if r["path"] in checks and checks[r["path"]][1]]
    records = [(r["path"], i, a, b) for r in valid for i, _, a, b in codec.iter_records(r["path"], r["content"])]
    assert bag(jobs.examples_to_table(spark, corpus.folder), "path", "record_idx", "article", "abstract") == \
        Counter(records)
    matched = sorted((r for r in shards if re.fullmatch(r"chunked/test/[^./][^/]*\.bin", r["path"])),
                     key=lambda r: r["path"].encode())
    order = [(r["path"], i) for r in matched for i, *_ in codec.iter_records(r["path"], r["content"])]
    got_read = {(r.path, r.record_idx): r.order_idx for r in jobs.read_examples(spark, corpus.folder).collect()}
    assert got_read == {k: i for i, k in enumerate(order)}
    epochs = jobs.shuffle_epochs(spark, corpus.folder).collect()
    for e in range(3):
        rows = sorted((r for r in epochs if r.epoch == e), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(len(order)))
        assert sorted((r.path, r.record_idx) for r in rows) == sorted(order)
    counts = Counter()
    for path, _, a, b in records:
        if path.startswith("chunked/train/"):
            counts.update(t for t in (a + " " + b).split() if t)
    want_vocab = brute.vocab(counts, 200_000)
    got_vocab = sorted((r.token_id, r.token, r.freq) for r in jobs.vocab_from_shards(spark, corpus.folder).collect())
    assert got_vocab == [(i, t, f) for i, (t, f) in enumerate(want_vocab)]


def test_sinks_and_builds(spark, corpus):
    counts = brute.count_tokens(v for p, v in corpus.processed.items() if corpus.split[p] == "train")
    vocab = brute.vocab(counts, 200_000)
    lines = sorted((r.line_no, r.line) for r in jobs.write_vocab(spark, corpus.folder).collect())
    assert lines == [(i, f"{t} {i}") for i, (t, _) in enumerate(vocab)]
    ids = bag(jobs.write_split_ids(spark, corpus.folder), "split", "line")
    assert ids == Counter((corpus.split[p], "pmc" + e["pmc_id"]) for p, e in corpus.complete.items())
    per_split = Counter(corpus.split.values())
    assert {r.split: r.articles for r in jobs.build_dataset(spark, corpus.folder).collect()} == \
        dict(per_split)
    written = {r.split: r for r in jobs.write_examples(spark, corpus.folder).collect()}
    for split, n in per_split.items():
        assert written[split].records == n
        expected_bytes = sum(len(codec.encode_record(pf, pa)) for p, (pa, pf) in corpus.processed.items()
                             if corpus.split[p] == split)
        assert written[split].bytes == expected_bytes
    for r in jobs.examples_round_trip(spark, corpus.folder).collect():
        assert (r.records, r.missing, r.extra) == (per_split[r.split], 0, 0)


def test_approximations(spark, corpus):
    train = [v for p, v in corpus.processed.items() if corpus.split[p] == "train"]
    counts = brute.count_tokens(train)
    total = sum(counts.values())
    s, e = 1e-4, 1e-5
    got = {r.token: r.est_freq for r in jobs.approx_token_counts(spark, corpus.folder).collect()}
    for tok, f in counts.items():
        if f >= s * total:
            assert tok in got
        if f < (s - e) * total:
            assert tok not in got
    for tok, est in got.items():
        assert abs(est - counts[tok]) <= e * total
    distinct = {r.split: r.distinct_tokens for r in jobs.approx_distinct_tokens(spark, corpus.folder).collect()}
    for split in set(corpus.split.values()):
        exact = len({t for p, (pa, pf) in corpus.processed.items() if corpus.split[p] == split
                     for t in (pa + " " + pf).split()})
        if exact <= 1000:
            assert distinct[split] == exact
        else:
            assert abs(distinct[split] - exact) <= 0.05 * exact


def test_build_from_manifest_counts_each_line(spark, corpus):
    by_path = {r["path"]: r for r in corpus.files}
    want = Counter()
    for line in table(corpus.folder, "manifest"):
        p = line["path"]
        p = p[:-1] if p.endswith("\r") else p
        p = p[2:] if p.startswith("./") else p
        if p not in by_path:
            continue
        e = brute.extract(by_path[p]["content"], corpus.abbrevs)
        if e["pmc_id"] is not None and e["abstract"] is not None and e["full_text"] is not None:
            want[brute.split_of(e["pmc_id"])] += 1
    got = {r.split: r.articles for r in jobs.build_dataset_from_manifest(spark, corpus.folder).collect()}
    assert got == dict(want)


def test_id_entries_and_flattened_sections(spark, corpus):
    want_ids, want_sections = set(), set()
    for path, e in corpus.fields.items():
        if not e["well_formed"]:
            continue
        for pos, el in enumerate(e["ids"]):
            texts = brute.direct_texts(el)
            node, inside = el.parentNode, False
            while node is not None and node.nodeType == node.ELEMENT_NODE:
                inside = inside or brute.local(node) == "sub-article"
                node = node.parentNode
            want_ids.add((path, pos, el.getAttribute("pub-id-type") if el.hasAttribute("pub-id-type")
                          else None, texts[0] if texts else None, inside))
    for row in corpus.files:
        path = row["path"]
        if path not in corpus.fields or not corpus.fields[path]["well_formed"]:
            continue
        from xml.dom import minidom
        doc = minidom.parseString(row["content"])
        elements = list(brute.preorder(doc.documentElement))
        for part in ("abstract", "body"):
            el = next((x for x in elements if brute.local(x) == part), None)
            if el is not None:
                for i, s in enumerate(brute.section_nodes(el)):
                    want_sections.add((path, part, i, brute.section_text(s)))
    got_ids = {(r.path, r.position, r.id_type, r.value, r.in_sub_article)
               for r in jobs.article_id_entries(spark, corpus.folder).collect()}
    assert got_ids == want_ids
    got_sections = {(r.path, r.part, r.section_idx, r.text)
                    for r in jobs.flatten_sections(spark, corpus.folder).collect()}
    assert got_sections == want_sections
    got_pmc = {r.path: r.pmc_id for r in jobs.extract_article_id(spark, corpus.folder).collect()}
    assert got_pmc == {p: e["pmc_id"] for p, e in corpus.fields.items()}


def test_read_article_files(spark, corpus):
    content = {r["path"]: r["content"] for r in corpus.files}
    want = {}
    for line in table(corpus.folder, "manifest"):
        p = line["path"]
        p = p[:-1] if p.endswith("\r") else p
        p = p[2:] if p.startswith("./") else p
        want[line["line_no"]] = (p, p.rsplit("/", 1)[-1], content.get(p))
    got = {r.line_no: (r.path, r.file_name, None if r.content is None else bytes(r.content))
           for r in jobs.read_article_files(spark, corpus.folder).collect()}
    assert got == want


def test_file_list_and_dataset_table(spark, corpus):
    got = sorted(r.path for r in jobs.list_article_files(spark, corpus.folder).collect())
    assert got == sorted(corpus.fields)
    rows = jobs.write_dataset_table(spark, corpus.folder).collect()
    assert sorted(r.path for r in rows) == sorted(corpus.complete)
    for r in rows:
        assert (r.split, r.processed_abstract, r.processed_full_text) == \
            (corpus.split[r.path], *corpus.processed[r.path])


def test_remaining_wrappers(spark, corpus):
    f = corpus.folder
    assert {r.path: r.abstract for r in jobs.build_abstract(spark, f).collect()} == \
        {p: e["abstract"] for p, e in corpus.fields.items()}
    assert {r.path: r.full_text for r in jobs.build_full_text(spark, f).collect()} == \
        {p: e["full_text"] for p, e in corpus.fields.items()}
    assert sorted(r.path for r in jobs.filter_complete_articles(spark, f).collect()) == \
        sorted(corpus.complete)
    assert {r.path: (r.processed_abstract, r.processed_full_text)
            for r in jobs.tokenize_articles(spark, f).collect()} == corpus.processed

    by_split = defaultdict(Counter)
    for p, (pa, pf) in corpus.processed.items():
        by_split[corpus.split[p]].update((pa + " " + pf).split())
    got = defaultdict(dict)
    for r in jobs.token_counts_by_split(spark, f).collect():
        got[r.split][r.token] = r.freq
    assert {k: dict(v) for k, v in by_split.items()} == dict(got)

    train = by_split["train"]
    vocab = {t for t, _ in brute.vocab(train, 200_000)}
    [report] = jobs.vocab_size_report(spark, f).collect()
    assert (report.train_articles, report.train_tokens, report.distinct_tokens, report.vocab_size) \
        == (sum(1 for s in corpus.split.values() if s == "train"), sum(train.values()),
            len(train), len(vocab))
    markers = {"<s>", "</s>", "<sec>", "</sec>"}
    for r in jobs.vocabulary_coverage(spark, f).collect():
        counts = {t: n for t, n in by_split[r.split].items() if t not in markers}
        tokens = sum(counts.values())
        oov = sum(n for t, n in counts.items() if t not in vocab)
        assert (r.tokens, r.oov) == (tokens, oov) and math.isclose(r.oov_rate, oov / tokens)

    published = Counter(r.split for r in jobs.split_by_published_ids(spark, f).collect())
    assert {r.split: r.articles for r in jobs.build_dataset_published_split(spark, f).collect()} \
        == dict(published)


def test_shard_split_statistics(spark, corpus):
    shards = table(corpus.folder, "shard_files")
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for r in shards:
        if not r["path"].endswith(".bin"):
            continue
        n, valid, _ = codec.check_shard(r["path"], r["content"])
        if not valid:
            continue
        s = stats[r["path"].split("chunked/", 1)[1].split("/", 1)[0]]
        s[0] += 1
        for _, _, article, abstract in codec.iter_records(r["path"], r["content"]):
            s[1] += 1
            s[2] += len(article.split())
            s[3] += len(abstract.split())
    got = {r.split: r for r in jobs.shard_split_statistics(spark, corpus.folder).collect()}
    assert set(got) == set(stats)
    for split, (files, records, a_tok, b_tok) in stats.items():
        g = got[split]
        assert (g.files, g.records) == (files, records)
        if records:
            assert math.isclose(g.mean_article_tokens, a_tok / records)
            assert math.isclose(g.mean_abstract_tokens, b_tok / records)
        else:
            assert g.mean_article_tokens is None and g.mean_abstract_tokens is None


def test_section_lengths(spark, corpus):
    want = Counter()
    for path, e in corpus.complete.items():
        for part, sections in (("abstract", e["abs_sections"]), ("body", e["body_sections"])):
            for section in sections:
                text = section if isinstance(section, str) else section[-1]
                n = len(text.split())
                low = n if n <= 20 else next((a for a, b in (
                    (21, 50), (51, 100), (101, 200), (201, 500), (501, 1000)) if n <= b), 1001)
                want[(corpus.split[path], part, low)] += 1
    got = {(r.split, r.part, r.min_words): r.sections
           for r in jobs.section_length_report(spark, corpus.folder).collect()}
    assert got == want


def test_split_drift(spark, corpus):
    counts = {}
    for path, texts in corpus.processed.items():
        counts.setdefault(corpus.split[path], Counter()).update(
            t for text in texts for t in text.split() if t not in ("<s>", "</s>", "<sec>", "</sec>"))
    train = counts["train"]
    got = {r.split: r for r in jobs.split_drift_report(spark, corpus.folder).collect()}
    assert set(got) == set(counts)
    assert got["train"].drift == 0 and got["train"].vocab_share == 1
    for split, c in counts.items():
        drift = sum(abs(c[t] / c.total() - train[t] / train.total()) for t in set(c) | set(train)) / 2
        assert (got[split].tokens, got[split].in_vocab) == (len(c), len(set(c) & set(train)))
        assert got[split].drift == pytest.approx(drift)


def test_abstract_novelty(spark, corpus):
    want = Counter()
    for path, texts in corpus.processed.items():
        abstract, article = ([t for t in text.split() if t not in (
            "<s>", "</s>", "<sec>", "</sec>", "<t>", "</t>")] for text in texts)
        for n in range(1, 5):
            known = {tuple(article[i:i + n]) for i in range(len(article) - n + 1)}
            grams = [tuple(abstract[i:i + n]) for i in range(len(abstract) - n + 1)]
            want[(corpus.split[path], n, "all")] += len(grams)
            want[(corpus.split[path], n, "new")] += sum(g not in known for g in grams)
    for r in jobs.abstract_novelty_report(spark, corpus.folder).collect():
        assert (r.ngrams, r.novel) == (want.pop((r.split, r.n, "all")), want.pop((r.split, r.n, "new")))
        assert r.novel_rate == pytest.approx(r.novel / r.ngrams)
    assert not want
