"""Directory scans of a corpus tree, the command line build, and the versioned dataset table."""

import os
import tempfile

from absforge.functions.text import DEFAULT_ABBREVIATIONS
from absforge.plans import build as bd
from absforge.sources import corpus
from absforge.sources import shards as sh

from test_golden import ARTICLE


def make_tree(root):
    """A small made-up corpus tree: two articles at different depths plus files to ignore."""
    docs = {
        "J_One/a1.nxml": ARTICLE,
        "J_Two/suppl/a2.nxml": ARTICLE.replace(b">123<", b">456<"),
        "J_Two/a2.pdf": b"%PDF-1.4 made up",
        "J_Two/B.NXML": ARTICLE,
        "notes.txt": b"made up",
        # Hidden and empty article files count like any other.
        "_b.nxml": ARTICLE.replace(b">123<", b">789<"),
        ".c.nxml": b"",
        "_j/d.nxml": b"",
    }
    for rel, data in docs.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)


ARTICLES = [".c.nxml", "J_One/a1.nxml", "J_Two/suppl/a2.nxml", "_b.nxml", "_j/d.nxml"]


def check_build(spark, out, with_list=True):
    if with_list:
        assert sorted(r.value for r in spark.read.text(f"{out}/filelist").collect()) == ARTICLES
    assert os.path.isfile(f"{out}/vocab")
    ids = sorted(r.value for r in spark.read.text(f"{out}/ids").collect())
    assert ids == ["pmc123", "pmc456", "pmc789"]
    written = [os.path.join(d, n) for d, _, names in os.walk(f"{out}/chunked") for n in names]
    assert 1 <= len(written) <= 3 and all(w.endswith(".bin") for w in written)
    assert sh.read_shard_files(spark, out, "chunked/*/*.bin").count() == 3
    assert set(os.listdir(out)) == {"vocab", "ids", "chunked"} | ({"filelist"} if with_list else set())


def test_built_in_abbreviations_are_the_listed_ones(spark, sf001):
    assert sorted(DEFAULT_ABBREVIATIONS) == corpus.abbreviations(spark, sf001)


def test_dataset_table_switches_versions(spark, sf001):
    from absforge.plans import jobs
    table = tempfile.mkdtemp(prefix="absforge-table-")
    dataset = jobs.dataset_of(spark, sf001)
    first = bd.write_dataset_table(dataset, table)
    n = bd.read_dataset_table(spark, table).count()
    second = bd.write_dataset_table(dataset, table)
    assert first != second
    assert bd.read_dataset_table(spark, table).count() == n == dataset.count()


def test_cli_from_listing_and_manifest(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="absforge-out-")
    bd.main(["-i", f"{sf001}/nxml_files.parquet", "-o", out, "-np", "8",
             "--abbreviations", f"{sf001}/sentence_abbreviations.parquet",
             "--manifest", f"{sf001}/manifest.parquet"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    from absforge.plans import jobs
    want = {r.split: str(r.articles) for r in jobs.build_dataset_from_manifest(spark, sf001).collect()}
    assert printed == want
    assert os.path.isfile(f"{bd.current(out)}/vocab")
