"""Articles in tar archives: names, damage, and the same rows as from the files themselves."""

import io
import tarfile
import tempfile

import pytest

from absforge.functions.text import DEFAULT_ABBREVIATIONS
from absforge.operators.extract import extract_articles
from absforge.sources import packages

from test_golden import ARTICLE

LONG = "J/" + "deep/" * 60 + "n" * 150 + ".nxml"


def archive(path, files, form=tarfile.PAX_FORMAT):
    with tarfile.open(path, "w:gz", format=form) as out:
        for name, data in files:
            member = tarfile.TarInfo(name)
            if data is None:
                member.type = tarfile.DIRTYPE
            else:
                member.size = len(data)
            member.mtime = 1_500_000_000
            out.addfile(member, io.BytesIO(data or b""))


@pytest.fixture
def root():
    """Made-up packages: hidden, non-ASCII, very long and repeated names, and members to leave out."""
    folder = tempfile.mkdtemp(prefix="absforge-packages-")
    archive(f"{folder}/one.tar.gz", [
        ("J", None), ("J/a.nxml", ARTICLE), ("J/.hidden.nxml", ARTICLE), ("J/größe α.nxml", ARTICLE), (LONG, ARTICLE),
        ("J/a.pdf", b"%PDF"), ("J/b.NXML", ARTICLE), ("J/empty.nxml", b""), ("J/folder.nxml", None)])
    archive(f"{folder}/two.tgz", [("J/a.nxml", ARTICLE), (LONG, ARTICLE)], tarfile.GNU_FORMAT)
    archive(f"{folder}/none.tar.gz", [])
    return folder


def test_rows_equal_those_of_the_files(spark, root):
    got = packages.extract_articles_from_packages(spark, root, DEFAULT_ABBREVIATIONS).collect()
    names = ["J/a.nxml", "J/.hidden.nxml", "J/größe α.nxml", LONG, "J/a.nxml", LONG]
    files = spark.createDataFrame([(n, ARTICLE) for n in names], "path string, content binary")
    assert sorted(got) == sorted(extract_articles(files, DEFAULT_ABBREVIATIONS).collect())
    every = packages.read_packages(spark, root).collect()
    assert len(every) == 9 and {r.length == len(r.content) for r in every} == {True}
    assert {r.package for r in every} == {"one.tar.gz", "two.tgz"}


def test_small_batches_hold_the_same(spark, root, monkeypatch):
    reader = packages.PackageReader(root, ".nxml")
    whole = [r for p in reader.partitions() for b in reader.read(p) for r in b.to_pylist()]
    monkeypatch.setattr(packages, "_BATCH_BYTES", 1)
    single = [b.to_pylist() for p in reader.partitions() for b in reader.read(p)]
    assert [r for b in single for r in b] == whole and all(len(b) == 1 for b in single if b[0]["length"])


@pytest.mark.parametrize("damage", [lambda d: d[:len(d) // 2], lambda d: d[:-6], lambda d: b"no archive at all",
                                    lambda d: d[:300] + bytes(50) + d[350:]])
def test_damage_is_named(root, damage):
    with open(f"{root}/one.tar.gz", "rb") as src:
        data = damage(src.read())
    with pytest.raises(packages.PackageError, match="damaged package x.tar.gz"):
        list(packages.members(io.BytesIO(data), "x.tar.gz"))
