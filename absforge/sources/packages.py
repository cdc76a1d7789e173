"""Files inside gzip-compressed tar archives as rows, without unpacking the archives first.

An archive is a stream: it can only be read from its start, by one task. Members are handed on as they come, so
memory holds a few files whatever the archive's size. Contents of members that are not wanted are skipped.
"""

from __future__ import annotations

import gzip
import tarfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from absforge.operators.extract import extract_articles
from absforge.session import ship_package
from absforge.sources.corpus import ARTICLE_SUFFIX
from absforge.sources.shards import filesystem

PACKAGE_SUFFIXES = (".tar.gz", ".tgz")
SCHEMA = "package string, path string, modification_time timestamp, length long, content binary"
_ARROW = pa.schema([("package", pa.string()), ("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")),
                    ("length", pa.int64()), ("content", pa.binary())])
# Contents handed to Spark at a time; a larger file goes alone.
_BATCH_BYTES = 16 << 20


class PackageError(ValueError):
    """An archive is cut or damaged."""


@dataclass
class Package(InputPartition):
    full: str
    relative: str


def members(stream, name: str, suffix: str = "") -> Iterator[tuple[str, datetime, int, bytes]]:
    """(path, modification_time, length, content) of the regular files in an open archive whose names end in
    ``suffix``. Folders and links are left out. Damage raises an error that names the archive and the last
    member read before it."""
    last = None
    try:
        with gzip.GzipFile(fileobj=stream) as plain, tarfile.open(
                fileobj=plain, mode="r|", encoding="utf-8", errors="replace") as archive:
            for member in archive:
                if member.isreg() and member.name.endswith(suffix):
                    content = archive.extractfile(member).read()
                    if len(content) < member.size:
                        raise EOFError("cut inside a member")
                    yield (member.name, datetime.fromtimestamp(int(member.mtime), timezone.utc), member.size, content)
                last = member.name
            # The checksum that shows whether the archive is whole comes last.
            while plain.read(1 << 16):
                pass
    except (tarfile.TarError, EOFError, OSError, zlib.error) as error:
        raise PackageError(f"damaged package {name} after member {last!r}: {error}") from None


class PackageReader(DataSourceReader):
    """One input partition per archive, the largest first so that none of them is left for the end."""

    def __init__(self, root: str, suffix: str):
        self.root = root
        self.suffix = suffix

    def partitions(self) -> list[Package]:
        fs, base = filesystem(self.root)
        start = len(base.rstrip("/")) + 1
        found = [i for i in fs.get_file_info(pafs.FileSelector(base, recursive=True))
                 if i.type == pafs.FileType.File and i.base_name.endswith(PACKAGE_SUFFIXES)]
        return [Package(i.path, i.path[start:]) for i in sorted(found, key=lambda i: (-i.size, i.path))]

    def read(self, partition: Package) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem(self.root)
        held, size = [], 0
        # The archive's own compression is undone while reading it, not by the file system.
        with fs.open_input_stream(partition.full, compression=None) as stream:
            for member in members(stream, partition.relative, self.suffix):
                held.append((partition.relative, *member))
                size += member[2]
                if size >= _BATCH_BYTES:
                    yield _batch(held)
                    held, size = [], 0
        if held:
            yield _batch(held)


def _batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


class PackageDataSource(DataSource):
    """``spark.read.format("absforge_packages").option("path", root)``: the files in all archives below root.

    The option ``suffix`` keeps only members whose names end so.
    """

    @classmethod
    def name(cls) -> str:
        return "absforge_packages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PackageReader:
        return PackageReader(self.options["path"], self.options.get("suffix", ""))


def read_packages(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """(package, path, modification_time, length, content) of the files in all archives below ``root``.

    ``path`` is the member's name; a file that lies in two archives has two rows.
    """
    ship_package(spark)
    spark.dataSource.register(PackageDataSource)
    return spark.read.format(PackageDataSource.name()).option("path", root).option("suffix", suffix).load()


def extract_articles_from_packages(spark: SparkSession, root: str, abbreviations: Sequence[str]) -> DataFrame:
    """Complete articles (path, file_name, pmc_id, abstract, full_text) of the archives below ``root``."""
    return extract_articles(read_packages(spark, root, ARTICLE_SUFFIX), abbreviations)
