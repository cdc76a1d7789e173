"""Binary example shards as Spark sources and sinks.

Reading works on any DataFrame of files with ``path`` and ``content`` (Spark's ``binaryFile``
source, or a stored listing of shard files): records are decoded on the executors, one file per
row, Arrow batch by Arrow batch.

Writing goes through the ``absforge_shards`` Python data source. Each task streams its rows,
grouped by (split, shard), into files under a staging folder of this write; the commit on the Spark driver
moves every finished file to ``chunked/<split>/<split>-<shard>.bin`` only after all tasks have
succeeded, so no half-written file ever appears under a final name. Files of earlier writes stay: a
set of shards is replaced by writing the new one into a new folder. A write removes nothing but its
own staging folder.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)

from absforge.functions import codec
from absforge.functions.batches import in_slices
from absforge.session import ship_package

RECORD_SCHEMA = "path string, record_idx long, article string, abstract string"
_RECORD_ARROW = pa.schema([("path", pa.string()), ("record_idx", pa.int64()),
                           ("article", pa.string()), ("abstract", pa.string())])
CHECK_SCHEMA = "path string, records long, valid boolean, bad_offset long"
_CHECK_ARROW = pa.schema([("path", pa.string()), ("records", pa.int64()),
                          ("valid", pa.bool_()), ("bad_offset", pa.int64())])


# --------------------------------------------------------------------------- globs

def glob_to_regex(pattern: str) -> str:
    """Anchored regex for a path glob: '*' and '?' stay inside one segment and never match a
    leading '.'; '[...]' is a character class; everything else is literal."""
    out, i, seg_start = [], 0, True
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            while i + 1 < len(pattern) and pattern[i + 1] == "*":
                i += 1
            out.append(r"(?!\.)[^/]*" if seg_start else r"[^/]*")
        elif ch == "?":
            out.append(r"(?!\.)[^/]" if seg_start else r"[^/]")
        elif ch == "[":
            end = pattern.find("]", i + 2)
            if end < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(re.escape(ch) if ch != "/" else "/")
        seg_start = ch == "/"
        i += 1
    return "^" + "".join(out) + "$"


def match_glob(files: DataFrame, pattern: str) -> DataFrame:
    return files.where(F.col("path").rlike(glob_to_regex(pattern)))


# --------------------------------------------------------------------------- reading

def _decode_batches(strict: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {"path": [], "record_idx": [], "article": [], "abstract": []}
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                try:
                    records = list(codec.iter_records(path, content or b""))
                except codec.ShardFormatError:
                    if strict:
                        raise
                    continue
                for idx, _, article, abstract in records:
                    cols["path"].append(path)
                    cols["record_idx"].append(idx)
                    cols["article"].append(article)
                    cols["abstract"].append(abstract)
            yield pa.RecordBatch.from_pydict(cols, schema=_RECORD_ARROW)
    return decode


def decode_shards(files: DataFrame) -> DataFrame:
    """(path, record_idx, article, abstract) of every record; a cut or undecodable record
    fails the job with an error naming the file and the record's byte offset."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_batches(True), RECORD_SCHEMA)


def decode_valid_shards(files: DataFrame) -> DataFrame:
    """Records of the files that validate; invalid files contribute nothing."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_batches(False), RECORD_SCHEMA)


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path").to_pylist(),
                                 batch.column("content").to_pylist()):
            records, valid, offset = codec.check_shard(path, content or b"")
            rows.append({"path": path, "records": records, "valid": valid, "bad_offset": offset})
        yield pa.RecordBatch.from_pylist(rows, schema=_CHECK_ARROW)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        counts = [codec.count_records(p, c or b"")
                  for p, c in zip(paths, batch.column("content").to_pylist())]
        yield pa.RecordBatch.from_pydict({"path": paths, "_n": counts})


def record_counts(files: DataFrame) -> DataFrame:
    """(path, _n): records per file from the length prefixes alone (payloads not decoded)."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_count_batches, "path string, _n long")


def validate_shards(files: DataFrame) -> DataFrame:
    """(path, records, valid, bad_offset) for every file whose name ends in '.bin'."""
    ship_package(files.sparkSession)
    bins = files.where(F.col("path").endswith(".bin"))
    return bins.select("path", "content").mapInArrow(_check_batches, CHECK_SCHEMA)


def split_of_path(path_col) -> F.Column:
    """The path segment after 'chunked/'."""
    return F.regexp_extract(path_col, r"(?:^|/)chunked/([^/]+)/", 1)


def read_examples(files: DataFrame, pattern: str) -> DataFrame:
    """Records of the files matching ``pattern``, with ``order_idx``: the position over the
    whole read in ascending byte order of path, then stored record order."""
    matched = match_glob(files, pattern)
    records = decode_shards(matched)
    offsets = record_counts(matched).select(
        "path", (F.sum("_n").over(Window.orderBy("path")) - F.col("_n")).alias("_off"))
    return (records.join(offsets, "path")
            .select("path", "record_idx", (F.col("_off") + F.col("record_idx")).alias("order_idx"),
                    "article", "abstract"))


def shuffle_epochs(files: DataFrame, pattern: str, epochs: int, seed: int) -> DataFrame:
    """(epoch, position, path, record_idx, article, abstract) for ``epochs`` passes; each epoch
    visits the matched files in an order fixed by (seed, epoch), records in stored order."""
    if epochs < 1:
        raise ValueError("epochs must be at least 1")
    matched = match_glob(files, pattern)
    if matched.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no shard file matches {pattern!r}")
    records = decode_shards(matched)
    visits = (record_counts(matched).select("path", "_n", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
                              .alias("epoch"))
              .withColumn("epoch", F.col("epoch").cast("int")))
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("epoch").cast("string"), F.col("path")))
    order = Window.partitionBy("epoch").orderBy(key, F.col("path"))
    starts = visits.select("epoch", "path", (F.sum("_n").over(order) - F.col("_n")).alias("_off"))
    return (records.join(starts, "path")
            .select("epoch", (F.col("_off") + F.col("record_idx")).alias("position"),
                    "path", "record_idx", "article", "abstract"))


def stream_records(src, name: str, offset: int = 0, idx: int = 0, upto: int | None = None
                   ) -> Iterator[tuple[int, int, str, str]]:
    """(record_idx, offset, article, abstract) of an open shard file, one record in memory at a time.

    Reading begins at the record ``idx``, which starts at ``offset``, and ends before the byte ``upto``. A cut or
    undecodable record raises an error with its offset.
    """
    src.seek(offset)
    end = src.size()
    while (upto is None or offset < upto) and (head := src.read(8)):
        if len(head) < 8:
            raise codec.ShardFormatError(name, offset, "cut inside the length prefix")
        (size,) = codec.RECORD_LENGTH.unpack(head)
        if size < 0 or offset + 8 + size > end:
            raise codec.ShardFormatError(name, offset, "cut inside the record")
        payload = src.read(size)
        try:
            _, _, article, abstract = next(codec.iter_records(name, head + payload))
        except codec.ShardFormatError as error:
            raise codec.ShardFormatError(name, offset, error.reason) from None
        yield idx, offset, article, abstract
        offset += 8 + size
        idx += 1


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose texts, the last two columns, reach _BATCH_CHARS together or less."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "") + len(row[-2] or "")
        if size >= _BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    columns = zip(*held) if held else [[]] * len(schema)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def salvage_records(files: DataFrame) -> DataFrame:
    """(path, record_idx, bad_offset, article, abstract) of a (path, content) table of shard files.

    Every record before a file's first bad one has a row. A file with a bad record has one more row, with its
    offset and nothing else. Each file is read once.
    """
    schema = pa.schema([("path", pa.string()), ("record_idx", pa.int64()), ("bad_offset", pa.int64()),
                        ("article", pa.string()), ("abstract", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                source = pa.BufferReader(content.as_buffer() if content.is_valid else b"")
                try:
                    for idx, _, article, abstract in stream_records(source, path):
                        yield (path, idx, None, article, abstract)
                except codec.ShardFormatError as error:
                    yield (path, None, error.offset, None, None)

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(
        lambda batches: _in_batches(rows(batches), schema),
        "path string, record_idx long, bad_offset long, article string, abstract string")


def read_shards_of(listing: DataFrame, root: str) -> DataFrame:
    """(split, shard, record_idx, article, abstract) of the shard files that ``listing`` (split, shard, version)
    names, below ``root``. Files are dealt over the tasks and read record by record."""
    schema = pa.schema([("split", pa.string()), ("shard", pa.int32()), ("record_idx", pa.int64()),
                        ("article", pa.string()), ("abstract", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base = filesystem(root)
        for batch in batches:
            for split, shard, version in zip(*(c.to_pylist() for c in batch.columns)):
                path = shard_path(f"{base.rstrip('/')}/{version}", split, shard)
                with fs.open_input_file(path) as src:
                    for idx, _, article, abstract in stream_records(src, path):
                        yield (split, shard, idx, article, abstract)

    ship_package(listing.sparkSession)
    tasks = int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = listing.select("split", F.col("shard").cast("int"), "version").repartition(tasks, "split", "shard")
    return dealt.mapInArrow(lambda batches: _in_batches(rows(batches), schema),
                            "split string, shard int, record_idx long, article string, abstract string")


INDEX_SCHEMA = "path string, record_idx long, byte_offset long, byte_length long"
# Bytes of a shard that one step reads, at most and but for a longer record.
PART_BYTES = 64 << 20


def index_records(files: DataFrame, root: str) -> DataFrame:
    """(path, record_idx, byte_offset, byte_length) of the records in shard ``files`` (path, relative to ``root``).

    The bytes are those of the length field and the payload. A damaged file has its records before the first bad
    one. Files are read record by record; each is listed by one task.
    """
    schema = pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("record_idx", "byte_offset", "byte_length"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = []
                with fs.open_input_file(f"{base.rstrip('/')}/{path}") as src:
                    try:
                        for idx, offset, _, _ in stream_records(src, path):
                            found.append((path, idx, offset, src.tell() - offset))
                    except codec.ShardFormatError:
                        pass  # the index ends where the good records do
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    ship_package(files.sparkSession)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(tasks, "path").mapInArrow(run, INDEX_SCHEMA)


def read_indexed(index: DataFrame, root: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The records that ``index`` names, with article and abstract.

    A shard is read in parts of ``part_bytes``, each from its first record on and by any task, so a large shard
    is no longer the work of one. The index may be cut to some records; those between the first and the last of
    a part are read with them and left out.
    """
    schema = pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("record_idx", "byte_offset", "byte_length")),
                        ("article", pa.string()), ("abstract", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base = filesystem(root)
        for batch in batches:
            for path, start, upto, first, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                wanted = set(wanted)
                with fs.open_input_file(f"{base.rstrip('/')}/{path}") as src:
                    for idx, offset, article, abstract in stream_records(src, path, start, first, upto):
                        if idx in wanted:
                            yield (path, idx, offset, src.tell() - offset, article, abstract)

    ship_package(index.sparkSession)
    part = F.floor(F.col("byte_offset") / part_bytes).alias("part")
    parts = index.groupBy("path", part).agg(
        F.min("byte_offset").alias("start"), F.max(F.col("byte_offset") + F.col("byte_length")).alias("upto"),
        F.min("record_idx").alias("first"), F.collect_list("record_idx").alias("wanted"))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "path", "part").drop("part").mapInArrow(
        lambda batches: _in_batches(rows(batches), schema), INDEX_SCHEMA + ", article string, abstract string")


def with_places(records: DataFrame) -> DataFrame:
    """Add to records (path, record_idx) their ``split``, ``place`` and ``total``, the records of the split.

    Places count from 0 in the order of path and record. They come from one count per file, so no record is
    sorted; ``records`` is read twice.
    """
    order = Window.partitionBy("split").orderBy("path")
    files = records.groupBy(split_of_path(F.col("path")).alias("split"), "path").agg(F.count("*").alias("_n"))
    files = files.select("path", "split", (F.sum("_n").over(order) - F.col("_n")).alias("_before"),
                         F.sum("_n").over(Window.partitionBy("split")).alias("total"))
    return records.join(files, "path").withColumn("place", F.col("_before") + F.col("record_idx")).drop("_before")


# Rounds of the shuffle; half the records change places in each.
SHUFFLE_ROUNDS = 64


def shuffled_place(place: Column, total: Column, *key: Column) -> Column:
    """Where a random permutation of the numbers below ``total``, chosen by ``key``, puts ``place``.

    This is the swap-or-not shuffle: every round pairs the numbers by a random sum and swaps each pair or not, by
    a hash of its larger number. So each number finds its place alone, and nothing is sorted.
    """
    def swapped(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, i), total) - x, total)
        return F.when(F.pmod(F.xxhash64(i, *key, F.greatest(x, other)), F.lit(2)) == 0, x).otherwise(other)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), place.cast("long"), swapped)


def shuffle_examples(records: DataFrame, epochs: int, seed: int) -> DataFrame:
    """(epoch, split, position, path, record_idx, article, abstract): all records in a new random order per epoch.

    Records of all shards of a split are mixed. ``records`` (path, record_idx, article, abstract) is read twice,
    so pass a staged table; seed and records alone fix the order.
    """
    if epochs < 1:
        raise ValueError("epochs must be at least 1")
    rows = with_places(records).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    position = shuffled_place(F.col("place"), F.col("total"), F.lit(seed), F.col("epoch"), F.col("split"))
    return rows.select("epoch", "split", position.alias("position"), "path", "record_idx", "article", "abstract")


# --------------------------------------------------------------------------- writing

def shard_path(root: str, split: str, shard: int | str) -> str:
    return f"{root}/chunked/{split}/{split}-{shard}.bin"


WRITE_SCHEMA = "split string, shard int, article string, abstract string"
READ_SCHEMA = "path string, record_idx long, article string, abstract string"
_COMMIT_THREADS = 16
# Characters of records handed to Spark at a time.
_BATCH_CHARS = 8 << 20


@dataclass
class ShardFiles(WriterCommitMessage):
    """Files one task staged: (split, shard, staged path, records, bytes)."""
    files: list = field(default_factory=list)


def filesystem(uri: str):
    """(pyarrow file system, path) for a local path, a file: URI or any URI pyarrow supports."""
    import pyarrow.fs as pafs
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri)


class ShardWriter(DataSourceArrowWriter):
    def __init__(self, root: str, run_id: str, splits: list[str], tag: str = ""):
        self.root = root.rstrip("/")
        self.tag = tag
        self.run_id = run_id
        self.splits = splits

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ShardFiles:
        fs, root = filesystem(self.root)
        staging = f"{root}/_staging-{self.run_id}"
        attempt = uuid.uuid4().hex[:12]
        done, current, out, count, size = [], None, None, 0, 0

        def close():
            if out is not None:
                out.close()
                done.append((current[0], current[1], current[2], count, size))

        for batch in in_slices(iterator):
            cols = batch.to_pydict()
            for split, shard, article, abstract in zip(cols["split"], cols["shard"],
                                                       cols["article"], cols["abstract"]):
                if current is None or (split, shard) != current[:2]:
                    close()
                    if split not in self.splits:
                        raise ValueError(f"split {split!r} is not one of {self.splits}")
                    path = f"{staging}/{split}/{split}-{shard}.bin.{attempt}"
                    fs.create_dir(f"{staging}/{split}", recursive=True)
                    out = fs.open_output_stream(path)
                    current, count, size = (split, shard, path), 0, 0
                record = codec.encode_record(article, abstract)
                out.write(record)
                count += 1
                size += len(record)
        close()
        return ShardFiles(files=done)

    def commit(self, messages: list[ShardFiles]) -> None:
        import pyarrow.fs as pafs
        fs, root = filesystem(self.root)
        staging = f"{root}/_staging-{self.run_id}"
        finals = {}
        for msg in messages:
            for split, shard, staged, _, _ in (msg.files if msg else []):
                final = shard_path(root, split, f"{self.tag}{shard}")
                if final in finals:
                    raise RuntimeError(f"shard {final} was written by two tasks")
                finals[final] = staged
        for split in self.splits:
            fs.create_dir(f"{root}/chunked/{split}", recursive=True)
        # Renames are independent I/O calls (copies on object stores): run them concurrently.
        with ThreadPoolExecutor(max_workers=_COMMIT_THREADS) as pool:
            list(pool.map(lambda item: fs.move(item[1], item[0]), finals.items()))
        if fs.get_file_info(staging).type != pafs.FileType.NotFound:
            fs.delete_dir(staging)

    def abort(self, messages: list[ShardFiles]) -> None:
        import pyarrow.fs as pafs
        fs, root = filesystem(self.root)
        staging = f"{root}/_staging-{self.run_id}"
        if fs.get_file_info(staging).type != pafs.FileType.NotFound:
            fs.delete_dir(staging)


@dataclass
class ShardFile(InputPartition):
    """One shard file to read: its full path and its path relative to the root."""
    full: str
    relative: str


class ShardReader(DataSourceReader):
    """One input partition per matching file; records are read one at a time."""

    def __init__(self, root: str, pattern: str):
        self.root = root.rstrip("/")
        self.pattern = pattern

    def partitions(self) -> list[ShardFile]:
        import pyarrow.fs as pafs
        fs, base = filesystem(self.root)
        matcher = re.compile(glob_to_regex(self.pattern))
        found = []
        for info in fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True)):
            relative = info.path[len(base.rstrip("/")) + 1:]
            if info.type == pafs.FileType.File and matcher.match(relative):
                found.append(ShardFile(info.path, relative))
        return sorted(found, key=lambda f: f.relative.encode("utf-8"))

    def read(self, partition: ShardFile):
        fs, _ = filesystem(self.root)
        with fs.open_input_file(partition.full) as src:
            for idx, _, article, abstract in stream_records(src, partition.relative):
                yield (partition.relative, idx, article, abstract)


class ShardDataSource(DataSource):
    """Binary example shards as a Spark data source.

    Write: ``df.write.format("absforge_shards").mode("append").option("path", out).save()`` with
    (split, shard, article, abstract) rows. Read: ``spark.read.format("absforge_shards")
    .option("path", root).option("pattern", "chunked/train/*.bin").load()`` gives
    (path, record_idx, article, abstract), paths relative to ``root``.
    """

    @classmethod
    def name(cls) -> str:
        return "absforge_shards"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema) -> ShardReader:
        return ShardReader(self.options["path"], self.options.get("pattern", "chunked/*/*.bin"))

    def writer(self, schema, overwrite: bool) -> ShardWriter:
        if overwrite:
            raise ValueError("earlier shards are not removed: append, or write into a new folder")
        splits = [s for s in self.options.get("splits", "train,val,test").split(",") if s]
        return ShardWriter(self.options["path"], self.options.get("run_id") or uuid.uuid4().hex,
                           splits, self.options.get("tag", ""))


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(ShardDataSource)


def read_shard_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Records of the shard files under ``root`` matching ``pattern`` (relative paths), one input
    partition per file, without loading a file whole. A cut record fails the job, naming the file
    and offset."""
    register(spark)
    return (spark.read.format(ShardDataSource.name()).option("path", root)
            .option("pattern", pattern).load())


def write_shards(shards: DataFrame, out: str, splits: tuple[str, ...] = ("train", "val", "test"),
                 tag: str = "") -> None:
    """Write (split, shard, article, abstract) rows as shard files under ``out``, named
    ``chunked/<split>/<split>-<tag><shard>.bin``.

    Rows are clustered by (split, shard) - one shuffle - so each shard is written by one task.
    """
    register(shards.sparkSession)
    n = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = (shards.select("split", F.col("shard").cast("int"), "article", "abstract", "_key")
                 .repartition(n, "split", "shard")
                 .sortWithinPartitions("split", "shard", "_key")
                 .drop("_key"))
    (clustered.write.format(ShardDataSource.name()).mode("append")
     .option("path", out).option("splits", ",".join(splits)).option("tag", tag)
     .option("run_id", uuid.uuid4().hex).save())
