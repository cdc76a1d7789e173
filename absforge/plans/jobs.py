"""Named jobs over a folder of tables.

Each job takes a session and a folder holding the corpus tables as ``<name>.parquet``
(``nxml_files``, ``manifest``, ``shard_files``, ``published_ids``, ``sentence_abbreviations``,
``documents``) and returns a DataFrame. Jobs that must write (sinks, the dataset build) write
into a new folder under the session's shared checkpoint folder and return what they wrote, read
back with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absforge.functions import text as tx
from absforge.operators import align
from absforge.operators import checks as ck
from absforge.operators import punkt
from absforge.operators import extract as ex
from absforge.operators import splits as sp
from absforge.operators import stats as st
from absforge.operators import vocab as vc
from absforge.operators.parse import parse_articles as parse_files
from absforge.operators.tokenize import tokenize_articles as tokenize_frame
from absforge.operators.tokenize import tokenize_text
from absforge.plans import build as bd
from absforge.plans import encode, repair
from absforge.session import work_dir
from absforge.sources import corpus
from absforge.sources import shards as sh

SHARD_PATTERN = "chunked/test/*.bin"


# --------------------------------------------------------------------------- shared inputs

def files_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.spread(corpus.read_corpus_table(spark, data_dir))


_ABBREVIATIONS: dict[tuple[str, str], list[str]] = {}


def abbreviations_of(spark: SparkSession, data_dir: str) -> list[str]:
    """The abbreviation list of a folder, read once per application."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _ABBREVIATIONS:
        _ABBREVIATIONS[key] = corpus.abbreviations(spark, data_dir)
    return _ABBREVIATIONS[key]


def parsed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(corpus.article_files(files_of(spark, data_dir)))


def fields_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.article_fields(parsed_of(spark, data_dir), abbreviations_of(spark, data_dir))


def articles_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.filter_complete_articles(fields_of(spark, data_dir))


def processed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_frame(articles_of(spark, data_dir), abbreviations_of(spark, data_dir))


def dataset_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.split_dataset(processed_of(spark, data_dir))


def complete_sections_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept sections of complete articles, with ids and rendered fields from the same parse."""
    abbrevs = abbreviations_of(spark, data_dir)
    s = ex.with_sections(parsed_of(spark, data_dir))
    s = s.select("path", "abs_sections", "body_sections",
                 ex.pmc_id(F.col("ids")).alias("pmc_id"),
                 ex.render_abstract(F.col("abs_sections"), abbrevs).alias("abstract"),
                 ex.render_full_text(F.col("body_sections")).alias("full_text"))
    return ex.filter_complete_articles(s)


def shard_files_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_table(spark, data_dir, "shard_files")


# --------------------------------------------------------------------------- scans

def list_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article paths of the corpus, also written as a text manifest. A path with a line break takes two
    lines there and one row here."""
    files = corpus.read_corpus_table(spark, data_dir)
    bd.write_file_list(files, work_dir(spark, "filelist"))
    return corpus.list_article_files(files)


def read_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = corpus.read_table(spark, data_dir, "manifest")
    return corpus.read_manifest_files(manifest, corpus.read_corpus_table(spark, data_dir))


# --------------------------------------------------------------------------- extraction

def parse_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_of(spark, data_dir)
    return p.select("path", "well_formed",
                    F.when(F.col("well_formed"), F.size("ids")).cast("int").alias("ids"),
                    "abstract_children", "body_children")


def extract_article_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_of(spark, data_dir).select("path", ex.pmc_id(F.col("ids")).alias("pmc_id"))


def flat_sections_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, part, section_idx, text, abstract_children) of every abstract and body section."""
    p = parsed_of(spark, data_dir).where(F.col("well_formed"))
    parts = F.concat(
        F.transform(ex.section_texts(F.coalesce("abstract_parts", F.array())),
                    lambda t, i: F.struct(F.lit("abstract").alias("part"),
                                          i.alias("section_idx"), t.alias("text"))),
        F.transform(ex.section_texts(F.coalesce("body_parts", F.array())),
                    lambda t, i: F.struct(F.lit("body").alias("part"),
                                          i.alias("section_idx"), t.alias("text"))))
    return p.select("path", F.inline(parts), "abstract_children")


def flatten_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_sections_of(spark, data_dir).drop("abstract_children")


def select_abstract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ex.with_sections(parsed_of(spark, data_dir))
    return s.select("path", F.inline("abs_sections"))


def select_body_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ex.with_sections(parsed_of(spark, data_dir))
    return s.select("path", F.inline("body_sections"))


def build_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields_of(spark, data_dir).select("path", "abstract")


def build_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields_of(spark, data_dir).select("path", "full_text")


def article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields_of(spark, data_dir)


def filter_complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.filter_complete_articles(fields_of(spark, data_dir))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_of(spark, data_dir)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    abbrevs = abbreviations_of(spark, data_dir)
    s = ex.with_sections(parsed_of(spark, data_dir)).select("path", F.inline("abs_sections"))
    return s.select("path", "section_idx", F.posexplode(tx.split_sentences(F.col("text"), abbrevs))
                    .alias("sentence_idx", "sentence")).withColumn(
        "sentence_idx", F.col("sentence_idx").cast("int"))


def learn_sentence_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviations, collocations and sentence starters learned from every abstract and body section."""
    return punkt.learn_sentence_splitter(flatten_sections(spark, data_dir))


def split_sentences_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of the kept abstract sections, by what the corpus teaches instead of the fixed abbreviations."""
    sections = bd.materialize(flat_sections_of(spark, data_dir))
    learned = bd.materialize(punkt.learn_sentence_splitter(sections))
    kept = sections.where("part = 'abstract' and abstract_children >= 2").select(
        "path", "section_idx", tx.normalize_ws(F.col("text")).alias("text")).where(F.length("text") >= 4)
    return punkt.split_sentences(kept, learned, ["path", "section_idx"])


def learned_abbreviation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listed abbreviations are learned, which are missed, and which are learned besides."""
    pairs = bd.materialize(punkt.word_pairs(flatten_sections(spark, data_dir)))
    listed = corpus.read_table(spark, data_dir, "sentence_abbreviations")
    return punkt.abbreviation_agreement(pairs, punkt.learn(pairs), listed)


# --------------------------------------------------------------------------- text

def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_of(spark, data_dir).select("path", "processed_abstract",
                                                "processed_full_text")


def process_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed_of(spark, data_dir).select("path", "pmc_id", "abstract", "full_text",
                                                "processed_abstract", "processed_full_text")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus.spread(corpus.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return tokenize_text(docs, abbreviations_of(spark, data_dir)).select("doc_id", "tokens")


def split_document_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus.spread(corpus.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    norm = docs.select("doc_id", tx.normalize_ws(F.col("text")).alias("_t")).where(
        F.col("_t").isNotNull() & (F.col("_t") != ""))
    return norm.select("doc_id", F.posexplode(
        tx.split_sentences(F.col("_t"), abbreviations_of(spark, data_dir)))
        .alias("sentence_idx", "sentence")).withColumn(
        "sentence_idx", F.col("sentence_idx").cast("int"))


# --------------------------------------------------------------------------- splits

def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.split_dataset(articles_of(spark, data_dir)).select("path", "pmc_id", "split")


def split_dataset_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete articles split 90/5/5 within every journal directory."""
    return sp.split_by_directory(bd.materialize(articles_of(spark, data_dir).select("path", "pmc_id")))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    # The bucket sizes and the rows both come from this small table.
    d = bd.materialize(sp.split_dataset(articles_of(spark, data_dir)).select("path", "split"))
    return sp.assign_shards(d, bd.DEFAULT_SHARDS).select("path", "split", "shard")


def split_by_published_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    published = corpus.read_table(spark, data_dir, "published_ids")
    return sp.split_by_published_ids(articles_of(spark, data_dir), published)


def published_split_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    published = corpus.read_table(spark, data_dir, "published_ids")
    articles = articles_of(spark, data_dir)
    pub = sp.split_by_published_ids(articles, published)
    return (pub.select(F.col("split").alias("published"),
                       sp.split_of(F.col("pmc_id")).alias("computed"))
            .groupBy("published", "computed").agg(F.count(F.lit(1)).alias("articles")))


def sample_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_articles(articles_of(spark, data_dir), fraction=0.5, seed=7)


# --------------------------------------------------------------------------- vocabulary

def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.count_tokens(dataset_of(spark, data_dir))


def build_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.build_vocab(bd.materialize(vc.count_tokens(dataset_of(spark, data_dir))))


def top_training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.top_tokens(vc.count_tokens(dataset_of(spark, data_dir)), 100)


def token_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.token_counts_by_split(dataset_of(spark, data_dir))


def vocab_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = bd.materialize(dataset_of(spark, data_dir))
    counts = bd.materialize(vc.count_tokens(dataset))
    vocab = vc.build_vocab(counts)
    one = F.lit(1).alias("_one")
    train = dataset.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("train_articles")).select(one, "*")
    totals = counts.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("train_tokens"),
                        F.count(F.lit(1)).alias("distinct_tokens")).select(one, "*")
    size = vocab.agg(F.count(F.lit(1)).alias("vocab_size")).select(one, "*")
    return train.join(totals, "_one").join(size, "_one").drop("_one")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    # Per-split counts are staged once; the training counts of the vocabulary are their train rows.
    by_split = bd.materialize(vc.token_counts_by_split(dataset_of(spark, data_dir)))
    train = by_split.where(F.col("split") == "train").select("token", "freq")
    vocab = vc.build_vocab(train, vc.DEFAULT_CAP)
    return st.vocabulary_coverage(by_split, vocab, vc.DEFAULT_CAP)


def approx_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vc.approx_token_counts(dataset_of(spark, data_dir))


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_distinct_tokens(vc.article_tokens(dataset_of(spark, data_dir), "split"))


# --------------------------------------------------------------------------- statistics

def tokens_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.tokens_per_article(dataset_of(spark, data_dir))


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.dataset_statistics(st.tokens_per_article(dataset_of(spark, data_dir)))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.length_quantiles(st.tokens_per_article(dataset_of(spark, data_dir)))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_length_quantiles(st.tokens_per_article(dataset_of(spark, data_dir)))


def abstract_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.abstract_sentences(processed_of(spark, data_dir))


def section_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.section_title_counts(complete_sections_of(spark, data_dir))


def abstract_section_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.abstract_section_histogram(complete_sections_of(spark, data_dir))


def section_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept sections per split, part and band of lengths, to tune the least length of body sections."""
    return st.section_length_report(sp.split_dataset(complete_sections_of(spark, data_dir)))


def split_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each split's tokens depart from the training vocabulary and distribution."""
    by_split = bd.materialize(vc.token_counts_by_split(dataset_of(spark, data_dir)))
    train = by_split.where(F.col("split") == "train").select("token", "freq")
    return st.split_drift_report(by_split, vc.build_vocab(train))


def abstract_novelty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the abstracts' wording their articles lack: how abstractive the summaries are."""
    return st.abstract_novelty_report(dataset_of(spark, data_dir))


def extractive_oracle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article sentences that together best reproduce each abstract, and how the opening compares."""
    return align.extractive_oracle(sp.split_dataset(complete_sections_of(spark, data_dir)),
                                   abbreviations_of(spark, data_dir))


def article_id_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_of(spark, data_dir).where(F.col("well_formed"))
    return p.select("path", F.posexplode("ids").alias("position", "_id")).select(
        "path", F.col("position").cast("int"), F.col("_id.id_type").alias("id_type"),
        F.col("_id.value").alias("value"), F.col("_id.in_sub_article").alias("in_sub_article"))


def journal_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fields_of(spark, data_dir)
    complete = F.col("pmc_id").isNotNull() & F.col("abstract").isNotNull() \
        & F.col("full_text").isNotNull()
    rows = f.select("path", complete.alias("complete"), sp.split_of(F.col("pmc_id")).alias("split"))
    return st.journal_article_counts(rows)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.split_counts(sp.split_dataset(articles_of(spark, data_dir)))


def corpus_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.corpus_file_summary(corpus.read_corpus_table(spark, data_dir)
                                  .select("path", "length", "modification_time"))


# --------------------------------------------------------------------------- checks

def parse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    files = corpus.article_files(files_of(spark, data_dir))
    report = ck.parse_error_report(parse_files(files, keep=["length"]))
    out = work_dir(spark, "quarantine")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def incomplete_article_report(spark: SparkSession, data_dir: str) -> DataFrame:
    abbrevs = abbreviations_of(spark, data_dir)
    s = ex.with_sections(parsed_of(spark, data_dir))
    fields = s.select("path", "well_formed", ex.pmc_id(F.col("ids")).alias("pmc_id"),
                      ex.render_abstract(F.col("abs_sections"), abbrevs).alias("abstract"),
                      ex.render_full_text(F.col("body_sections")).alias("full_text"))
    return ck.incomplete_article_report(fields)


def duplicate_pmc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    files = corpus.article_files(files_of(spark, data_dir)).withColumn(
        "digest", F.sha2(F.col("content"), 256))
    parsed = parse_files(files, keep=["digest"])
    articles = ex.filter_complete_articles(
        ex.article_fields(parsed, abbreviations_of(spark, data_dir), keep=["digest"]))
    return ck.duplicate_pmc_ids(bd.materialize(articles.select("pmc_id", "path", "digest")))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = corpus.read_table(spark, data_dir, "manifest")
    return ck.manifest_check(manifest, corpus.read_corpus_table(spark, data_dir).select("path"))


def published_ids_check(spark: SparkSession, data_dir: str) -> DataFrame:
    published = corpus.read_table(spark, data_dir, "published_ids")
    return ck.published_ids_check(published, articles_of(spark, data_dir))


def marker_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.marker_balance_check(processed_of(spark, data_dir))


# --------------------------------------------------------------------------- shards

def validate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.validate_shards(shard_files_of(spark, data_dir))


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.read_examples(shard_files_of(spark, data_dir), SHARD_PATTERN)


def shuffle_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.shuffle_epochs(shard_files_of(spark, data_dir), SHARD_PATTERN, epochs=3, seed=45)


def shuffle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all sound shards in a new random order for each of three epochs."""
    files = shard_files_of(spark, data_dir).where(F.col("path").endswith(".bin"))
    return sh.shuffle_examples(bd.materialize(sh.decode_valid_shards(files)), epochs=3, seed=45)


def examples_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    files = shard_files_of(spark, data_dir).where(F.col("path").endswith(".bin"))
    out = work_dir(spark, "examples")
    checks = sh.validate_shards(files)
    checks.where(~F.col("valid")).select("path", "bad_offset").write.parquet(f"{out}/invalid")
    records = sh.decode_valid_shards(files)
    (records.select(sh.split_of_path(F.col("path")).alias("split"), "path", "record_idx",
                    "article", "abstract")
     .write.partitionBy("split").parquet(f"{out}/records"))
    table = spark.read.schema("path string, record_idx long, article string, abstract string, "
                              "split string").parquet(f"{out}/records")
    return table.select("split", "path", "record_idx", "article", "abstract")


def repair_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """What can be saved of the stored shards, dealt into new ones and read back."""
    out = work_dir(spark, "repair")
    repair.repair_shards(shard_files_of(spark, data_dir), out)
    return sh.read_shard_files(spark, bd.current(out), "chunked/*/*.bin").select(
        sh.split_of_path(F.col("path")).alias("split"),
        F.regexp_extract("path", r"-([0-9]+)\.bin$", 1).cast("int").alias("shard"), "article", "abstract")


def shard_split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    files = shard_files_of(spark, data_dir)
    valid = sh.validate_shards(files).where(F.col("valid"))
    per_split = valid.groupBy(sh.split_of_path(F.col("path")).alias("split")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").cast("long").alias("records"))
    records = sh.decode_valid_shards(files.where(F.col("path").endswith(".bin")))
    means = records.groupBy(sh.split_of_path(F.col("path")).alias("split")).agg(
        F.avg(st.token_count(F.col("article"))).alias("mean_article_tokens"),
        F.avg(st.token_count(F.col("abstract"))).alias("mean_abstract_tokens"))
    return per_split.join(means, "split", "left")


def vocab_from_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    files = shard_files_of(spark, data_dir).where(F.col("path").rlike(r"(^|/)chunked/train/[^/]*\.bin$"))
    records = sh.decode_valid_shards(files)
    both = F.concat_ws(" ", F.col("article"), F.col("abstract"))
    counts = (records.select(F.explode(tx.split_tokens(both)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    return vc.build_vocab(bd.materialize(counts))


# --------------------------------------------------------------------------- sinks and builds

def write_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "vocab")
    bd.write_vocab(build_vocab(spark, data_dir), out)
    return read_lines(spark, f"{out}/vocab")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of one text file, numbered by position."""
    content = spark.read.format("binaryFile").load(path).select(
        F.decode(F.col("content"), "UTF-8").alias("_t"))
    lines = F.split(F.regexp_replace(F.col("_t"), "\n$", ""), "\n")
    return (content.where(F.col("_t") != "")
            .select(F.posexplode(lines).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("long")))


def write_split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the listings; returns one row per article as written ('pmc' + the id exactly as
    extracted, which may itself hold a line break, so the text is not re-split on reading)."""
    out = work_dir(spark, "ids")
    dataset = bd.materialize(sp.split_dataset(articles_of(spark, data_dir)))
    bd.write_split_ids(dataset, out)
    return dataset.select("split", F.concat(F.lit("pmc"), F.col("pmc_id")).alias("line"))


def shard_listing(spark: SparkSession, out: str) -> DataFrame:
    """(split, path, length) of the .bin shards under ``out/chunked`` (content not read)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.bin").load(f"{out}/chunked"))
    return listing.select(sh.split_of_path(F.col("path")).alias("split"), "path", "length")


def write_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "examples")
    dataset = bd.materialize(dataset_of(spark, data_dir))
    bd.write_examples(dataset, out)
    written = shard_listing(spark, bd.current(out)).groupBy("split").agg(
        F.sum("length").cast("long").alias("bytes"), F.count(F.lit(1)).alias("files"))
    records = dataset.groupBy("split").agg(F.count(F.lit(1)).alias("records"))
    return records.join(written, "split").select("split", "records", "bytes", "files")


def encode_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset as token ids and count vectors, read back from where it was written."""
    out = work_dir(spark, "encoded")
    encode.encode_dataset(bd.materialize(dataset_of(spark, data_dir)), out)
    return encode.read_encoded(spark, out)


def write_dataset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "dataset")
    bd.write_dataset_table(dataset_of(spark, data_dir), out)
    return bd.read_dataset_table(spark, out).select("path", "pmc_id", "split",
                                                    "processed_abstract", "processed_full_text")


def build_section_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract sections with the body section each draws on most; those that have one are written as shards."""
    pairs = bd.materialize(align.section_pairs(sp.split_dataset(complete_sections_of(spark, data_dir)),
                                               abbreviations_of(spark, data_dir)))
    examples = pairs.where("article is not null").withColumnsRenamed(
        {"abstract": "processed_abstract", "article": "processed_full_text"})
    bd.write_examples(examples, work_dir(spark, "sections"), key=("path", "abstract_section"))
    return pairs


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "build")
    return bd.build_dataset(files_of(spark, data_dir), out, abbreviations_of(spark, data_dir))


def build_dataset_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "build-manifest")
    manifest = corpus.read_table(spark, data_dir, "manifest")
    return bd.build_dataset_from_manifest(manifest, files_of(spark, data_dir), out,
                                          abbreviations_of(spark, data_dir))


def build_dataset_published_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "build-published")
    published = corpus.read_table(spark, data_dir, "published_ids")
    return bd.build_dataset_published_split(files_of(spark, data_dir), published, out,
                                            abbreviations_of(spark, data_dir))


def examples_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build into a new folder, read each split's shards back, compare pair multisets."""
    out = work_dir(spark, "round-trip")
    files = files_of(spark, data_dir)
    abbrevs = abbreviations_of(spark, data_dir)
    dataset = bd.materialize(sp.split_dataset(bd.process_articles(files, abbrevs)))
    bd.build_from_articles(dataset, out, split_rows=dataset)
    expected = dataset.select("split", F.col("processed_full_text").alias("article"),
                              F.col("processed_abstract").alias("abstract"))
    return compare_pairs(expected, examples_of(spark, bd.current(out)))


def examples_of(spark: SparkSession, folder: str) -> DataFrame:
    """(split, article, abstract) of every record in the shards of a build, read record by record."""
    return sh.read_shard_files(spark, folder, "chunked/*/*.bin").select(
        sh.split_of_path(F.col("path")).alias("split"), "article", "abstract")


def compare_pairs(expected: DataFrame, read: DataFrame) -> DataFrame:
    """(split, records, missing, extra): multiset differences of (article, abstract) pairs.

    Pairs are compared by SHA-256 digests of both texts, so the shuffles carry fixed-size keys
    rather than whole articles."""
    def digest(df: DataFrame) -> DataFrame:
        return df.select("split", F.sha2(F.col("article"), 256).alias("_a"),
                         F.sha2(F.col("abstract"), 256).alias("_b"))
    keys = ["split", "_a", "_b"]
    e = digest(expected).groupBy(*keys).agg(F.count(F.lit(1)).alias("_e"))
    r = digest(read).groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    j = e.join(r, keys, "full_outer").fillna(0, ["_e", "_r"])
    return j.groupBy("split").agg(
        F.sum("_r").cast("long").alias("records"),
        F.sum(F.greatest(F.col("_e") - F.col("_r"), F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(F.col("_r") - F.col("_e"), F.lit(0))).cast("long").alias("extra"))
