"""Dataset statistics: lengths, distributions, per-journal and per-split summaries.

Every summary is a hash aggregate with partial aggregation before the shuffle. Exact quantiles
are computed from a per-(split, field) histogram of integer lengths, so no group of articles is
ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from absforge.functions import text as tx

QUANTILES = ((50, "p50"), (90, "p90"), (99, "p99"))

# The per-directory corpus summary in plain SQL over the listing table ``nxml_files``.
CORPUS_FILE_SUMMARY_SQL = """
SELECT CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) ELSE '' END AS directory,
       count(*) AS files,
       sum(CASE WHEN ends_with(path, '.nxml') THEN 1 ELSE 0 END) AS article_files,
       sum(length) AS bytes,
       sum(CASE WHEN length = 0 THEN 1 ELSE 0 END) AS empty_files,
       min(modification_time) AS first_modified,
       max(modification_time) AS last_modified
FROM nxml_files
GROUP BY 1
"""


def directory_of(path: Column) -> Column:
    """The part of a path before the first '/', or '' for a top-level file."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise(F.lit(""))


def token_count(text: Column) -> Column:
    return F.size(tx.split_tokens(text)).cast("long")


def tokens_per_article(dataset: DataFrame) -> DataFrame:
    """Per article: token counts of both fields and counts of section and sentence markers."""
    pa, pf = F.col("processed_abstract"), F.col("processed_full_text")
    return dataset.select(
        "path", "split",
        token_count(pa).alias("abstract_tokens"),
        token_count(pf).alias("article_tokens"),
        tx.count_token(pa, tx.SEC_START).alias("abstract_sections"),
        tx.count_token(pa, tx.SENT_START).alias("abstract_sentences"),
        tx.count_token(pf, tx.SEC_START).alias("body_sections"),
    )


def dataset_statistics(lengths: DataFrame) -> DataFrame:
    """Per split: article count and mean/min/max lengths, mean marker counts."""
    return lengths.groupBy("split").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("article_tokens").alias("mean_article_tokens"),
        F.min("article_tokens").alias("min_article_tokens"),
        F.max("article_tokens").alias("max_article_tokens"),
        F.avg("abstract_tokens").alias("mean_abstract_tokens"),
        F.min("abstract_tokens").alias("min_abstract_tokens"),
        F.max("abstract_tokens").alias("max_abstract_tokens"),
        F.avg("abstract_sections").alias("mean_abstract_sections"),
        F.avg("abstract_sentences").alias("mean_abstract_sentences"),
        F.avg("body_sections").alias("mean_body_sections"),
    )


def _long_lengths(lengths: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("abstract").alias("field"), F.col("abstract_tokens").alias("value")),
        F.struct(F.lit("article").alias("field"), F.col("article_tokens").alias("value")))
    return lengths.select("split", F.inline(pairs))


def length_quantiles(lengths: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 per (split, field): the value at rank ceil(q*n)."""
    hist = _long_lengths(lengths).groupBy("split", "field", "value").agg(
        F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy("split", "field")
    hist = (hist.withColumn("_cum", F.sum("_c").over(group.orderBy("value")))
            .withColumn("_n", F.sum("_c").over(group)))
    aggs = []
    for pct, name in QUANTILES:
        target = F.floor((F.col("_n") * pct + 99) / 100)   # ceil(pct/100 * n), exactly
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col("value"))).cast("long").alias(name))
    return hist.groupBy("split", "field").agg(*aggs)


def approx_length_quantiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 per (split, field) from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("value", [p / 100 for p, _ in QUANTILES], accuracy)
    return (_long_lengths(lengths).groupBy("split", "field").agg(q.alias("_q"))
            .select("split", "field", *[F.col("_q")[i].cast("long").alias(name)
                                        for i, (_, name) in enumerate(QUANTILES)]))


def abstract_sentences(processed: DataFrame) -> DataFrame:
    """One row per '<s>' of processed_abstract: the tokens strictly between it and the next '</s>',
    with section and sentence positions. A literal '<s>' inside a sentence starts a row of its own."""
    padded = F.concat(F.lit(" "), F.col("processed_abstract"), F.lit(" "))
    sections = F.split(padded, r" <sec>(?= )")
    rows = processed.select("path", F.posexplode(F.slice(sections, 2, 1 << 30))
                            .alias("section_idx", "_sec"))
    pieces = F.slice(F.split(F.concat(F.col("_sec"), F.lit(" ")), r" <s>(?= )"), 2, 1 << 30)
    sentences = F.transform(pieces, lambda piece, i: F.when(
        F.contains(F.concat(piece, F.lit(" ")), F.lit(" </s> ")), piece)
        .otherwise(F.array_join(F.slice(pieces, i + 1, F.lit(1 << 30)), " <s>")))
    rows = rows.select("path", "section_idx", F.posexplode(sentences)
                       .alias("sentence_idx", "_sent"))
    body = F.regexp_replace(F.concat(F.lit(" "), F.col("_sent")), r" </s>( .*)?$", "")
    return rows.select("path", F.col("section_idx").cast("int"),
                       F.col("sentence_idx").cast("int"), tx.normalize_ws(body).alias("sentence"))


def section_titles(sections: Column, part: str) -> Column:
    """array<struct<part, title>> of the sections that start a '<t>...</t>' fragment."""
    with_title = F.filter(sections, lambda s: s["text"].rlike("<t>.*?</t>"))
    return F.transform(with_title, lambda s: F.struct(
        F.lit(part).alias("part"),
        tx.normalize_ws(F.regexp_extract(s["text"], "<t>(.*?)</t>", 1)).alias("title")))


def section_title_counts(sections: DataFrame) -> DataFrame:
    """(part, title, sections, articles) over kept sections of complete articles.

    ``sections`` has path, abs_sections and body_sections of complete articles.
    """
    titles = sections.select("path", F.inline(F.concat(
        section_titles(F.col("abs_sections"), "abstract"),
        section_titles(F.col("body_sections"), "body"))))
    return titles.groupBy("part", "title").agg(
        F.count(F.lit(1)).alias("sections"), F.countDistinct("path").alias("articles"))


def abstract_section_histogram(sections: DataFrame) -> DataFrame:
    """(sections, articles): complete articles per number of kept abstract sections."""
    return (sections.groupBy(F.size("abs_sections").cast("int").alias("sections"))
            .agg(F.count(F.lit(1)).alias("articles")))


def journal_article_counts(fields: DataFrame) -> DataFrame:
    """Per journal directory: article files, complete articles and their split membership.

    ``fields`` has one row per article file with path, complete (boolean) and split.
    """
    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return fields.groupBy(directory_of(F.col("path")).alias("directory")).agg(
        F.count(F.lit(1)).alias("article_files"),
        n(F.col("complete")).alias("complete"),
        n(F.col("complete") & (F.col("split") == "train")).alias("train"),
        n(F.col("complete") & (F.col("split") == "val")).alias("val"),
        n(F.col("complete") & (F.col("split") == "test")).alias("test"))


def vocabulary_coverage(by_split: DataFrame, vocab: DataFrame, cap: int) -> DataFrame:
    """Per split: tokens (markers <s>, </s>, <sec>, </sec> left out), out-of-vocabulary tokens
    and their rate. The vocabulary has at most ``cap`` rows."""
    counted = by_split.where(~F.col("token").isin(*tx.VOCAB_DROPPED_MARKERS))
    known = vocab.select("token", F.lit(True).alias("_known"))
    joined = counted.join(known, "token", "left")
    return (joined.groupBy("split").agg(
        F.sum("freq").cast("long").alias("tokens"),
        F.sum(F.when(F.col("_known").isNull(), F.col("freq")).otherwise(0)).cast("long")
        .alias("oov"))
        .withColumn("oov_rate", F.col("oov") / F.col("tokens")))


def split_counts(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("split").agg(F.count(F.lit(1)).alias("articles"),
                                        F.countDistinct("pmc_id").alias("distinct_ids"))


def corpus_file_summary(files: DataFrame) -> DataFrame:
    """Per journal directory: files, article files, bytes, empty files, modification range."""
    from absforge.sources.corpus import is_article_name
    return files.groupBy(directory_of(F.col("path")).alias("directory")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(is_article_name(F.col("path")), 1).otherwise(0)).cast("long")
        .alias("article_files"),
        F.sum("length").cast("long").alias("bytes"),
        F.sum(F.when(F.col("length") == 0, 1).otherwise(0)).cast("long").alias("empty_files"),
        F.min("modification_time").alias("first_modified"),
        F.max("modification_time").alias("last_modified"))


def approx_distinct_tokens(by_split_tokens: DataFrame) -> DataFrame:
    """Distinct tokens per split from a theta sketch: exact for small splits, about 1% off for large."""
    return by_split_tokens.groupBy("split").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("token", 14)).cast("double").alias("distinct_tokens"))


# Lengths up to the first bound are counted one by one; each further band ends at the next bound.
LENGTH_BOUNDS = (20, 50, 100, 200, 500, 1000)


def section_length_report(sections: DataFrame) -> DataFrame:
    """(split, part, min_words, sections): kept sections per band of lengths in words.

    ``sections`` has split, abs_sections and body_sections of complete articles.
    """
    def lengths(part: str, column: str) -> Column:
        return F.transform(column, lambda s: F.struct(
            F.lit(part).alias("part"), F.size(tx.split_tokens(s["text"])).alias("words")))
    rows = sections.select("split", F.inline(F.concat(
        lengths("abstract", "abs_sections"), lengths("body", "body_sections"))))
    band = F.when(F.col("words") <= LENGTH_BOUNDS[0], F.col("words"))
    for low, high in zip(LENGTH_BOUNDS, LENGTH_BOUNDS[1:]):
        band = band.when(F.col("words") <= high, low + 1)
    return rows.groupBy("split", "part", band.otherwise(LENGTH_BOUNDS[-1] + 1).cast("int").alias("min_words")).agg(
        F.count(F.lit(1)).alias("sections"))


def split_drift_report(by_split: DataFrame, vocab: DataFrame) -> DataFrame:
    """(split, tokens, in_vocab, vocab_share, drift): how far each split is from the training split.

    Drift is half the sum of the differences between a token's shares in the two splits: 0 for equal
    shares, 1 for no common token, null without training articles. The four structure markers that the
    vocabulary lacks are left out.
    """
    counted = by_split.where(~F.col("token").isin(*tx.VOCAB_DROPPED_MARKERS))
    totals = counted.groupBy("split").agg(F.sum("freq").alias("_n"))
    # At most one row per split.
    train_total = totals.where(F.col("split") == "train").select(F.col("_n").alias("_train_n"))
    totals = totals.join(train_total, F.lit(True), "left")
    train = counted.where(F.col("split") == "train").select("token", F.col("freq").alias("_train"))
    rows = (counted.join(train, "token", "left").fillna(0, ["_train"])
            .join(vocab.select("token", F.lit(1).alias("_known")), "token", "left").join(totals, "split"))
    # Training tokens that the split lacks add their whole share.
    apart = F.sum(F.abs(F.col("freq") / F.col("_n") - F.col("_train") / F.col("_train_n")))
    absent = 1 - F.sum("_train") / F.first("_train_n")
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("tokens"), F.count("_known").alias("in_vocab"),
        (F.count("_known") / F.count(F.lit(1))).alias("vocab_share"), ((apart + absent) / 2).alias("drift"))


def _ngrams(tokens: Column, n: int) -> Column:
    return F.when(F.size(tokens) < n, F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (n - 1)), lambda i: F.array_join(F.slice(tokens, i, n), " ")))


def abstract_novelty_report(dataset: DataFrame, longest: int = 4) -> DataFrame:
    """(split, n, ngrams, novel, novel_rate): n-grams of abstracts that their article's text lacks.

    Structure markers are left out; repeats count. All of it happens within an article's row, so only
    the sums are shuffled.
    """
    markers = [tx.SEC_START, tx.SEC_END, tx.SENT_START, tx.SENT_END, tx.TITLE_START, tx.TITLE_END]

    def words(column: str) -> Column:
        return F.filter(tx.split_tokens(F.col(column)), lambda t: ~t.isin(*markers))

    # Each inline or explode computes its arrays once; a projection would repeat them per element.
    rows = dataset.select("split", F.inline(F.array(F.struct(
        words("processed_abstract").alias("abstract"), words("processed_full_text").alias("article")))))
    rows = rows.select("split", F.inline(F.array(*[F.struct(
        F.lit(n).alias("n"), _ngrams(F.col("abstract"), n).alias("grams"),
        _ngrams(F.col("article"), n).alias("known")) for n in range(1, longest + 1)])))
    rows = rows.select("split", "n", "grams", F.explode(F.array(F.array_except("grams", "known"))).alias("new"))
    novel = F.size(F.filter("grams", lambda g: F.array_contains(F.col("new"), g)))
    sums = rows.groupBy("split", "n").agg(F.sum(F.size("grams")).cast("long").alias("ngrams"),
                                          F.sum(novel).cast("long").alias("novel"))
    return sums.withColumn("novel_rate", F.try_divide("novel", "ngrams"))
