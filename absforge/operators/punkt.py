"""Learn from the corpus itself how its sentences end, and split text accordingly.

The method is that of Kiss and Strunk, "Unsupervised Multilingual Sentence Boundary Detection" (2006), in its
type-based part. Three kinds of entries are learned: abbreviations, which nearly always carry a period, are
short and may have periods inside; collocations, pairs around a period that occur together far more often than
by chance; and words that open sentences. How upper and lower case are used is not learned.

The corpus is read once, into a table that counts each word together with the word after its period. All scores
come from that table. Learned entries are looked up by joins, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absforge.functions import text as tx
from absforge.session import materialize

# Thresholds of the published method, and how often an abbreviation is expected to carry its period.
ABBREVIATION, COLLOCATION, STARTER = 0.3, 7.88, 30.0
PERIOD_RATE = 0.99
# A pair seen once may be chance whatever its score.
LEAST_PAIRS = 2
NUMBER_OR_INITIAL = r"^(?:\p{Nd}[\p{Nd}.,-]*|\p{L})\.$"
INITIAL = r"^\p{L}\.$"


def words(text: Column) -> Column:
    """The words of a section: split at white space, without quotes and brackets around them, in lower case."""
    plain = F.replace(F.replace(text, F.lit(tx.TITLE_START), F.lit(" ")), F.lit(tx.TITLE_END), F.lit(" "))
    return F.filter(F.transform(tx.split_tokens(plain), bare_word), lambda w: w != "")


def bare_word(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit('"()[]')))


def word_pairs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, next, n): how often each word occurs; those with a final period by the word that follows in the
    same text (null for none)."""
    listed = texts.select(words(F.col(text_col)).alias("w"))
    after = F.when(F.col("x.w").endswith("."), F.col("x.after"))
    return (listed.select(F.explode(F.arrays_zip("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("after")))
                          .alias("x"))
            .groupBy(F.col("x.w").alias("word"), after.alias("next")).agg(F.count("*").alias("n")))


def _log_likelihood(hits: Column, trials: Column, chance: Column) -> Column:
    """Of so many hits in so many trials, each with the same chance; certain outcomes add nothing."""
    return (F.when(hits > 0, hits * F.log(chance)).otherwise(0.0)
            + F.when(trials > hits, (trials - hits) * F.log(1 - chance)).otherwise(0.0))


def _association(first: Column, second: Column, both: Column, total: Column) -> Column:
    """Twice the log ratio of "the second event depends on the first" to "it does not"; 0 if it avoids it."""
    alone, with_first, without = second / total, both / first, (second - both) / (total - first)
    depends = (_log_likelihood(both, first, with_first)
               + _log_likelihood(second - both, total - first, without))
    independent = _log_likelihood(both, first, alone) + _log_likelihood(second - both, total - first, alone)
    return F.when(with_first > alone, 2 * (depends - independent)).otherwise(0.0)


def learn(pairs: DataFrame) -> DataFrame:
    """(kind, token, score, occurrences) of 'abbreviation', 'collocation' and 'sentence_starter' entries.

    ``pairs`` is a staged table of :func:`word_pairs`. No words give no entries.
    """
    has_period = F.col("word").endswith(".")
    total, periods = (F.lit(float(x or 0)) for x in pairs.agg(
        F.sum("n"), F.sum(F.when(has_period, F.col("n")))).first())
    kind = F.when(has_period, F.expr("left(word, length(word) - 1)")).otherwise(F.col("word"))
    types = materialize(pairs.groupBy(kind.alias("type")).agg(
        F.sum(F.when(has_period, F.col("n")).otherwise(0)).alias("with"),
        F.sum(F.when(has_period, 0).otherwise(F.col("n"))).alias("without")).where("type <> ''"))

    count = F.col("with") + F.col("without")
    ratio = 2 * (_log_likelihood(F.col("with"), count, F.lit(PERIOD_RATE))
                 - _log_likelihood(F.col("with"), count, periods / total))
    inner = F.length("type") - F.length(F.replace("type", F.lit("."), F.lit("")))
    letters = F.length("type") - inner
    score = ratio * F.exp(-letters) * (inner + 1) * F.pow(F.greatest(letters, F.lit(1)).cast("double"), -F.col("without"))
    abbreviations = materialize(
        types.where((F.col("with") > 0) & F.col("type").rlike(r"^\p{L}"))
        .select(F.lit("abbreviation").alias("kind"), F.concat("type", F.lit(".")).alias("token"), score.alias("score"),
                F.col("with").alias("occurrences")).where(F.col("score") >= ABBREVIATION))

    counts = types.select("type", count.alias("count"))
    follows = pairs.where(F.col("next").isNotNull()).select(
        "word", F.regexp_replace("next", r"\.$", "").alias("type"), "n").where(F.col("type").rlike(r"^\p{L}"))
    short = abbreviations.select(F.col("token").alias("word"))
    after_short = follows.join(short, "word", "left_semi").union(
        follows.where(F.col("word").rlike(NUMBER_OR_INITIAL)).join(short, "word", "left_anti"))
    joint = after_short.groupBy("word", "type").agg(F.sum("n").alias("both")).where(F.col("both") >= LEAST_PAIRS)
    first = counts.select(F.concat("type", F.lit(".")).alias("word"), F.col("count").alias("first"))
    collocations = joint.join(first, "word").join(counts, "type").select(
        F.lit("collocation").alias("kind"), F.concat_ws(" ", "word", "type").alias("token"),
        _association(F.col("first"), F.col("count"), F.least("both", "first", "count"), total).alias("score"),
        F.col("both").alias("occurrences")).where(F.col("score") >= COLLOCATION)

    ended = follows.join(short, "word", "left_anti").groupBy("type").agg(F.sum("n").alias("both"))
    ends = F.lit(float(ended.agg(F.sum("both")).first()[0] or 0))
    starters = ended.join(counts, "type").select(
        F.lit("sentence_starter").alias("kind"), F.col("type").alias("token"),
        _association(ends, F.col("count"), F.col("both"), total).alias("score"), F.col("both").alias("occurrences")
    ).where(F.col("score") >= STARTER)
    return abbreviations.union(collocations).union(starters)


def learn_sentence_splitter(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """What :func:`learn` finds in a table of texts."""
    return learn(materialize(word_pairs(texts, text_col)))


def split_sentences(texts: DataFrame, learned: DataFrame, key: Sequence[str], text_col: str = "text") -> DataFrame:
    """(key, sentence_idx, sentence) of single-spaced texts, by learned entries.

    A sentence may end where :func:`absforge.functions.text.sentence_candidates` says. It does not after an
    initial or a learned abbreviation, unless a learned starter follows, nor inside a learned collocation. Only
    the words around such places are compared with the table. ``texts`` and ``learned`` are read several times.
    """
    pieces = tx.sentence_candidates(F.col(text_col))
    ends = F.transform(pieces, lambda p: bare_word(F.substring_index(p, " ", -1)))
    begins = F.transform(pieces, lambda p: F.regexp_replace(bare_word(F.substring_index(p, " ", 1)), r"\.$", ""))
    places = texts.select(*key, F.posexplode(F.arrays_zip(ends.alias("word"), F.slice(begins, 2, F.size(begins)).alias("next"))
                                             ).alias("at", "x")).select(*key, "at", "x.*")
    places = places.where(F.col("next").isNotNull() & F.col("word").endswith("."))

    def entries(kind: str, name: str) -> DataFrame:
        return learned.where(F.col("kind") == kind).select(F.col("token").alias(name), F.lit(True).alias(f"_{kind}"))

    pair = F.concat_ws(" ", "word", "next")
    known = (places.withColumn("pair", pair).join(entries("abbreviation", "word"), "word", "left")
             .join(entries("collocation", "pair"), "pair", "left").join(entries("sentence_starter", "next"), "next", "left"))
    short = F.col("_abbreviation").isNotNull() | F.col("word").rlike(INITIAL)
    open_places = known.where(F.col("_collocation").isNotNull() | (short & F.col("_sentence_starter").isNull()))
    joined = open_places.groupBy(*key).agg(F.collect_set("at").alias("_joined"))
    goes_on = F.coalesce(F.col("_joined"), F.array().cast("array<int>"))
    rows = texts.join(joined, list(key), "left").select(*key, F.posexplode(F.split(tx.join_candidates(
        pieces, lambda piece, i: F.array_contains(goes_on, i)), tx.BREAK)).alias("sentence_idx", "sentence"))
    return rows.withColumn("sentence_idx", F.col("sentence_idx").cast("int"))


def abbreviation_agreement(pairs: DataFrame, learned: DataFrame, listed: DataFrame) -> DataFrame:
    """(abbrev, listed, learned, with_period, without_period): learned abbreviations beside a fixed list.

    ``listed`` has the column abbrev; case makes no difference. The counts are those of the word with and
    without its final period in ``pairs``, 0 for a word that does not occur.
    """
    both = (listed.select(F.lower("abbrev").alias("abbrev"), F.lit(1).alias("listed"), F.lit(0).alias("learned"))
            .union(learned.where("kind = 'abbreviation'").select("token", F.lit(0), F.lit(1)))
            .groupBy("abbrev").agg((F.max("listed") == 1).alias("listed"), (F.max("learned") == 1).alias("learned")))
    forms = both.select("*", F.explode(F.array("abbrev", F.regexp_replace("abbrev", r"\.$", ""))).alias("word"))
    counts = pairs.groupBy("word").agg(F.sum("n").alias("n"))
    same = F.col("word") == F.col("abbrev")
    return forms.join(counts, "word", "left").groupBy("abbrev", "listed", "learned").agg(
        F.coalesce(F.sum(F.when(same, F.col("n"))), F.lit(0)).alias("with_period"),
        F.coalesce(F.sum(F.when(~same, F.col("n"))), F.lit(0)).alias("without_period"))
