"""Mixing sources to target weights by temperature.

A source's weight is its share of tokens raised to an exponent, normalised. The exponent is found by
bisection: the largest one, at most 1, at which the mix is as even as asked and no source is repeated
more often than allowed; exponent 1 keeps the natural shares and 0 makes all sources equal.

The weights are realised with a budget of tokens. A source's documents fall into blocks by a hash, and for
each pass over the source its blocks are put in a new random order. A source gives whole passes while its
budget lasts and the first blocks of one more pass; of the last block it gives the documents that come first
in a random order. ``mix_at`` spreads each source evenly, so any prefix of the mix keeps the weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absforge.session import checkpoint_dir

SEED = 13
# Share of the greatest possible entropy that the mix must reach, and how often a source may be repeated.
EVENNESS = 0.95
REPEATS = 4.0
# Documents that share a block, on average over all sources.
BLOCK_DOCS = 2048
# Midpoints evaluated in one job: three steps of bisection.
MIDPOINTS = 7
ROUNDS = 8


def tokens(text: Column) -> Column:
    """Words of a text, separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def exponent(sources: DataFrame, budget: float, evenness: float = EVENNESS, repeats: float = REPEATS) -> float:
    """The largest exponent from 0 to 1 whose mix of ``sources`` (source, tokens) is even enough.

    If a source would be repeated more than ``repeats`` times within the budget even at the natural shares,
    or at the exponent that evenness asks for, the repetition limit wins.
    """
    total, count = sources.agg(F.sum("tokens"), F.count("*")).first()
    if not count or count == 1:
        return 1.0
    share = F.col("tokens") / F.lit(total)

    def facts(exponents: list[float]) -> list[tuple[float, float]]:
        """(entropy, most repetitions) of the mix at each exponent, from one pass over the sources."""
        row = sources.agg(*[f for x in exponents for f in (
            F.sum(F.pow(share, F.lit(x))), F.sum(F.pow(share, F.lit(x)) * F.log(share)),
            F.max(F.pow(share, F.lit(x)) / F.col("tokens")))]).first()
        return [(math.log(z) - x * s / z, budget * m / z)
                for x, z, s, m in zip(exponents, row[::3], row[1::3], row[2::3])]

    def bisect(enough) -> tuple[float, float]:
        """Neighbouring exponents of which the lower meets the condition and the upper does not."""
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            points = [low + (high - low) * i / (MIDPOINTS + 1) for i in range(1, MIDPOINTS + 1)]
            met = [enough(*f) for f in facts(points)]
            edges = [low, *points, high]
            cut = next((i for i, m in enumerate(met) if not m), MIDPOINTS)
            low, high = edges[cut], edges[cut + 1]
        return low, high

    wanted = evenness * math.log(count)
    natural = facts([1.0])[0]
    even = 1.0 if natural[0] >= wanted else bisect(lambda entropy, most: entropy >= wanted)[0]
    if facts([even])[0][1] <= repeats:
        return even
    # Small sources are repeated less as the exponent grows.
    return bisect(lambda entropy, most: most > repeats)[1]


def mix(docs: DataFrame, budget: float | None = None, evenness: float = EVENNESS, repeats: float = REPEATS,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All columns of ``docs`` with mix_source, mix_tokens, mix_weight, mix_pass and mix_at.

    There is one row for each time a document is used, numbered by ``mix_pass`` from 0; ordering by ``mix_at``
    gives the mix. ``budget`` is in tokens, by default as many as there are. An empty source is a
    source of its own, a null one counts as "(none)". Columns of ``docs`` with the names of the new ones are replaced. Texts without tokens cost nothing and come with their block. Repeated rows are used
    each. A source of which less than one document fits its budget still gives its first one.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    own = ["mix_source", "mix_tokens", "mix_weight", "mix_pass", "mix_at"]
    place = F.xxhash64(F.lit(SEED), F.coalesce(docs[id_col].cast("string"), docs[text_col]))
    # The documents' own columns go by number, apart from those that are worked with.
    kept = {f"doc_{i}": c for i, c in enumerate(c for c in docs.columns if c not in own)}
    rows = docs.select(*[docs[c].alias(name) for name, c in kept.items()],
                       F.coalesce(docs[source_col].cast("string"), F.lit("(none)")).alias("mix_source"),
                       tokens(docs[text_col]).alias("mix_tokens"), place.alias("mix_place"))

    sizes = rows.groupBy("mix_source").agg(F.sum("mix_tokens").alias("tokens"), F.count("*").alias("docs")).checkpoint()
    filled = sizes.where("tokens > 0")
    total = filled.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budget = float(total if budget is None else budget)
    power = exponent(filled, budget, evenness, repeats)
    scale = filled.agg(F.sum(F.pow(F.col("tokens") / F.lit(total or 1), F.lit(power)))).first()[0] or 1.0
    weight = F.pow(F.col("tokens") / F.lit(total or 1), F.lit(power)) / F.lit(scale)
    plan = sizes.select(F.col("mix_source").alias("s"), "tokens",
                        F.when(F.col("tokens") > 0, weight).otherwise(0.0).alias("weight"))

    # Blocks have few and short rows, so their order and running sums are cheap even for the largest source;
    # texts move once, by source and block.
    count = max(1, -(-(sizes.agg(F.sum("docs")).first()[0] or 0) // BLOCK_DOCS))
    rows = rows.withColumn("mix_block", F.pmod("mix_place", F.lit(count)))
    blocks = rows.groupBy("mix_source", "mix_block").agg(F.sum("mix_tokens").alias("size"))
    blocks = blocks.join(plan, F.col("mix_source") == F.col("s"))
    passes = F.when(F.col("tokens") > 0, F.round(F.col("weight") * F.lit(budget) / F.col("tokens"), 9)).otherwise(1.0)
    whole = F.floor(passes).cast("int")
    last = Window.partitionBy("mix_source").orderBy(F.xxhash64(F.lit(SEED), "mix_block", whole), "mix_block")
    before = F.sum("size").over(last.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    blocks = blocks.select("s", F.col("mix_block").alias("b"), "weight", passes.alias("passes"), whole.alias("whole"),
                           "size", ((passes - whole) * F.col("tokens") - before).alias("rest")).checkpoint()

    # Only a source's last block is shared out by document.
    cut = blocks.where("rest > 0 and rest < size")
    inner = Window.partitionBy("mix_source").orderBy("mix_place", "mix_tokens")
    partial = (rows.join(cut, (F.col("mix_source") == F.col("s")) & (F.col("mix_block") == F.col("b")))
               .withColumn("run", F.sum("mix_tokens").over(inner) - F.col("mix_tokens"))
               .groupBy("mix_source").agg(F.max(F.when(F.col("run") < F.col("rest"), F.col("mix_place"))).alias("upto"))
               .withColumnRenamed("mix_source", "c"))
    blocks = blocks.join(partial, F.col("s") == F.col("c"), "left").drop("c").checkpoint()
    uses = F.col("whole") + F.when(F.col("rest") >= F.greatest("size", F.lit(1)), 1).when(
        (F.col("rest") > 0) & (F.col("mix_place") <= F.col("upto")), 1).otherwise(0)
    used = rows.join(blocks, (F.col("mix_source") == F.col("s")) & (F.col("mix_block") == F.col("b")))
    used = used.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.greatest(uses, F.lit(0))))).where(
        F.col("mix_pass") < uses)
    # A pass takes an equal part of the whole mix; its blocks and their documents follow in random order.
    passes = F.greatest("passes", F.lit(1e-9))
    spot = F.pmod(F.xxhash64(F.lit(SEED), "mix_block", "mix_pass"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    inside = F.pmod(F.xxhash64("mix_place", "mix_pass"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    length = F.least(F.lit(1.0), passes - F.col("mix_pass"))
    at = (F.col("mix_pass") + length * F.pmod(spot + inside / F.lit(float(count)), F.lit(1.0))) / passes
    return used.select(*[F.col(name).alias(c) for name, c in kept.items()], "mix_source", "mix_tokens",
                       F.col("weight").alias("mix_weight"), "mix_pass", at.alias("mix_at"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix of the sources uses, how often and in which order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", F.col("mix_tokens").alias("n_tokens"), F.col("mix_weight").alias("weight"),
                            F.col("mix_pass").alias("pass"), F.col("mix_at").alias("position"))
