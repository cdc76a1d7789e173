"""Laws: the parser accepts any bytes; splits, shards and samples ignore partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from absforge.operators import splits as sp
from absforge.operators.parse import parse_document
from absforge.plans import jobs


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=400))
def test_parser_never_raises_on_bytes(data):
    row = parse_document(data)
    assert row["well_formed"] in (True, False)
    if not row["well_formed"]:
        assert row["parse_error"] and row["ids"] is None


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("<>/ab pc=\"'&;!-?xµ")), max_size=120))
def test_parser_never_raises_on_markup_like_text(text):
    parse_document(("<article>" + text).encode("utf-8"))
    parse_document(text.encode("utf-8"))


def test_split_shards_and_sample_ignore_partitioning(spark, sf001):
    articles = jobs.articles_of(spark, sf001)
    one = articles.repartition(1)
    many = articles.repartition(7, "path")

    def splits(df):
        return {(r.path, r.split) for r in sp.split_dataset(df).select("path", "split").collect()}
    assert splits(one) == splits(many)

    def shards(df):
        return {(r.path, r.shard) for r in
                sp.assign_shards(sp.split_dataset(df), 16).select("path", "shard").collect()}
    assert shards(one) == shards(many)

    def sample(df):
        return {r.path for r in sp.sample_articles(df, 0.3, 11).collect()}
    assert sample(one) == sample(many)
    assert sp.sample_articles(articles, 1.0, 11).count() == articles.count()
    assert splits(one) <= {(r.path, s) for r in articles.collect() for s in sp.SPLITS}
    assert one.where(F.col("pmc_id").isNull()).count() == 0


def test_random_split_is_disjoint_and_complete(spark, sf001):
    articles = jobs.articles_of(spark, sf001)
    rows = sp.random_split(articles).select("path", "split").collect()
    paths = [r.path for r in rows]
    assert len(paths) == len(set(paths)) == articles.count()
    assert {r.split for r in rows} <= set(sp.SPLITS)


def test_shard_balance_with_a_hot_id(spark):
    # Made-up rows: a third of them share one pmc id, the rest are distinct.
    rows = spark.range(20_000).select(
        F.concat(F.lit("j/"), F.col("id").cast("string"), F.lit(".nxml")).alias("path"),
        F.when(F.col("id") % 3 == 0, F.lit("42")).otherwise(F.col("id").cast("string"))
        .alias("pmc_id"))
    dataset = sp.split_dataset(rows)
    sizes = {r.split: r["count"] for r in dataset.groupBy("split").count().collect()}
    for n in (1, 7, 1000, 50_000):
        per_shard = sp.assign_shards(dataset, n).groupBy("split", "shard").count().collect()
        for r in per_shard:
            assert 0 <= r.shard < n
            assert r["count"] <= 2 * -(-sizes[r.split] // n) + 3, (n, r)
        assert sum(r["count"] for r in per_shard) == 20_000
