"""Physical plan shape of the main jobs: one Python step, pruned scans, no needless shuffles."""

from absforge.operators import vocab as vc
from absforge.plans import jobs


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_is_one_python_step_without_shuffle_after_it(spark, sf001):
    text = executed(jobs.process_articles(spark, sf001))
    assert text.count("MapInArrow") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Exchange" not in text.split("MapInArrow")[0]
    assert "ReadSchema: struct<path:string,content:binary>" in text


def test_token_counts_aggregate_before_the_shuffle(spark, sf001):
    text = executed(vc.count_tokens(jobs.dataset_of(spark, sf001)))
    assert text.count("HashAggregate") == 2
    assert text.count("MapInArrow") == 1


def test_split_filter_runs_before_tokenizing(spark, sf001):
    lines = vc.count_tokens(jobs.dataset_of(spark, sf001))._jdf.queryExecution() \
        .optimizedPlan().toString().splitlines()
    split_filter = max(i for i, line in enumerate(lines) if "Filter" in line and "md5(" in line)
    tokenizer = min(i for i, line in enumerate(lines) if "Project" in line and "lower(" in line)
    assert split_filter > tokenizer          # deeper in the tree: evaluated first


def test_reports_scan_and_parse_once(spark, sf001, monkeypatch):
    stage, staged = jobs.bd.materialize, []

    def recorded(df):
        staged.append(executed(df))
        return stage(df)

    monkeypatch.setattr(jobs.bd, "materialize", recorded)
    for job in (jobs.duplicate_pmc_ids, jobs.incomplete_article_report, jobs.assign_shards,
                jobs.approx_distinct_tokens):
        staged.clear()
        # The plan of the result together with those of the tables it staged on the way.
        text = executed(job(spark, sf001)) + "".join(staged)
        assert text.count("MapInArrow") == 1, job.__name__
        assert text.count("nxml_files.parquet") == 1, job.__name__
