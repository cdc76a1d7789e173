"""Queries whose answer plain SQL can state, compared with that SQL run on DuckDB."""

import os

import duckdb
import pytest

from absforge.operators.checks import MANIFEST_CHECK_SQL
from absforge.operators.stats import CORPUS_FILE_SUMMARY_SQL
from absforge.plans import jobs


def duck(folder, sql):
    con = duckdb.connect()
    for name in ("nxml_files", "manifest"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_corpus_file_summary(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {r[0]: tuple(r[1:5]) + (r[5].replace(tzinfo=None), r[6].replace(tzinfo=None))
            for r in duck(folder, CORPUS_FILE_SUMMARY_SQL)}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.directory: (r.files, r.article_files, r.bytes, r.empty_files, r.first_modified,
                         r.last_modified)
           for r in jobs.corpus_file_summary(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_manifest_check(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = sorted(duck(folder, MANIFEST_CHECK_SQL))
    got = sorted(tuple(r) for r in jobs.manifest_check(spark, folder).collect())
    assert got == want
