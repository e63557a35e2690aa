"""Each query that has reference SQL in the library must return the same rows
as that SQL run by DuckDB over the same Parquet tables."""

import glob
import os

import duckdb
import pytest

from catalign import jobs
from catalign.oracle import library_oracles


def _norm(rows):
    def v(x):
        return round(x, 9) if isinstance(x, float) else x
    return sorted((tuple(v(x) for x in r) for r in rows), key=lambda t: [(x is None, str(x)) for x in t])


@pytest.mark.parametrize("name", sorted(library_oracles()))
def test_query_matches_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    expected = con.sql(library_oracles()[name]).fetchall()
    got = getattr(jobs, name)(spark, sf001).collect()
    assert _norm(got) == _norm(expected)


def test_odd_rows_keep_counts(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    n = spark.read.parquet(os.path.join(odd, "seeker_records.parquet")).count()
    assert jobs.standardize_education_no_fuzzy(spark, odd).count() == n
    assert jobs.standardize_municipality_no_fuzzy(spark, odd).count() == n
