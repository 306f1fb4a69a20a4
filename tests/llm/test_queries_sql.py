"""Queries on whole tables against their reference SQL."""

import os

import duckdb

from smogline.llm import queries


def test_exact_duplicates_match_sql(spark, small):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(small, 'documents.parquet')}'")
    got = queries.exact_duplicates(spark, small).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(db.sql(queries.EXACT_DUPLICATES_SQL).fetchall())
