"""Tests that compare the sample corpus queries with their DuckDB reference SQL."""

import duckdb
from pyspark.sql import DataFrame

from balancete.llm import queries
from tests.support.compare import STATEMENTS, assert_rows_equal


def check_against_sql(name: str, result_df: DataFrame, corpus_dir: str):
    """Assert that the result matches the reference SQL on the columns it selects, then return the full result in pandas."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
    )
    actual = result_df.toArrow()
    expected = connection.sql(STATEMENTS[name]).to_arrow_table()
    projected = actual.select(expected.schema.names)
    assert projected.schema.types == expected.schema.types
    assert_rows_equal(projected.to_pylist(), expected.to_pylist())
    return actual.to_pandas()


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    groups_pdf = check_against_sql(
        "near_duplicate_groups",
        queries.near_duplicate_groups(spark, medium_dir),
        medium_dir,
    )
    assert not groups_pdf.kept.all()


def test_base_license_phrases_match_reference_sql(spark, medium_dir):
    licenses_pdf = check_against_sql(
        "base_license_places", queries.document_licenses(spark, medium_dir), medium_dir
    )
    base_matches_pdf = licenses_pdf[licenses_pdf.n_base > 0]
    assert len(base_matches_pdf) and licenses_pdf.score.between(0, 1).all()
    assert all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in base_matches_pdf.itertuples()
    )


def test_source_mix_matches_reference_sql_and_meets_targets(spark, medium_dir):
    mix_pdf = check_against_sql(
        "source_targets", queries.source_mix(spark, medium_dir), medium_dir
    )
    sources_pdf = mix_pdf.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert ((sources_pdf.taken - sources_pdf.target).abs() <= 0.5).all() and (
        mix_pdf.taken <= 2 * mix_pdf["size"]
    ).all()
