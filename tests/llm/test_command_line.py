"""Tests for the corpus query CLI."""

from tillwatch.llm.__main__ import main


def test_writes_query_result_to_parquet(spark, tmp_path, tiny_data):
    main(["nearest_vectors", tiny_data, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).groupBy("query_id").count().select(
        "count"
    ).distinct().collect() == [(20,)]
