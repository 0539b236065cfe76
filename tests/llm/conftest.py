"""Data directory fixtures for the corpus query tests."""

import pytest

from tests.llm.corpus import create_documents_df


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a function that writes texts and benchmark items (IDs from 0) to a data directory."""

    def write_tables(texts, items=()):
        create_documents_df(spark, texts).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        benchmark_df = create_documents_df(spark, list(items)).selectExpr(
            "doc_id AS item_id", "text"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_tables
