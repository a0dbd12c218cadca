"""Write small tables that a test builds, and read them back as stored tables."""

from __future__ import annotations

import pytest


@pytest.fixture()
def table(spark, tmp_path):
    def store(rows: list[tuple], schema: str = "doc_id long, text string, row_id string"):
        path = str(tmp_path / f"table-{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)

    return store
