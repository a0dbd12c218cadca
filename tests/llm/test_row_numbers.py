"""Row numbers belong to the stored rows, not to the way a job reads them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from vinrecon.llm.scratch import keep_rows, numbered, stored

ONE_TASK, MANY_TASKS = ("1g", "1"), ("2k", "64")


@pytest.fixture()
def split(spark):
    """Set how the next jobs split files into tasks."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum")
    before = [spark.conf.get(n, None) for n in names]

    def change(values):
        for name, value in zip(names, values):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    yield change
    change(before)


def test_numbers_do_not_depend_on_the_split(spark, tmp_path, split):
    path = str(tmp_path / "docs %20 é")
    spark.range(400).select(F.col("id").alias("doc_id"), F.lit("x").alias("path")).repartition(7).write.parquet(path)
    docs = spark.read.parquet(path)
    split(ONE_TASK)
    first = {r.doc_id: r.row_id for r in numbered(docs).collect()}
    chosen = stored(numbered(docs).where("doc_id % 3 = 0").select("row_id"), "chosen")
    split(MANY_TASKS)
    assert {r.doc_id: r.row_id for r in numbered(docs).collect()} == first
    assert len(set(first.values())) == 400 and min(first.values()) >= 0
    kept = keep_rows(docs, chosen)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 400, 3))


def test_kept_numbers_are_not_broadcast(table):
    docs = table([(k, f"text {k}", "x") for k in range(20)])
    kept = keep_rows(docs, numbered(docs.select("doc_id")).where("doc_id < 5").select("row_id"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin .*LeftSemi", plan) and not re.search("BroadcastHashJoin .*LeftSemi", plan)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
