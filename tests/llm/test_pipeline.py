"""The corpus pipeline stage by stage on made-up documents, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

from corpus_pipeline import STAGES
from vinrecon.llm.scratch import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    """(id, text): plain texts; an invented insult in every fourth of the first 200; copies, a shared passage, blanks."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(draw.randint(1, 4)))
    text = lambda size: " ".join(word() for _ in range(size))
    rows = [(k, text(60) + " grokvub" * (k % 4 == 0)) for k in range(300) if k < 200 or k % 4]
    passage = text(60)
    rows += [(1000, rows[1][1].replace(" ", "\n")), (1001, rows[2][1]), (1002, text(50) + " " + passage), (1003, passage + " " + text(50))]
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (None, text(40)), (3000, "z" * 20_000), (1, text(45))]


def write(spark, folder: str, corpus: list) -> None:
    spark.createDataFrame([(k, t, "en", "x", None if t is None else len(t)) for k, t in corpus], COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int("grokvub" in t)) for k, t in corpus if k is not None and k < 200 and t]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def stages(spark, folder: str) -> dict[str, list]:
    """The rows that each stage returns, by its name."""
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        found[name] = docs.collect()
    return found


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_out_what_it_should(spark, tmp_path, corpus):
    write(spark, str(tmp_path), corpus)
    found = stages(spark, str(tmp_path))
    clean = [(k, t) for k, t in corpus if "grokvub" not in (t or "")]
    pairs = lambda rows: sorted(((r.doc_id, r.text) for r in rows), key=str)
    assert pairs(found["toxicity"]) == sorted(clean, key=str)

    kept = {("".join((t or "").split())) for _, t in clean}
    assert len(found["exact dedup"]) == len(kept) == len({"".join((r.text or "").split()) for r in found["exact dedup"]})
    assert set(pairs(found["near dedup"])) <= set(pairs(found["exact dedup"]))
    assert len(found["near dedup"]) >= 0.95 * len(kept)

    before, after = dict(pairs(found["near dedup"])), found["substring dedup"]
    assert len(after) == len(found["near dedup"])
    cut = {r.doc_id: r for r in after if r.text != before[r.doc_id] and r.doc_id != 1}
    assert set(cut) == {1002, 1003} and all(len(r.text.split()) == 50 and r.n_chars == len(r.text) for r in cut.values())

    lengths: dict[int, int] = {}
    for r in found["packing"]:
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + r.length
    assert max(lengths.values()) <= 1024 and len({(r.doc_id, r.piece) for r in found["packing"]}) >= len(after) - 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_tables(spark, tmp_path):
    write(spark, str(tmp_path), [])
    assert all(rows == [] for rows in stages(spark, str(tmp_path)).values())
