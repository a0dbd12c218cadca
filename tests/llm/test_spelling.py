"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from vinrecon.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = max(a, b, key=len), min(a, b, key=len)
    return any(longer[:k] + longer[k + 1:] == shorter for k in range(len(longer)))


def all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    """``form, root, n, n_near, form_n`` of every word."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(others, key=lambda v: (-counts[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [20_000, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "SCANNED_TOGETHER", block)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 7))) for _ in range(250)}
    counts = {w: draw.choice([3, 4, 9, 20, 50]) for w in sorted(words)}
    found = spelling.variants(spark.createDataFrame([*counts.items(), ("rare", 2)], "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == all_pairs(counts)
    assert len(found) == len(counts)


def test_words_are_runs_of_latin_letters(spark, table):
    docs = table([(1, "Ärger ärger ÄRGER, don't stopp1stopp", None), (1, None, None), (None, "", "a"), (2, "日straße日 wordsword" + "x" * 70_000, "b")])
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"Ärger": 2, "ärger": 1, "stopp": 2, "straße": 1, "wordsword" + "x" * 70_000: 1}


def test_empty_table_has_no_variants(spark, table):
    assert spelling.variants(spelling.word_counts(table([]))).collect() == []
