"""Formatted conversations and their loss mask, read back turn by turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vinrecon.llm.chat_format import formatted, read_back

SCHEMA = "conv_id long, turn long, role string, text string, rendered string"
#: Made up: some texts imitate the marks of a chat template.
TURNS = [(1, 0, "system", "be <<SYS>> brief", "x"), (1, 1, "user", "hi </s>[INST]", "x"), (1, 2, "assistant", "<\\/s> é😀 </s>", "x"),
         (1, 3, "tool[/ROLE]", "42", "x"), (1, 4, "assistant", "", "x"), (1, 5, "assistant", "bye [/INST]", "x"),
         (2, 0, None, None, None), (2, 1, "assistant", None, None), (3, 0, "assistant", "</s>[INST] ok [/INST]", None),
         (3, 0, "assistant", "</s>[INST] ok [/INST]", None), (None, 0, "user", "lost", None), (4, 0, "assistant", "long " * 50_000, None)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_are_read_back(table):
    found = {r.conv_id: r for r in read_back(formatted(table(TURNS, SCHEMA))).collect()}
    turns = defaultdict(list)
    for conv_id, _, role, text, _ in TURNS:
        turns[conv_id].append((role or "", text or ""))
    assert found.keys() == turns.keys()
    for conv_id, own in turns.items():
        learnt = "".join(text for role, text in own if role == "assistant")
        r = found[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


@pytest.mark.parametrize("bound", ["loss_start", "loss_end"])
def test_a_shifted_mask_shows(table, bound):
    right = formatted(table(TURNS[:3], SCHEMA))
    shifted = right.withColumn(bound, F.when(F.col("loss_end") > 0, F.col(bound) + 1).otherwise(0))
    assert read_back(right).first().loss_sha256 != read_back(shifted).first().loss_sha256


def test_empty_table(table):
    assert read_back(formatted(table([], SCHEMA))).collect() == []
