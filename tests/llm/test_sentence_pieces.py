"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from vinrecon.llm.sentence_pieces import AgendaEncoder, decoded, encoded


@pytest.fixture(scope="module")
def model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, table, model_path):
    draw = random.Random(1)
    odd = ["", None, " ", "   ", " a  b ", "▁", "a▁b ▁▁c", "\0x\0 y", "<s> </s> <0x41>", "日本語 テキスト\r\n\tend  ", "ﬁ ① é", "ab" * 20_000]
    mixed = ["".join(draw.choices("aehinst ABé▁日\n\t😀", k=draw.randint(1, 80))) for _ in range(600)]
    texts = odd + mixed + mixed[:3]
    docs = table([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    model = SentencePieceProcessor(model_file=model_path)
    found = {r.id: r for r in decoded(encoded(docs, model_path), model_path).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        want = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[k].ids, "<u4").tolist() == want, text
        assert found[k].decoded == model.decode(want)


def test_both_agendas_merge_alike(model_path):
    encoder, draw = AgendaEncoder(SentencePieceProcessor(model_file=model_path)), random.Random(2)
    for size in [*range(12), 40, 41, 200]:
        for letters in ("ab", "▁aehinstre", "▁éè日 o\nu"):
            text = "".join(draw.choices(letters, k=size))
            assert encoder._merged_by_list(text) == encoder._merged_by_heap(text), text


def test_empty_table(spark, table, model_path):
    assert decoded(encoded(table([]), model_path), model_path).collect() == []
