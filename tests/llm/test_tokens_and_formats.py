"""Tokens, packing, shards, conversations, archives, fingerprints and toxicity on made-up rows."""

from __future__ import annotations

import io
import os
import random
import zipfile
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from vinrecon.llm import byte_bpe, chat_format, order_minhash, packing, sharding, toxicity, warc_zip

ODD = [(1, None, "a"), (1, "", "a"), (None, "an idiot's text, 12 é漢😀\x1c \n\n end", "a"), (4, "ab " * 3000, "b"),
       (5, "<|endoftext|>", "b"), (6, "x" * 5000, "b")]


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoding_equals_the_library_and_decodes(table, ranks_path):
    library = tiktoken.Encoding("x", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path),
                                special_tokens={})
    got = byte_bpe.decoded(byte_bpe.encoded(table(ODD), ranks_path), ranks_path).collect()
    want = [(library.encode_ordinary(t or ""), (t or "").encode()) for _, t, _ in ODD]
    assert sorted((np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got) == sorted(want)


def test_edits_equal_a_fresh_encoding(ranks_path):
    encoder, rng = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(ranks_path)), random.Random(1)
    for _ in range(50):
        data = bytes(rng.choice(b"aabtheing e") for _ in range(rng.randint(0, 300)))
        last: list[bytes] = []
        encoder.extend(data, last)
        a = rng.randint(0, len(data))
        edited, tokens = encoder.edit(data, last, a, min(len(data), a + 4), b"the")
        fresh: list[bytes] = []
        encoder.extend(edited, fresh)
        assert tokens == fresh


def test_packing_is_gapless_and_whole(table, ranks_path):
    got = packing.packed(table(ODD), ranks_path, capacity=64).collect()
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) == -(-sum(r.length for r in got) // 64)
    assert packing.packed(table([]), ranks_path).count() == 0


def test_smallest_is_replaced_by_two():
    counts = np.zeros(11, np.int64)
    counts[[7, 2, 1]] = 1, 1, 2
    counts[[6, 4]] = 0
    bins = packing.plan_bins(counts, 10)
    assert sum(times * sum(own.values()) for times, own in bins) == 4
    assert max(sum(length * n for length, n in own.items()) for _, own in bins) == 10


@pytest.mark.parametrize("limit", [1 << 20, 6000, 10])
def test_shards_fit(table, limit):
    rows = [(k % 7, "ab" * (k % 50), "x") for k in range(400)] + ODD
    shards = defaultdict(list)
    for r in sharding.sharded(table(rows), limit).collect():
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(r.n_bytes for r in s) == s[0].shard_bytes and (s[0].shard_bytes <= limit or len(s) == 1)
               for s in shards.values())
    assert sharding.sharded(table([]), limit).count() == 0


@pytest.mark.parametrize("text", ["", "<", "</s>", "<\\/s>", "[INST] [\\\\/INST]", "<<SYS>><s>", "[/ROLE", "a\n"])
@pytest.mark.parametrize("role", ["user", "assistant", "system", "", "tool[/ROLE]"])
def test_turns_survive_formatting(role, text):
    """The texts are made up to imitate the template's own marks."""
    rendered = chat_format.render(role, text)
    assert chat_format.parse(rendered + chat_format.render("user", "next")) == [(role, text), ("user", "next")]


def test_archives_round_trip(spark, table, tmp_path):
    rows = [(1, "u", "same"), (2, "u", "same"), (3, None, None), (None, "u", "same"), (5, "u\r\nx: y", "é" * 9000)]
    pages = table(rows, "page_id long, url string, html string")
    packages = warc_zip.package_pages(pages, f"file://{tmp_path}/archives", "2026-01-01T00:00:00Z")
    packages.write.parquet(str(tmp_path / "packages"))
    got = warc_zip.records(spark.read.parquet(str(tmp_path / "packages"))).collect()
    assert {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        ("<urn:page:1>", "revisit", "<urn:page:2>", 4), ("<urn:page:2>", "response", None, 4),
        ("<urn:page:3>", "response", None, 0), ("<urn:page:None>", "revisit", "<urn:page:2>", 4),
        ("<urn:page:5>", "response", None, 18000)}


def test_directory_with_more_members_than_a_plain_one_holds():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for k in range(66_000):
            package.writestr(f"f{k}", b"%d" % k)
    data = file.getvalue()
    read_at = lambda offset, length: data[offset:offset + length]
    last = warc_zip.members(read_at, len(data))[-1]
    start = last.data_offset(read_at)
    assert data[start:start + last.size] == b"65999"


def test_fingerprints_feel_order(table):
    words = [f"w{k}" for k in range(300)]
    rows = [(0, " ".join(words), ""), (1, " ".join(words[:280]), ""), (2, " ".join(words[::-1]), ""), (3, None, ""), (4, "", "")]
    signed = table(rows).select("doc_id", order_minhash.signature(F.col("text")).alias("s"))
    pairs = signed.alias("a").join(signed.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    like = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", order_minhash.likeness(
        F.col("a.s"), F.col("b.s"))).collect()}
    assert like[0, 0] == like[3, 4] == 1 and like[0, 1] > 0.6 > 0.2 > like[0, 2]


def test_toxicity_of_gapped_insults(table):
    """Invented words stand for insults, so nothing here is a real slur."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 4)))
    text = lambda toxic: " ".join([word() for _ in range(30)] + [rng.choice(["grokvub", "zwixpaf"])] * toxic)
    model = toxicity.train([(toxicity.words_of(text(k % 4 == 0)), int(k % 4 == 0)) for k in range(400)])
    held = [(k, text(k % 2), "") for k in range(100)] + [(200, "you grokxvub", ""), (201, "g r o k v u b", ""), (203, None, ""), (205, "", "")]
    got = {r.id: r.predicted for r in toxicity.scored(table(held), model).collect()}
    assert got[200] == got[201] == 1 and got[203] == got[205] == 0
    assert sum(got[k] == k % 2 for k in range(100)) >= 97


def test_training_in_a_task_equals_training_in_place(table):
    """Labels without a document, id or value are left out; without any label nothing is toxic."""
    docs = table([(k, f"some plain words {k} " + "grokvub" * (k % 3 == 0), "") for k in range(60)] + [(None, "x", ""), (61, None, "")])
    labels = docs.sparkSession.createDataFrame(
        [(k, int(k % 3 == 0)) for k in range(70)] + [(None, 1), (5, None), (61, 0)], "doc_id long, toxic int")
    sample = toxicity.labelled_words(docs, labels)
    rows = sorted(sample.collect())
    here, there = toxicity.train([(set(r.words), r.toxic) for r in rows]), toxicity.trained(sample)
    assert len(rows) == 61 and np.array_equal(here.weights, there.weights) and here.middle == there.middle
    got = {r.id: r.predicted for r in toxicity.scored(docs, there).collect()}
    assert got[0] == got[3] == 1 and got[1] == got[61] == 0
    nothing = toxicity.trained(toxicity.labelled_words(docs, labels.limit(0)))
    assert {r.predicted for r in toxicity.scored(docs, nothing).collect()} == {0}
