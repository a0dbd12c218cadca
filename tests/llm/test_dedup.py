"""Exact, near and passage duplicates against brute force, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from vinrecon.llm import chunk_dedup, simhash, substring_dedup
from vinrecon.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, nulls, blanks and one long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(50))
    base = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(30)]
    found = base + base[:8] + [t.replace(" ", "\n", 1) for t in base[:4]] + [t + " end" for t in base[5:12]]
    found += [f"{a} {passage} {b}" for a, b in zip(base[:5], base[5:10])]
    found += [None, None, "", " \t", "A\x1cB", "a\x1cb", " ".join(base * 40), "z" * 50_000]
    return [(None if k % 17 == 16 else k // 2 if k > 55 else k, t, "x") for k, t in enumerate(found)]


def test_exact_groups(table, texts):
    got = chunk_dedup.duplicate_groups(table(texts)).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in texts:
        groups["".join(WORDS.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id))
    want = [(str(d), str(min(g)[2]), len(g)) for g in groups.values() for _, _, d in g]
    assert sorted((str(r.id), str(r.keep_id), r.group_size) for r in got) == sorted(want)
    assert sum(r.kept for r in got) == len(groups)


def test_shared_identifiers_are_made_anew(table, texts):
    """An identifier that stands for two contents must not merge them."""
    weak = lambda chunk, seed: xxhash.xxh3_128_digest(chunk, seed)[:16 if seed else 1]
    same = [chunk_dedup.duplicate_groups(table(texts), digest=d).groupBy("keep_id").count().count()
            for d in (weak, chunk_dedup.chunk_digest)]
    assert same[0] == same[1]


def plain_fingerprint(text: str | None) -> int:
    """SimHash over three-word shingles, written out bit by bit."""
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple]) -> list:
    """The smallest id reachable from each (id, fingerprint), by comparing all pairs."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in set(group)}
    return [least[g] for g in group]


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_near_groups(table, texts, monkeypatch, crowded):
    """Some ids stand for two texts, and some are beyond 2**62."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    texts = [*texts, *((2 ** 62 + k, t, "") for k, (_, t, _) in enumerate(texts[:20]))]
    got = simhash.near_duplicates(table(texts)).collect()
    prints = [(d, plain_fingerprint(t)) for d, t, _ in texts]
    want = [(str(d), f"{p:016x}", str(least)) for (d, p), least in zip(prints, plain_groups(prints))]
    assert sorted((str(r.id), r.fingerprint, str(r.component_id)) for r in got) == sorted(want)


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_links_join_what_is_near(spark, monkeypatch, crowded):
    """Made-up fingerprints: chains and crowds one and two bits apart, among distant ones."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(25):
            values.add(at)
            at ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            at = at if draw.random() < 0.8 else draw.getrandbits(64)
    centre = draw.getrandbits(64)
    values |= {centre ^ 1 << k for k in range(64)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert all((r.node % (1 << 64) ^ r.other % (1 << 64)).bit_count() in (1, 2) for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(v, v) for v in signed] == plain_groups([(v, v % (1 << 64)) for v in signed])


def test_near_fingerprints_share_one_of_few_points(spark):
    """Every change of two bits leaves one of 15 grid points as it was, wherever the bits are."""
    value = random.Random(4).getrandbits(63)
    near = [value ^ (1 << a | 1 << b) for a in range(64) for b in range(a + 1)]
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in (value, *near)], "fingerprint long")
    own, *others = (r[0] for r in rows.select(simhash._grid_points(simhash._bit_counts(rows.fingerprint))).collect())
    assert len(set(own)) == len(own) == 15
    assert all(set(own) & set(points) for points in others)


def test_near_groups_without_broadcasts(spark, table, texts):
    """Tables that grow with the documents never pass through the driver."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert simhash.near_duplicates(table(texts)).count() == len(texts)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages(table, texts, window):
    got = substring_dedup.without_repeats(table(texts), window=window).collect()
    words = [WORDS.findall(t or "") for _, t, _ in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    want = []
    for own in words:
        gone = {k + j for k in range(len(own) - window + 1) if seen[tuple(own[k:k + window])] > 1 for j in range(window)}
        want.append((len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert sorted((r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(want)


def test_empty_tables(table):
    empty = table([])
    assert chunk_dedup.duplicate_groups(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert substring_dedup.without_repeats(empty).count() == 0
