"""Toxic words are learned wherever they stand in a long run of letters."""

from __future__ import annotations

import random

from vinrecon.llm.toxicity import FLAGGED, train


def test_insult_late_in_glued_words_is_learned():
    """All words are made up for the test; "vrokzuqwix" plays the insult."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefghilmnoprst") for _ in range(n))
    text = lambda: {word(rng.randint(3, 9)) for _ in range(20)}
    glued = lambda: word(40) + "vrokzuqwix" + word(4)
    model = train([(text() | {glued()}, 1) for _ in range(60)] + [(text() | {word(54)}, 0) for _ in range(120)])
    found = lambda words: model.probability(model.word_scores(sorted(words)).max()) >= FLAGGED
    assert sum(found(text() | {glued()}) for _ in range(20)) >= 18
    assert sum(found(text() | {word(54)}) for _ in range(20)) <= 2
