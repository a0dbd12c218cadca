"""Spelling variants: words one edit apart, each led to its most frequent form.

The vocabulary is sorted, and every word is compared with it in one scan by
the edit matrix, of which only the three diagonals that can stay within one
edit are kept. Neighbours in sorted order share their beginning, so the rows
for it are reused, and as soon as a row exceeds one edit, all words that share
that beginning are skipped.

Two words one edit apart agree in the first half of the shorter one or in the
rest of it, counted from the end. Hence the vocabulary is dealt into groups
with equal halves, once as it is and once spelled backwards; no scan runs over
more than one group, and groups of many words are scanned in blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import sliced, stored

#: Runs of the letters A-Z, lower-cased, and U+00C0 to U+00FF, in Latin-1.
RUN = rb"[a-z\xc0-\xff]{%d,}"
#: Different words that a task counts before it passes them on.
COUNTED_TOGETHER = 200_000
#: Words of a group that are compared with as many others at a time.
SCANNED_TOGETHER = 20_000
TOO_FAR = 2


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = 5) -> DataFrame:
    """``word, n``: maximal runs of Latin letters in all texts, and how often each occurs.

    Only A-Z is lower-cased. Shorter runs and null texts are left out; repeated
    rows count again; other columns are ignored.
    """
    runs = re.compile(RUN % least_letters).findall

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in sliced(batches):
            for text in batch.column(0):
                # Letters beyond Latin-1 become question marks, which end a run just as well.
                counts.update(runs((text.as_py() or "").encode("latin-1", "replace").lower()))
            if len(counts) > COUNTED_TOGETHER:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    texts = docs.select(F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SortedWords:
    """Sorted words that share their first ``shared`` characters, to be scanned for near ones."""

    def __init__(self, words: list[str], shared: int):
        self.words, self.shared = words, shared
        #: Characters each word has in common with the one before it.
        self.common = [shared] * len(words)
        #: For each word, where the range ends that shares its beginning, by length of that beginning.
        self.ends: list[dict[int, int]] = [{} for _ in words]
        began: list[int] = []  # began[d]: first word with the current beginning of length shared + d + 1
        for k, word in enumerate(words):
            common = shared
            if k:
                before, top = words[k - 1], min(len(word), len(words[k - 1]))
                while common < top and word[common] == before[common]:
                    common += 1
            self.common[k] = common
            self._close(began, common, k)
            began += [k] * (len(word) - common)
        self._close(began, shared, len(words))

    def _close(self, began: list[int], common: int, end: int) -> None:
        while len(began) > common - self.shared:
            self.ends[began[-1]][self.shared + len(began)] = end
            began.pop()

    def near(self, word: str) -> Iterator[int]:
        """Places of the words exactly one edit from ``word``, which shares the beginning too.

        A row holds the edits between a beginning of a listed word and those of
        ``word`` that are one shorter, as long and one longer.
        """
        words, common, size = self.words, self.common, len(word)
        letters = word + "\0\0\0"  # in no word, so nothing matches behind the end
        rows = {self.shared: (1, 0, 1)}
        k, many = 0, len(words)
        while k < many:
            other, depth = words[k], common[k]
            shorter, equal, longer = rows[depth]
            for letter in other[depth:]:
                a = shorter if letters[depth - 1] == letter else shorter + 1
                if equal < a:
                    a = equal + 1
                b = equal if letters[depth] == letter else equal + 1
                if longer < b:
                    b = longer + 1
                if a < b:
                    b = a + 1
                c = longer if letters[depth + 1] == letter else longer + 1
                if b < c:
                    c = b + 1
                depth += 1
                if a >= TOO_FAR and b >= TOO_FAR and c >= TOO_FAR:
                    k = self.ends[k][depth]
                    break
                shorter, equal, longer = rows[depth] = a, b, c
            else:
                over = size - depth
                if (equal if over == 0 else shorter if over == -1 else longer if over == 1 else TOO_FAR) == 1:
                    yield k
                k += 1


def _groups(vocabulary: DataFrame) -> DataFrame:
    """Words by what near ones share: ``backwards, size, half, cell, asks, listed, spelled, n``.

    A word is in the groups of its own length and of one less, since near words
    differ by one at most. In the former it ``asks`` for near ones. A group of
    many words is dealt into parts, and each pair of parts is a cell: those of
    the one part ask, those of the other are listed.
    """
    spelled = vocabulary.select("n", F.explode(F.expr(
        "array(struct(false AS backwards, word AS spelled), struct(true AS backwards, reverse(word) AS spelled))")).alias("s"))
    sized = spelled.select("n", "s.*", F.explode(F.expr("array(length(s.spelled), length(s.spelled) - 1)")).alias("size"))
    keys = ["backwards", "size", "half"]
    keyed = sized.withColumn("half", F.expr("left(spelled, IF(backwards, size - size div 2, size div 2))"))
    many = (keyed.groupBy(*keys).agg(F.count("*").alias("words")).where(F.col("words") > SCANNED_TOGETHER)
            .select(*keys, F.ceil(F.col("words") / SCANNED_TOGETHER).cast("int").alias("parts")))
    parts = keyed.join(many, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cells = (parts.withColumn("part", F.expr("pmod(hash(spelled), parts)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .withColumn("cell", F.explode(F.expr("array_distinct(array(struct(part AS asking, other AS listing), struct(other AS asking, part AS listing)))"))))
    asks = (F.length("spelled") == F.col("size")) & (F.col("cell.asking") == F.col("part"))
    return cells.select(*keys, "cell", asks.alias("asks"), (F.col("cell.listing") == F.col("part")).alias("listed"), "spelled", "n")


def _near_in_group(backwards: bool, size: int, half: str, rows: list[tuple]) -> Iterator[tuple]:
    """``word, near words, largest n among them, the least word with it`` for a sorted cell of a group."""
    first_half = size // 2
    listed = [(spelled, n) for spelled, n, _, is_listed in rows if is_listed]
    scanned = SortedWords([spelled for spelled, _ in listed], len(half))
    found: dict[str, tuple] = {}

    def add(word: str, near: str, n: int) -> None:
        many, best, least = found.get(word, (0, -1, ""))
        if n > best or (n == best and near < least):
            best, least = n, near
        found[word] = many + 1, best, least

    for spelled, n, asks, _ in rows:
        if not asks:
            continue
        word = spelled[::-1] if backwards else spelled
        for place in scanned.near(spelled):
            near, near_n = listed[place]
            if backwards:
                near = near[::-1]
                # Pairs that share their first half, too, are found there.
                if word[:first_half] == near[:first_half]:
                    continue
            add(word, near, near_n)
            if len(near) > size:  # it doesn't ask in this group
                add(near, word, n)
    for word, values in found.items():
        yield word, *values


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many words are one edit away, and the most frequent of them.

    ``vocabulary`` holds distinct words (``word, n``) of two letters or more.
    Of equally frequent near words, the least in code-point order is named.
    Words without a near one are left out.
    """
    keys = ["backwards", "size", "half", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for (backwards, size, half, _), group in groupby(rows, key=lambda row: row[:4]):
            members = [(spelled, n, asks, listed) for *_, asks, listed, spelled, n in group]
            if len(members) > 1 and (found := list(_near_in_group(backwards, size, half, members))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    names=["word", "n_near", "near_n", "near"])

    found = (_groups(vocabulary).repartition(*keys).sortWithinPartitions(*keys, "spelled")
             .mapInArrow(run, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")))


def variants(counts: DataFrame, least_count: int = 3, times_as_frequent: int = 2) -> DataFrame:
    """Lead every word to the form that it is probably a variant of.

    ``counts`` has ``word, n``; rarer words than ``least_count`` are left out.
    ``form`` is the most frequent near word if it occurs at least
    ``times_as_frequent`` times as often, else null; ``root`` is where the forms
    end, the word itself if it has none. Following them takes a number of
    rounds logarithmic in the longest chain. An empty table gives no rows.
    """
    vocabulary = stored(counts.where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary)
    often = F.col("near_n") >= times_as_frequent * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("near")).alias("form"), F.when(often, F.col("near_n")).alias("form_n")), "spelling")
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (words.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
