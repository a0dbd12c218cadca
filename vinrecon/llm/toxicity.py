"""Toxicity of documents by a support vector machine on a subsequence string kernel.

The kernel compares two words by the short letter sequences they share, gaps
allowed at a price, so an insult with letters inserted, left out or inflected
stays close to the plain one. The machine is trained on Nystroem landmarks: a
bounded set of words spans the space in which the others are placed. Because
the kernel is an inner product over letter sequences, the trained machine folds
into one table of weights per sequence, and scoring a word needs no landmark.

Labels belong to documents while an insult is a word or two, so training looks
for the guilty words: each toxic document stands for its most suspicious ones
(first by how much oftener toxic documents hold them, later by the machine's own
judgement), each clean one for all of its words.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import sliced

#: Letters of a compared sequence, letters it may span, and the price of each letter spanned.
ORDER, SPAN, DECAY = 4, 7, 0.7
#: Codes of a letter: 0 is the gap between words, 1 to 26 are a to z, 27 to 34 other letters, 35 a word's edge.
LETTERS = 36
EDGE = "\1"
#: Words longer than this are learned and judged in overlapping parts.
WORD_PART = 32
LANDMARKS = 400
#: Harmless words that the machine learns from, at most: half at random, then the hardest of all.
CLEAN_WORDS = 20_000
ROUNDS = 4
#: Words nearly as suspicious as a toxic document's worst one are guilty, too.
GUILTY_SHARE = 0.5
CACHED_WORDS = 300_000
#: Words whose places are worked on at once, so that training needs little memory.
PLACED_TOGETHER = 1000
SPLIT_TOGETHER, JUDGED_TOGETHER = 200, 20_000
SPACED = re.compile(r"(?<!\S)\w(?:[ .\-_*]\w(?!\w)){3,}")
NOT_LETTERS = re.compile(r"[\W\d_]+")

#: Labelled documents to train on, at most.
TRAINING_DOCUMENTS = 6000
FLAGGED = 0.7
LOGIT_FLAGGED = float(np.log(FLAGGED / (1 - FLAGGED)))
STEPS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words; letters spelled out one by one also count as a word."""
    low = (text or "").lower()
    found = set(low.split())
    found.update(re.sub(r"[\W_]+", "", m) for m in SPACED.findall(low))
    return found


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words in one row, edges included, with gaps between, and each word's start."""
    gap = "\0" * SPAN
    row = np.frombuffer((EDGE + f"{EDGE}{gap}{EDGE}".join(words) + EDGE + gap).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.select([row == 0, row == ord(EDGE), (row >= 97) & (row <= 122)], [0, LETTERS - 1, row - 96], 27 + row % 8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return codes, np.concatenate(([0], np.cumsum(lengths + SPAN)[:-1]))


def _sequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: where it fits into a word, the sequence's number, its weight."""
    size = len(codes) - SPAN
    for step in STEPS:
        parts = [codes[s:s + size] for s in step]
        whole = np.flatnonzero(np.logical_and.reduce([parts[0] > 0, parts[-1] > 0]))
        number = np.zeros(len(whole), np.int64)
        for part in parts:
            number = number * LETTERS + part[whole]
        yield whole, number, DECAY ** (step[-1] + 1 - ORDER)


def _plain(word: str) -> str:
    return NOT_LETTERS.sub("", word)


def _parts(word: str) -> list[str]:
    """The word without digits and signs, in overlapping parts if it is long."""
    letters = _plain(word)
    return [letters[k:k + WORD_PART] for k in range(0, max(1, len(letters) - WORD_PART // 2), WORD_PART // 2)]


def _judged(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum of ``weights`` over the letter sequences of each word, by the root of its length."""
    if not words:
        return np.zeros(0)
    codes, starts = _codes(words)
    total = np.zeros(len(codes))
    for where, number, weight in _sequences(codes):
        total[where] += weight * weights[number]
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    return np.add.reduceat(total, starts) / np.sqrt(np.maximum(lengths, 1))


def _features(words: list[str]):
    """Sparse rows of letter-sequence weights: (row, sequence, weight) arrays."""
    codes, starts = _codes(words)
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    rows, numbers, values = [], [], []
    for where, number, weight in _sequences(codes):
        row = np.searchsorted(starts, where, "right") - 1
        rows.append(row)
        numbers.append(number)
        values.append(weight / np.sqrt(lengths[row]))
    return np.concatenate(rows), np.concatenate(numbers), np.concatenate(values)


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel between every word and every landmark."""
    row, number, value = _features(landmarks)
    used, place = np.unique(number, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(table, (place, row), value)
    slot = np.full(LETTERS ** ORDER, len(used), np.int32)
    slot[used] = np.arange(len(used))
    out = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 100):
        row, number, value = _features(words[at:at + 100])
        known = slot[number] < len(used)
        order = np.argsort(row[known], kind="stable")
        row, number, value = (x[known][order] for x in (row, number, value))
        if len(row):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            out[at + row[first]] = np.add.reduceat(table[slot[number]] * value[:, None].astype(np.float32), first)
    return out


def _points(words: list[str], landmarks: list[str], to_space: np.ndarray) -> np.ndarray:
    """Each word's place in the landmarks' space, and a last column of ones for the bias."""
    points = np.ones((len(words), to_space.shape[1] + 1))
    for at in range(0, len(words), PLACED_TOGETHER):
        points[at:at + PLACED_TOGETHER, :-1] = _kernel(words[at:at + PLACED_TOGETHER], landmarks) @ to_space
    return points


def _machine(points: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) by Newton steps; the bias comes last."""
    plane = np.zeros(points.shape[1])
    for _ in range(30):
        inside = np.flatnonzero(signs * (points @ plane) < 1)
        square, side = np.eye(len(plane)), np.zeros(len(plane))
        for at in range(0, len(inside), PLACED_TOGETHER):
            some = inside[at:at + PLACED_TOGETHER]
            near = points[some]
            weighted = (near * costs[some, None]).T
            square += weighted @ near
            side += weighted @ signs[some]
        new = np.linalg.solve(square, side)
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return plane


@dataclass(frozen=True)
class ToxicityModel:
    """Weights per letter sequence, and how a document's worst word becomes its score."""

    weights: np.ndarray
    middle: float
    slope: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word: that of its worst part, without digits and signs."""
        parts = list(map(_parts, words))
        flat = _judged([x for own in parts for x in own], self.weights)
        starts = np.cumsum([0] + [len(own) for own in parts[:-1]])
        return np.maximum.reduceat(flat, starts) if len(words) else flat

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle) + LOGIT_FLAGGED, -30, 30)))


def train(documents: list[tuple[set[str], int]], seed: int = 0) -> ToxicityModel:
    """Train on (words, toxic) of labelled documents; see the module's description.

    A third of the documents is held back to set the boundary between clean
    and toxic documents. Without a toxic document every score is near 0.
    """
    rng = np.random.default_rng(seed)
    plain = [({sys.intern(p) for w in words for p in _parts(w) if p}, toxic) for words, toxic in documents]
    mixed = [plain[k] for k in rng.permutation(len(plain))]
    learn = [document for k, document in enumerate(mixed) if k % 3] or mixed
    toxic, clean = ([w for w, t in learn if t == side and w] for side in (1, 0))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(LETTERS ** ORDER, np.float32), 1.0, 5.0)
    in_toxic, in_clean = (Counter(w for words in docs for w in words) for docs in (toxic, clean))
    suspicion = {w: np.log((n + 0.5) / (in_clean[w] + 0.5)) for w, n in in_toxic.items()}
    harmless = sorted(in_clean)
    negatives = [harmless[k] for k in rng.permutation(len(harmless))[:CLEAN_WORDS // 2]]
    weights = np.zeros(0)
    for _ in range(ROUNDS):
        guilty = Counter()
        for words in toxic:
            worst = max(map(suspicion.__getitem__, words))
            guilty.update(w for w in words if suspicion[w] >= worst * GUILTY_SHARE or suspicion[w] == worst)
        guilty = {w: n for w, n in guilty.items() if in_toxic[w] > 1} or guilty
        positives = sorted(guilty)
        some = [list(rng.permutation(np.array(x))[:LANDMARKS // 2]) for x in (positives, negatives)]
        landmarks = sorted({str(w) for x in some for w in x})
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
        strong = values > 1e-6 * values[-1]
        to_space = vectors[:, strong] / np.sqrt(values[strong])
        words = positives + negatives
        signs = np.where(np.arange(len(words)) < len(positives), 1.0, -1.0)
        costs = np.array([guilty[w] for w in positives] + [in_clean[w] for w in negatives], float)
        costs[signs > 0] *= costs[signs < 0].sum() / costs[signs > 0].sum() / 4
        plane = _machine(_points(words, landmarks, to_space), signs, costs)
        row, number, value = _features(landmarks)
        weights = np.zeros(LETTERS ** ORDER)
        np.add.at(weights, number, value * (to_space @ plane[:-1])[row])
        judged = dict(zip(suspicion, _judged(list(suspicion), weights)))
        suspicion = {w: judged[w] - np.log1p(in_clean[w]) for w in suspicion}
        hardest = np.argsort(-_judged(harmless, weights))[:CLEAN_WORDS // 8]
        negatives = sorted({*negatives, *(harmless[k] for k in hardest)})
    model = ToxicityModel(weights.astype(np.float32), 0.0, 1.0)
    held = mixed[::3]
    worst = np.array([model.word_scores(sorted(w)).max() if w else 0.0 for w, _ in held])
    labels = np.array([t for _, t in held])
    middle = _boundary(worst, labels)
    spread = np.abs(np.median(worst[labels == 1]) - middle) + 1e-6
    return ToxicityModel(model.weights, float(middle), float(4 / spread))


def _boundary(worst: np.ndarray, labels: np.ndarray) -> float:
    """The value between clean and toxic documents with the fewest errors, in the middle of its gap."""
    order = np.argsort(worst, kind="stable")
    values, toxic = worst[order], labels[order]
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum((1 - toxic)[::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate(([values[0] - 1], values, [values[-1] + 1]))
    widest = max(best, key=lambda k: edges[k + 1] - edges[k])
    return (edges[widest] + edges[widest + 1]) / 2


def labelled_words(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``id, words, toxic`` of at most ``most`` labelled documents, a third of them toxic where there are enough.

    The documents are picked by a hash of their id, whole texts each. Rows
    without an id or label are left out; a document with several labels is
    toxic if one of them says so.
    """
    known = (labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
             .agg(F.max(label_column).cast("int").alias("toxic")).where("id is not null"))
    picked = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("id"), "id").limit(n)
              for side, n in ((1, most // 3), (0, most - most // 3))]
    few = F.broadcast(picked[0].unionByName(picked[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = [sorted(words_of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string())), batch.column(2)],
                                             names=["id", "words", "toxic"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).join(few, "id")
    return texts.select("id", "text", "toxic").mapInArrow(run, "id long, words array<string>, toxic int")


def trained(sample: DataFrame) -> ToxicityModel:
    """Train on ``sample`` (see ``labelled_words``), which is bounded, in one task of an executor.

    Only the finished weights, 4 MB, come to the driver. The rows are sorted
    first, so a task that is run again trains the same model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = [(set(map(sys.intern, words)), toxic) for batch in sliced(batches)
                     for words, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        model = train(documents)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()]), pa.array([model.middle]), pa.array([model.slope])],
            names=["weights", "middle", "slope"])

    found = (sample.repartition(1).sortWithinPartitions("id", "words")
             .mapInArrow(run, "weights binary, middle double, slope double").collect())
    if not found:
        return train([])
    return ToxicityModel(np.frombuffer(found[0].weights, np.float32), found[0].middle, found[0].slope)


def _scores(texts: pa.Array, model: ToxicityModel, seen: dict[str, float]) -> np.ndarray:
    """Score of each text: that of its worst word; texts without words get the least.

    Texts are split a few at a time: their words take much more room than they do.
    """
    worst = np.full(len(texts), -np.inf)
    for start in range(0, len(texts), SPLIT_TOGETHER):
        words = [words_of(t) for t in texts.slice(start, SPLIT_TOGETHER).to_pylist()]
        if len(seen) > CACHED_WORDS:
            seen.clear()
        new = list({w for own in words for w in own if w not in seen})
        for at in range(0, len(new), JUDGED_TOGETHER):
            some = new[at:at + JUDGED_TOGETHER]
            seen.update(zip(some, model.word_scores(some).tolist()))
        worst[start:start + len(words)] = [max(map(seen.__getitem__, own), default=-np.inf) for own in words]
    return model.probability(worst)


def scored(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score, predicted`` of every row: score from 0 to 1, predicted 1 from 0.7 on.

    Whole texts are read. Null and empty texts score as clean; repeated rows
    score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, float] = {}
        for batch in sliced(batches):
            score = _scores(batch.column(1), shared.value, seen)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= FLAGGED).astype(np.int32))],
                names=["id", "score", "predicted"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, float] = {}
        for batch in sliced(batches):
            score = _scores(batch.column(place), shared.value, seen)
            yield batch.filter(pa.array(score < FLAGGED))

    return docs.mapInArrow(run, docs.schema)
