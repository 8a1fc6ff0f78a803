"""Toxicity of texts by a support vector machine on gapped subsequences of letters.

Two words are alike if they share subsequences of three letters, the more so the
closer the letters stand: so ``stu-pid`` or an inflected insult is close to one
that was seen.  Kernel values against a fixed set of landmark words (Nyström's
approximation) are the features of a linear support vector machine.

Labels belong to documents, not to sentences.  A sentence is as toxic as its
worst word and a text as its worst sentence, so the machine learns which word
gives each toxic text away: it is trained, picks the worst word of every text,
and is trained again on these.  Since kernel and machine are both linear in the
subsequences, they fold into one weight per subsequence, and each distinct word
is scored once by a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import read_documents, remainder, whole_texts

#: Subsequences are hashed into so many weights.
WEIGHTS = 1 << 16
#: Where the 2nd and 3rd letter may stand after the 1st, and what each place further costs.
PLACES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
DECAY = 0.4
#: Longer words are learned and scored in overlapping parts of this length.
LONGEST = 24
LANDMARKS = 200
ROUNDS = 4
#: Words whose subsequences are in memory at a time.
AT_ONCE = 20_000
#: Words whose scores one worker remembers before it starts over.
REMEMBERED = 400_000
EDGES = "".join(map(chr, range(33, 65))) + "[]\\^_`{|}~«»“”„‘’…¡¿"
SPACED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")


def text_words(text: str) -> list[str]:
    """The words of a text in lower case, with those written as single letters put together."""
    lowered = text.lower()
    words = lowered.split()
    return words + [spaced.replace(" ", "") for spaced in SPACED.findall(lowered)]


def word_parts(word: str) -> list[str]:
    """A word without the signs around it, in overlapping parts if it is long; a word of signs alone stays as it is."""
    bare = word.strip(EDGES) or word
    return [bare[at:at + LONGEST] for at in range(0, max(1, len(bare) - LONGEST // 2), LONGEST // 2)]


class Subsequences(NamedTuple):
    """Normed subsequence vectors of words: ``word``, ``place`` and ``value`` of each entry."""

    count: int
    word: np.ndarray
    place: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Subsequences:
        """Vectors of short words; a word starts and ends with a mark of its own."""
        letters = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        owner = np.repeat(np.arange(len(words)), lengths)
        keys, values = [], []
        for second, third in PLACES:
            same = np.flatnonzero(owner[third:] == owner[:len(owner) - third]) if len(owner) > third else np.zeros(0, np.int64)
            mixed = (letters[same] * 0x9E3779B1 + letters[same + second] * 0x85EBCA77 + letters[same + third] * 0xC2B2AE3D) & 0xFFFFFFFFFFFF
            keys.append(owner[same] * WEIGHTS + ((mixed ^ (mixed >> 17)) * 0x27D4EB2F >> 15) % WEIGHTS)
            values.append(np.full(len(same), DECAY ** (third - 2)))
        keys, values = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        summed = np.add.reduceat(values, first) if len(first) else values
        word, place = np.divmod(keys[first], WEIGHTS)
        norm = np.sqrt(np.bincount(word, summed ** 2, len(words)))
        return cls(len(words), word, place, summed / norm[word])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, self.value * weights[self.place], self.count)


class Machine(NamedTuple):
    """Weights of subsequences, and the probability at some margins of a text's worst word."""

    weights: np.ndarray
    bias: float
    levels: np.ndarray
    shares: np.ndarray

    def margins(self, words: list[str]) -> np.ndarray:
        if len(words) > AT_ONCE:
            return np.concatenate([self.margins(words[at:at + AT_ONCE]) for at in range(0, len(words), AT_ONCE)])
        parts, owner = [], []
        for i, word in enumerate(words):
            own = word_parts(word)
            parts += own
            owner += [i] * len(own)
        found = np.full(len(words), -np.inf)
        np.maximum.at(found, owner, Subsequences.of(parts).dot(self.weights) + self.bias)
        return found

    def probability(self, margin: float) -> float:
        return float(np.interp(margin, self.levels, self.shares))


def kernel(words: Subsequences, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of each word (row) with each landmark (column)."""
    return np.stack([words.dot(column) for column in landmarks], 1)


def separate(features: np.ndarray, rows: np.ndarray, label: np.ndarray, weight: np.ndarray, cost: float = 1e-3) -> np.ndarray:
    """A linear machine on some ``rows`` of ``features``: squared hinge loss, by Newton steps on those inside the margin."""
    sign = 2.0 * label - 1
    size = features.shape[1] + 1
    line = np.zeros(size)
    for _ in range(20):
        left, right = cost * len(rows) / size * np.eye(size), np.zeros(size)
        for at in range(0, len(rows), AT_ONCE):
            own = slice(at, at + AT_ONCE)
            x = np.hstack([features[rows[own]], np.ones((len(rows[own]), 1), np.float32)]).astype(float)
            inside = sign[own] * (x @ line) < 1
            weighted = x[inside] * weight[own][inside, None]
            left += weighted.T @ x[inside]
            right += weighted.T @ sign[own][inside]
        then = np.linalg.solve(left, right)
        if np.allclose(then, line, atol=1e-6):
            break
        line = then
    return line


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Margins and the share of toxic texts at each, rising: isotonic regression.

    Neighbours out of order are pooled until the shares rise.  Each pool is
    smoothed by half a text of either sort.  Examples lie at a margin of about 1,
    so all texts from 0.95 on count as one; beyond, the score rises half-way to 1.
    """
    margin = np.minimum(margin, 0.95)
    pools: list[list[float]] = []  # toxic texts, all texts, sum of margins
    for i in np.argsort(margin, kind="stable"):
        pools.append([float(label[i]), 1.0, float(margin[i])])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    toxic, texts, margins = np.array(pools).T
    shares = np.maximum.accumulate((toxic + 0.5) / (texts + 1))
    return np.append(margins / texts, 3.0), np.append(shares, (1 + shares[-1]) / 2)


def suspicion(in_toxic: np.ndarray, in_clean: np.ndarray) -> np.ndarray:
    """Evidence that each word keeps to toxic texts, above what chance brings about once among all words.

    That is the log-likelihood ratio of the word's own share of toxic texts to
    the usual one, less the logarithm of the number of words.
    """
    texts = np.maximum(in_toxic + in_clean, 1)
    usual = in_toxic.sum() / (in_toxic.sum() + in_clean.sum())
    own = np.clip(in_toxic / texts, 1e-9, 1 - 1e-9)
    ratio = texts * (own * np.log(own / usual) + (1 - own) * np.log((1 - own) / (1 - usual)))
    return np.where(own > usual, ratio, 0) - np.log(len(texts))


def train(texts: Iterable[tuple[bool, list[str]]], seed: int = 11) -> Machine:
    """A machine from labelled texts, each given by its distinct words.

    With one label only there is nothing to tell apart: every text then gets the
    smoothed share of toxic texts.
    """
    random = np.random.default_rng(seed)
    number: dict[str, int] = {}
    labels, members, count = [], [], 0
    for toxic, found in texts:
        count += 1
        if own := {number.setdefault(part, len(number)) for w in found if w.strip(EDGES) for part in word_parts(w)}:
            labels.append(toxic)
            members.append(np.array(sorted(own)))
    label = np.array(labels, bool)
    words = list(number)
    learned = np.arange(len(members)) % 4 != 0  # the rest calibrates
    if not (label & ~learned).any():
        learned[:] = True

    def texts_with(wanted: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([own for own, use in zip(members, wanted) if use] or [np.zeros(0, np.int64)]), minlength=len(words))

    in_toxic, in_clean = texts_with(label & learned), texts_with(~label & learned)
    telling = suspicion(in_toxic, in_clean) if in_toxic.any() and in_clean.any() else np.full(len(words), -1.0)
    known = np.flatnonzero(telling > 0)
    if not len(known):
        share = (label.sum() + 1) / (count + 20)
        return Machine(np.zeros(WEIGHTS), 0.0, np.zeros(1), np.array([share]))
    harmless = np.flatnonzero(in_clean)
    plain = random.permutation(harmless)[:4000]
    common = known[np.argsort(-in_toxic[known], kind="stable")][:LANDMARKS // 2]
    marks = Subsequences.of([words[i] for i in dict.fromkeys([*common, *plain[:LANDMARKS - len(common)]])])
    landmarks = np.zeros((marks.count, WEIGHTS))
    landmarks[marks.word, marks.place] = marks.value
    size, turn = np.linalg.eigh(landmarks @ landmarks.T)
    kept = size > 1e-6 * size[-1]
    nystrom = turn[:, kept] / np.sqrt(size[kept])
    features = np.zeros((len(words), int(kept.sum())), np.float32)
    described = np.zeros(len(words), bool)
    worst, negative = known, plain
    for _ in range(ROUNDS):
        chosen = np.concatenate([worst, negative])
        new = np.unique(chosen[~described[chosen]])
        described[new] = True
        for part in np.array_split(new, len(new) // AT_ONCE + 1):
            features[part] = kernel(Subsequences.of([words[i] for i in part]), landmarks) @ nystrom
        target = np.repeat([1.0, 0.0], [len(worst), len(negative)])
        weight = np.repeat([len(negative) / len(worst), 1.0], [len(worst), len(negative)])
        line = separate(features, chosen, target, weight)
        weights, bias = landmarks.T @ (nystrom @ line[:-1]), float(line[-1])
        margins = bias + np.concatenate([
            Subsequences.of(words[at:at + AT_ONCE]).dot(weights) for at in range(0, len(words), AT_ONCE)])
        top = np.array([own[np.argmax(margins[own])] for own in members])
        # A toxic text without a word on the toxic side teaches nothing; words of
        # harmless texts that come near the line are counterexamples from now on.
        found = top[label & learned]
        worst = np.concatenate([known, found[margins[found] > 0]])  # a common insult comes often
        negative = np.union1d(negative, harmless[margins[harmless] > -0.7])
    judged = ~learned if not learned.all() else learned
    return Machine(weights, bias, *calibrate(margins[top][judged], label[judged]))


class Scorer(dict):
    """Margins of words by their spelling."""

    def __init__(self, machine: Machine):
        super().__init__()
        self.machine = machine

    def score(self, texts: list[str]) -> list[float]:
        if len(self) > REMEMBERED:
            self.clear()
        cut = [set(text_words(text)) for text in texts]
        if new := list(set().union(*cut).difference(self)) if cut else []:
            self.update(zip(new, self.machine.margins(new).tolist()))
        # A text without words is as harmless as a text can be.
        worst = (max(map(self.__getitem__, words), default=-2.0) for words in cut)
        return [self.machine.probability(margin) for margin in worst]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 6_000) -> Machine:
    """Train on at most ``most_labelled`` labelled documents, up to a third of them toxic.

    ``labels`` has ``doc_id`` and ``toxic``.  The first documents by a hash of
    their id are taken; rows without an id or a label are passed over.
    """
    rows = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = rows.where("toxic = 1").orderBy(order).limit(most_labelled // 3).union(
        rows.where("toxic = 0").orderBy(order).limit(most_labelled - most_labelled // 3))

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(text_words(text.as_py()))) for text in texts], pa.list_(pa.string()))

    found = whole_texts(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", distinct_words("text").alias("words"))
    return train((bool(r["toxic"]), r["words"]) for r in found.orderBy("doc_id").toLocalIterator())


def score_toxicity(docs: DataFrame, machine: Machine, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for each row: how likely its text is toxic, and whether it passes ``threshold``.

    A missing or empty text gets the score of a harmless one; repeated rows each
    get their row; other columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)
        for batch in batches:
            found: list[float] = []
            for at in range(0, len(batch), 500):
                found += scorer.score(batch.slice(at, 500).to_pylist())
            yield pa.array(found, pa.float64())

    return (whole_texts(docs).select("doc_id", scores("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    machine = fit_toxicity(docs, labels.where(remainder("doc_id", 3) != 1))
    return score_toxicity(docs, machine).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
