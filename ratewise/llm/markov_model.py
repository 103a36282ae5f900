"""Text probability under a hidden Markov model trained on the corpus.

The model emits word classes.  Each of the OWN_CLASS most frequent words is a
class of its own, any other word belongs to a class by its ending, and within
a class words follow their corpus counts.  So the states' tables stay small
while every word keeps its own probability.  Word counts have no bound and
are joined, not sent to the tasks; only the most frequent ones are.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import (Shared, Words, chunks_by_size, fold, offsets_of, portions, stage,
                                   sums_by_run)
from ratewise.llm.pattern_packing import cut_lengths
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents of fold 0 of FOLDS are scored but never learned from.
FOLDS = 10

STATES = 8
#: Words with a class of their own, classes by ending, and words whose counts are sent to the tasks.
OWN_CLASS, ENDING_CLASSES, SENT_WORDS = 16_000, 4_096, 200_000
CLASSES = OWN_CLASS + ENDING_CLASSES

#: Added to every count: of a word, and of the one unseen word that each vocabulary or ending class has.
SMOOTHING = 0.1
#: Weight of the corpus-wide class shares in every state's table, in tokens.
PRIOR_TOKENS = 200.0

#: Passes over the corpus, and over the sample that gives the starting tables.
PASSES, SAMPLE_DOCS, SAMPLE_PASSES = 5, 1_500, 25
#: Training cuts texts into runs of this many tokens and works on so many tokens at once.
RUN_TOKENS, TOKENS_TOGETHER = 256, 1_000_000

END = b""


def ending_class(word: bytes) -> int:
    return OWN_CLASS + zlib.crc32(word[-3:]) % ENDING_CLASSES


class HiddenMarkovModel:
    """State tables and their expected counts; ``emit`` has one row per class, one column per state."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, shares: np.ndarray):
        """The tables that make expected counts most likely, drawn towards the classes' corpus shares."""
        emit = emit + PRIOR_TOKENS * shares[:, None]
        start, move = start + 0.1, move + 0.1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    @classmethod
    def guess(cls, shares: np.ndarray, states: int):
        """Tables to start from: corpus shares with repeatable noise, and states that tend to last."""
        noise = np.random.default_rng(7).gamma(1.0, size=(len(shares), states))
        emit = shares[:, None] * (0.2 + noise)
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    def log_likelihood(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of every sequence, by the scaled forward recursion over all of it."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts, lengths = offsets[:-1][order], np.diff(offsets)[order]
        total = np.zeros(len(order))
        alpha = np.repeat(self.start[None, :], len(order), axis=0)
        for t, active in enumerate(active_runs(lengths)):
            alpha = (alpha[:active] @ self.move if t else alpha[:active]) * self.emit[codes[starts[:active] + t]]
            scale = alpha.sum(axis=1)
            alpha /= scale[:, None]
            total[:active] += np.log(scale)
        out = np.zeros(len(order))
        out[order] = total
        return out

    def expected_counts(self, codes: np.ndarray, lengths: np.ndarray, opening: np.ndarray):
        """Expected starts, moves and emissions over sequences laid end to end.

        ``opening`` says which sequences begin a text; the others go on from
        a state drawn by how long states last.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, opening = offsets_of(lengths)[:-1][order], lengths[order], opening[order]
        move, emit = self.move.astype(np.float32), self.emit.astype(np.float32)
        lasting = np.linalg.matrix_power(self.move, 64)[0]
        alphas = np.empty((len(codes), len(self.start)), np.float32)
        scales = np.empty(len(codes), np.float32)
        active = list(active_runs(lengths))
        alpha = np.where(opening[:, None], self.start, lasting).astype(np.float32)
        for t, n in enumerate(active):
            at = starts[:n] + t
            alpha = (alpha[:n] @ move if t else alpha[:n]) * emit[codes[at]]
            scale = alpha.sum(axis=1)
            alpha /= scale[:, None]
            alphas[at], scales[at] = alpha, scale
        moves = np.zeros(self.move.shape)
        beta = np.ones((0, len(self.start)), np.float32)
        for t in range(len(active) - 1, -1, -1):
            n, later = active[t], len(beta)
            at = starts[:n] + t
            own = np.ones((n, len(self.start)), np.float32)
            if later:
                behind = at[:later] + 1
                ahead = emit[codes[behind]] * beta / scales[behind][:, None]
                moves += alphas[at[:later]].T @ ahead
                own[:later] = ahead @ move.T
            beta = own
            alphas[at] *= beta
        starting = alphas[starts[opening]].sum(axis=0, dtype=float)
        emitted = np.stack([np.bincount(codes, alphas[:, k], len(self.emit)) for k in range(len(self.start))], axis=1)
        return starting, moves * self.move, emitted


def active_runs(lengths: np.ndarray):
    """For t = 0, 1, ...: how many of the sequences, sorted from long to short, are longer than t."""
    if len(lengths):
        yield from (len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")).tolist()


def training_runs(codes: np.ndarray, offsets: np.ndarray):
    """Texts cut into runs of RUN_TOKENS: parts of ``codes``, run lengths and which runs open a text."""
    _, start, length = cut_lengths(np.diff(offsets), RUN_TOKENS)
    ends = offsets_of(length)
    for part in chunks_by_size(length, TOKENS_TOGETHER):
        yield codes[ends[part.start]:ends[part.stop]], length[part], start[part] == 0


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes, A-Z as a-z) and ``n``; the end of a text is the empty word."""
    def run(batches):
        for batch in portions(batches):
            words = Words(batch.column(0), lower=True)
            n = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([pa.array([*words.distinct, END], pa.binary()),
                                              pa.array([*n.tolist(), len(words)], pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").where("n > 0").groupBy("word").agg(
        F.sum("n").alias("n"))


class Vocabulary:
    """What tasks know of the corpus: the most frequent words, their counts, and the classes' weights."""

    def __init__(self, words: list[bytes], counts: list[int], tokens: int, types: int):
        self.place = {w: i for i, w in enumerate(words)}
        self.counts = np.array([*counts, 0], float)
        self.tokens, self.types = tokens, types

    def classes(self, words: list[bytes]) -> np.ndarray:
        places = (self.place.get(w, OWN_CLASS) for w in words)
        return np.fromiter((p if p < OWN_CLASS else ending_class(w) for p, w in zip(places, words)), np.int64,
                           len(words))

    def weigh(self, counts: DataFrame) -> None:
        """Set ``weights``: the smoothed tokens of every class, its unseen word included."""
        def run(batches):
            for batch in batches:
                weights = np.bincount(self.classes(batch.column(0).to_pylist()),
                                      batch.column(1).to_numpy() + SMOOTHING, CLASSES)
                some = np.flatnonzero(weights)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(weights[some])], ["class", "weight"])

        found = (counts.select("word", "n").mapInArrow(run, "class long, weight double")
                 .groupBy("class").agg(F.sum("weight").alias("weight")).toArrow())
        self.weights = np.zeros(CLASSES)
        self.weights[found["class"].to_numpy()] = found["weight"].to_numpy()
        self.weights[OWN_CLASS:] += SMOOTHING


def coded_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text as the classes of its tokens, with the sums over the words whose counts are known here.

    ``rare`` lists the other words, whose counts are joined later.
    """
    shared = Shared(docs.sparkSession, vocabulary)

    def run(batches):
        known = shared.value
        logs = np.log10(known.counts + SMOOTHING)
        for batch in portions(batches):
            words = Words(batch.column(2), lower=True)
            end = known.place.get(END, -1)
            place = np.array([known.place.get(w, -1) for w in words.distinct], np.int64)[words.codes]
            classes = known.classes([*words.distinct, END])
            codes = np.insert(classes[words.codes], words.offsets[1:], classes[-1]).astype("<u2").tobytes()
            ends = (2 * (words.offsets + np.arange(len(words) + 1))).tolist()
            found = place >= 0
            rare = pa.array(words.distinct, pa.binary()).take(pa.array(words.codes[~found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(words.counts + 1),
                 pa.array(words.sums(found) + (end >= 0)),
                 pa.array(words.sums(np.where(found, logs[place], 0.0)) + (logs[end] if end >= 0 else -1.0)),
                 pa.array([codes[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets_of(~found)[words.offsets].astype(np.int32)), rare)],
                ["doc_id", "held_out", "n_tokens", "n_sent", "log_sent", "classes", "rare"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(fold("doc_id", FOLDS) == 0, F.lit(False)).alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_sent long, log_sent double, "
                             "classes binary, rare array<binary>")
            .withColumn("row", F.monotonically_increasing_id()))


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = column.to_pylist()
    return (np.frombuffer(b"".join(texts), "<u2").astype(np.int64),
            offsets_of(np.fromiter(map(len, texts), np.int64, len(texts)) // 2))


def train(coded: DataFrame, vocabulary: Vocabulary, states: int = STATES) -> HiddenMarkovModel:
    """Baum-Welch over all training texts, PASSES times.

    A bounded sample gives the tables to start from.  Each pass sums expected
    counts within the tasks, then across them; the driver gets one row per
    class.
    """
    shares = vocabulary.weights / vocabulary.weights.sum()
    training = coded.where(~F.col("held_out"))
    n = training.count()
    drawn = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(max(1, n // SAMPLE_DOCS))) == 0
    sample = training.where(drawn & (F.col("n_tokens") < 10_000)).select("classes").limit(2 * SAMPLE_DOCS).toArrow()
    model = HiddenMarkovModel.guess(shares, states)
    runs = list(training_runs(*unpacked(sample["classes"])))
    for _ in range(SAMPLE_PASSES if runs else 0):
        counts = [model.expected_counts(*run) for run in runs]
        model = HiddenMarkovModel.from_counts(*map(sum, zip(*counts)), shares)

    names = [f"s{k}" for k in range(states)]
    for _ in range(PASSES if n else 0):
        shared = Shared(coded.sparkSession, model)

        def run(batches):
            tables = shared.value
            total = np.zeros((1 + states + CLASSES, states))
            for batch in batches:
                for part in training_runs(*unpacked(batch.column(0))):
                    start, move, emit = tables.expected_counts(*part)
                    total += np.concatenate([start[None, :], move, emit])
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(states))],
                                             ["row", *names])

        found = (training.select("classes").mapInArrow(run, "row long, " + ", ".join(f"{s} double" for s in names))
                 .groupBy("row").agg(*(F.sum(s).alias(s) for s in names)).toArrow())
        total = np.zeros((1 + states + CLASSES, states))
        total[found["row"].to_numpy()] = np.stack([found[s].to_numpy() for s in names], axis=1)
        model = HiddenMarkovModel.from_counts(total[0], total[1:1 + states], total[1 + states:], shares)
    return model


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, under the model and under plain word frequencies.

    Learns from the documents outside fold 0.  One row per row of ``docs``:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.
    A null text is an empty one, whose only token is the end.  With nothing
    to learn from, every token is unseen and scores are those of the
    smoothing alone.
    """
    spark = docs.sparkSession
    training = docs.where(F.coalesce(fold("doc_id", FOLDS) != 0, F.lit(True)))
    counts = stage(spark, word_counts(training), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    vocabulary = Vocabulary(sent["word"].to_pylist(), sent["n"].to_pylist(), tokens, types)
    vocabulary.weigh(counts)
    coded = stage(spark, coded_documents(docs, vocabulary), "coded-documents")
    shared = Shared(spark, (train(coded, vocabulary), np.log10(np.maximum(vocabulary.weights, SMOOTHING))))

    def run(batches):
        model, logs = shared.value
        for batch in batches:
            codes, offsets = unpacked(batch.column(1))
            scores = model.log_likelihood(codes, offsets) / np.log(10) - sums_by_run(logs[codes], offsets)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in (0, 2, 3, 4, 5, 6)), pa.array(scores)],
                                             ["row", "doc_id", "held_out", "n_tokens", "n_sent", "log_sent",
                                              "log_classes"])

    scored = coded.select("row", "classes", "doc_id", "held_out", "n_tokens", "n_sent", "log_sent").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_sent long, log_sent double, log_classes double")
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log_rare")))
    words = F.col("log_sent") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_sent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (types + 1)))).alias("base_score"),
        (words + F.col("log_classes")).alias("score"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline log probability of every document."""
    return text_scores(read_table(spark, data_dir, "documents"))
