"""Log probabilities of texts under a hidden Markov model of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnmart.llm.frames import read_table
from churnmart.llm.words import HashIndex, byte_classes, mix, span_hasher, text_slices, word_spans
from churnmart.session import materialize

STATES = 8
#: Frequent words that states emit each by its own probability; the others go by their ending.
OWN_WORDS, ENDINGS = 4095, 1024
#: Frequent words whose counts every task holds; the counts of all others are joined.
HEAD_WORDS = 600_000
#: Passes over all training texts end when one raises the mean log10 probability of a token by less than this.
SETTLED = 0.002
#: Training texts are cut into runs of this many tokens, which are learnt from side by side.
RUN_TOKENS = 256
#: Stands for the end of a text, which counts as a token.
END = np.uint64(1)
CLASSES = OWN_WORDS + 1 + ENDINGS


def in_training(doc_id: Column) -> Column:
    """Documents that the model learns from: four fifths, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 1, F.lit(True))


def text_tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts: each token's hash and ending, and where each text starts; END after each text."""
    for _, _, part, bounds in text_slices(column):
        starts, ends, low = word_spans(part, bounds, byte_classes(punctuation=False))
        hashes = span_hasher(low)(starts, ends)
        last, before = low[ends - 1].astype(np.uint64), low[np.maximum(ends - 2, 0)].astype(np.uint64)
        endings = (mix(last * np.uint64(256) + np.where(ends - starts > 1, before, 0)) % np.uint64(ENDINGS)).astype(np.int32)
        at = np.searchsorted(starts, bounds)
        yield (np.insert(hashes, at[1:], END), np.insert(endings, at[1:], 0), at + np.arange(len(at)))


@dataclass
class Vocabulary:
    """Counts of the frequent words, most frequent first, and the totals of all words of the training texts."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    #: log10 of what a word's count is divided by within its ending.
    ending_logs: np.ndarray

    def classes(self, index: HashIndex, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each token is emitted as, and its place among the frequent words (-1: not one)."""
        place = index.find(words)
        return np.where((place >= 0) & (place <= OWN_WORDS), place, OWN_WORDS + 1 + endings), place


def count_words(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of every word of ``docs``, and the vocabulary that tasks hold of them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(w, e) for w, e, _ in text_tokens(batch.column(0))]
            words, endings = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.uint64), np.empty(0, np.int32))
            keys, first, times = np.unique(words, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(endings[first]), pa.array(times)],
                                  ["word", "ending", "c"])

    counts = materialize(docs.select("text").mapInArrow(counted, "word long, ending int, c long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("c").alias("c")), "word-counts")
    # Quarter octaves of the counts: some 200 rows, however many words there are.
    level = F.floor(F.log2("c") * 4)
    held, least = 0, 1.0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > HEAD_WORDS:
            least = 2 ** ((row["level"] + 1) / 4)
            break
    end = int(END)
    head = counts.where((F.col("c") >= least) | (F.col("word") == end)).toPandas()
    # The end of a text is always emitted by its own probability.
    head["rank"] = np.where(head["word"] == end, np.iinfo(np.int64).max, head["c"])
    head = head.sort_values(["rank", "word"], ascending=False)
    own = head.iloc[:OWN_WORDS + 1]
    totals = np.zeros((ENDINGS, 2))
    for row in counts.groupBy("ending").agg(F.sum("c"), F.count("*")).collect():
        totals[row[0]] += row[1], row[2]
    np.subtract.at(totals, own["ending"].to_numpy(int), np.stack([own["c"], np.ones(len(own))], axis=1))
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    return counts, Vocabulary(head["word"].to_numpy(np.int64).view(np.uint64), head["c"].to_numpy(np.int64), total[0],
                              total[1], np.log10(totals[:, 0] + 0.5 * (totals[:, 1] + 1)))


@dataclass
class MarkovModel:
    """Start, transition and emission probabilities; emit has a row a class and a last row of ones for padding."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> MarkovModel:
        emit = emit[:CLASSES] + 0.01
        return cls((start + 0.1) / (start + 0.1).sum(), (move + 0.1) / (move + 0.1).sum(axis=1, keepdims=True),
                   np.vstack([emit / emit.sum(axis=0), np.ones(STATES)]))

    def expected_counts(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Baum-Welch: how often each state starts, moves and emits in ``runs`` (a row each, padded with CLASSES).

        The last value is the log10 probability of all of them.
        """
        count, length = runs.shape
        given = self.emit[runs.T]
        ahead, scale = np.empty((length, count, STATES)), np.empty((length, count, 1))
        now = self.start * given[0]
        for t in range(length):
            now = (ahead[t - 1] @ self.move) * given[t] if t else now
            scale[t] = now.sum(axis=1, keepdims=True)
            ahead[t] = now / scale[t]
        real = runs.T < CLASSES
        back, moves, share = np.ones((count, STATES)), np.zeros((STATES, STATES)), np.empty_like(ahead)
        share[-1] = ahead[-1]
        for t in range(length - 1, 0, -1):
            after = given[t] * back / scale[t]
            moves += (ahead[t - 1] * real[t][:, None]).T @ after
            back = after @ self.move.T
            share[t - 1] = ahead[t - 1] * back
        flat = runs.T.ravel()
        emits = np.stack([np.bincount(flat, share[:, :, k].ravel(), CLASSES + 1) for k in range(STATES)], axis=1)
        return share[0].sum(axis=0), moves * self.move, emits, float(np.log10(scale).sum())

    def log_likelihood(self, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each whole text: the scaled forward recursion, side by side for all texts."""
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        sizes, first = sizes[order], starts[:-1][order]
        total = np.zeros(len(sizes))
        running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
        now = np.empty((0, STATES))
        for t, count in enumerate(running):
            given = self.emit[classes[first[:count] + t]]
            now = (now[:count] @ self.move if t else self.start) * given
            scale = now.sum(axis=1)
            total[:count] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty_like(total)
        out[order] = total
        return out


def token_runs(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Texts cut into rows of RUN_TOKENS classes, the last row of each padded with CLASSES."""
    pieces = -(-np.diff(starts) // RUN_TOKENS)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (starts[:-1][owner] + piece * RUN_TOKENS)[:, None] + np.arange(RUN_TOKENS)
    return np.where(at < starts[1:][owner][:, None], classes[np.minimum(at, len(classes) - 1)], CLASSES)


def fit_markov(docs: DataFrame, vocabulary: Vocabulary) -> MarkovModel:
    """Train on all texts of ``docs``: each pass sums the expected counts of every partition.

    What the tokens are emitted as is written once, as two bytes a token, and
    read by every pass. The states start with random probabilities, which
    tell them apart.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(shared.value.keys)
        for batch in batches:
            for words, endings, starts in text_tokens(batch.column(0)):
                runs = token_runs(shared.value.classes(index, words, endings)[0], starts).astype(np.int16)
                yield pa.record_batch([pa.array([runs[i:i + 256].tobytes() for i in range(0, len(runs), 256)], pa.binary())], ["runs"])

    runs = materialize(docs.select("text").mapInArrow(coded, "runs binary"), "runs")
    draw, size, before = np.random.default_rng(0), 1 + STATES + CLASSES + 1, -np.inf
    model = MarkovModel.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 50 * np.eye(STATES),
                                    draw.random((CLASSES, STATES)) + 0.5)
    while True:
        current = spark.sparkContext.broadcast(model)

        def summed(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, STATES))
            for batch in batches:
                for block in batch.column(0):
                    start, move, emit, log = current.value.expected_counts(
                        np.frombuffer(block.as_buffer(), np.int16).reshape(-1, RUN_TOKENS))
                    total += np.vstack([start, move, emit, np.full(STATES, log)])
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))],
                                  ["row", "sums"])

        parts = runs.mapInArrow(summed, "row long, sums array<double>")
        table = np.zeros((size + 1, STATES))
        for row in parts.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(STATES)])).collect():
            table[row[0]] = row[1]
        model = MarkovModel.from_counts(table[0], table[1:STATES + 1], table[STATES + 1:size])
        now = table[size, 0] / max(1, vocabulary.tokens)
        if now - before < SETTLED:
            return model
        before = now


def score_texts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its log10 probabilities under two models of the training texts.

    A-Z are lower-cased; tokens are the words between blanks and the end of the
    text. base_score goes by smoothed word frequencies. score is that of a
    hidden Markov model: its states emit frequent words, or an ending and then
    a word with that ending by its frequency. A null or empty text is an end
    alone. Rows with a null doc_id are learnt from.
    """
    docs = docs.select("doc_id", "text")
    training = docs.where(in_training(F.col("doc_id")))
    counts, vocabulary = count_words(training)
    model = fit_markov(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        index, logs = HashIndex(vocabulary.keys), np.log10(vocabulary.counts + 0.5)
        for batch in batches:
            classes, sizes, sums, rare = [], [], [], []
            for words, endings, starts in text_tokens(batch.column(1)):
                emitted, place = vocabulary.classes(index, words, endings)
                own, head = emitted <= OWN_WORDS, place >= 0
                known = np.where(head, logs[place], 0.0) if len(logs) else np.zeros(len(words))
                within = np.where(own, 0.0, known - vocabulary.ending_logs[endings])
                sums.append(np.stack([np.add.reduceat(x, starts[:-1]) for x in (head.astype(float), known, within)], axis=1))
                classes.append(emitted)
                sizes.append(np.diff(starts))
                rare += [words[a:b][~head[a:b]].view(np.int64) for a, b in zip(starts[:-1], starts[1:])]
            if sizes:
                size, total = np.concatenate(sizes), np.concatenate(sums)
                chain = model.log_likelihood(np.concatenate(classes), np.append(0, np.cumsum(size)))
                yield pa.record_batch([batch.column(0), pa.array(size), pa.array(total[:, 0].astype(np.int64)),
                                       pa.array(total[:, 1]), pa.array(total[:, 2] + chain),
                                       pa.array(rare, pa.list_(pa.int64()))],
                                      ["doc_id", "n_tokens", "known", "logs", "chain", "rare"])

    rows = docs.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, "
                                   "logs double, chain double, rare array<long>")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "c"), "word", "left")
    extra = rare.groupBy("row").agg(F.count("c").alias("more"),
                                    F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("more_logs"))
    found = rows.drop("rare").join(extra, "row", "left").fillna(0, ["more", "more_logs"])
    divisor = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return found.select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "n_tokens",
        (F.col("known") + F.col("more")).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("chain") + F.col("more_logs")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of ``documents`` with its log probability under the corpus's language model."""
    return score_texts(read_table(spark, folder, "documents"))
