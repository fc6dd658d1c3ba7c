"""Toxic documents, scored after disguised words have been restored by a noisy-channel decoder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnmart.llm.frames import add_columns, read_table, unit_hash
from churnmart.llm.words import byte_classes, fold_latin, span_hasher, text_slices, word_spans
from churnmart.session import materialize

#: Labelled documents that the classifier is fitted on at most, drawn by hash.
FIT_DOCUMENTS = 60_000
#: Word features are hashed into this many bins.
BINS = 1 << 20
#: Letters that a sign or digit can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t"}
#: Signs that can be put between the letters of a word.
SEPARATORS = ".-_*~"
#: Log probability of a letter that is typed again, and of a separator.
REPEAT_COST, SEPARATOR_COST = -1.0, -0.5
LETTERS = 28  # word end, a to z, any other letter


def letter_codes() -> np.ndarray:
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = 27
    return codes


def letter_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | two letters before), counted over all texts of ``docs``; LETTERS ** 3 numbers."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = letter_codes(), np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for _, _, part, _ in text_slices(batch.column(0)):
                c = codes[part]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["k", "c"])

    counts = np.full(LETTERS ** 3, 0.5)
    for row in docs.select("text").mapInArrow(counted, "k long, c long").groupBy("k").agg(F.sum("c")).collect():
        counts[row[0]] += row[1]
    table = counts.reshape(-1, LETTERS)
    return np.log(table / table.sum(axis=1, keepdims=True)).reshape(LETTERS, LETTERS, LETTERS)


def restore_word(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind ``word``: a Viterbi search over what each sign can stand for.

    States are the last two letters. A sign stands for itself as a letter, for
    a letter that it looks like, for a letter typed again, or for a separator.
    """
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    best = {(0, 0): (0.0, "")}
    for sign in word:
        after: dict[tuple[int, int], tuple[float, str]] = {}
        options = LOOKALIKES.get(sign, sign if sign.isalpha() else "")
        for (a, b), (score, text) in best.items():
            steps = [(score + model[a, b, code(c)], (b, code(c)), text + c) for c in options]
            if text and (text[-1] == sign or text[-1] in LOOKALIKES.get(sign, "")):
                steps.append((score + REPEAT_COST, (a, b), text))
            if sign in SEPARATORS or not options:
                steps.append((score + SEPARATOR_COST, (a, b), text))
            for total, state, out in steps:
                if state not in after or total > after[state][0]:
                    after[state] = total, out
        best = after
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in best.items())[1]


def disguised_words(part: np.ndarray, bounds: np.ndarray, model: np.ndarray, known: dict[str, str]) \
        -> Iterator[tuple[int, str]]:
    """Row and restored form of each word that looks disguised: signs or digits among letters, letters typed
    three times or more, or letters set apart by separators or blanks. ``known`` keeps what was restored."""
    starts, ends, low = word_spans(part, bounds, byte_classes(punctuation=False))
    if not len(starts):
        return
    letter = (low >= 97) & (low < 123)
    sign = np.zeros(256, bool)
    sign[[ord(c) for c in "".join(LOOKALIKES) + SEPARATORS]] = True
    # A sign counts if a letter or another sign follows: those that end a word are punctuation.
    odd = sign[low]
    odd[:-1] &= letter[1:] | sign[low[1:]]
    triple = np.zeros(len(low), bool)
    triple[2:] = letter[2:] & (low[2:] == low[1:-1]) & (low[2:] == low[:-2])
    within = lambda flags: (lambda s: s[ends] - s[starts])(np.append(0, np.cumsum(flags)))
    found = np.flatnonzero((within(letter) > 0) & (within(odd | triple) > 0))
    rows = np.searchsorted(bounds, starts, "right") - 1
    single = (ends - starts == 1) & (letter | sign[low])[starts]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    runs = [(i, j) for i, j in zip(edges[::2], edges[1::2]) if j - i >= 4]
    words = [(rows[i], bytes(low[starts[i]:ends[i]]).decode(errors="replace")) for i in found]
    words += [(rows[i], bytes(low[starts[i:j]]).decode()) for i, j in runs if rows[i] == rows[j - 1]]
    for row, word in words:
        word = re.sub(r"^\W+|(\W)\1+$|[.,;:?]+$", "", word)
        if word not in known:
            if len(known) > 200_000:
                known.clear()
            known[word] = restore_word(word, model)
        yield row, known[word]


def word_features(column: pa.Array, model: np.ndarray, known: dict[str, str]) \
        -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: number of rows, each word's row, and its bins: the word, and its first 4 and 5 bytes."""
    for first, last, part, bounds in text_slices(column):
        restored = [(row, word) for row, word in disguised_words(part, bounds, model, known) if word]
        spare, owners = " ".join(word for _, word in restored).encode(), [row for row, _ in restored]
        classes = byte_classes(punctuation=True)
        blocks = []
        extra = np.frombuffer(spare, np.uint8), np.array([0, len(spare)]), owners
        for data, limits, rows in ((fold_latin(part), bounds, None), extra):
            starts, ends, low = word_spans(data, limits, classes)
            hashed = span_hasher(low)
            bins = [(hashed(starts, np.minimum(starts + k, ends)) + np.uint64(k)) % np.uint64(BINS) for k in (4, 5, 1 << 30)]
            at = np.searchsorted(limits, starts, "right") - 1 if rows is None else np.array(rows, np.int64)
            blocks.append((at, np.stack(bins, axis=1).astype(np.int64)))
        at, bins = (np.concatenate(x) for x in zip(*blocks))
        order = np.argsort(at, kind="stable") if len(owners) else slice(None)
        yield last - first, at[order], bins[order]


@dataclass
class ToxicityModel:
    """What scoring needs: the letter model, the evidence of each bin, and the weights of a document's summary."""

    letters: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray

    def summaries(self, column: pa.Array, known: dict[str, str]) -> np.ndarray:
        """Per text: its two strongest words' evidence, the mean evidence, and whether it has words."""
        parts = [np.zeros((0, 4))]
        for count, rows, bins in word_features(column, self.letters, known):
            out = np.zeros((count, 4))
            if len(rows):
                value = self.evidence[bins].max(axis=1)
                starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                owner, sizes = rows[starts], np.diff(np.append(starts, len(rows)))
                top = np.maximum.reduceat(value, starts)
                out[owner, 0], out[owner, 2], out[owner, 3] = top, np.add.reduceat(value, starts) / sizes, 1
                value[value >= np.repeat(top, sizes)] = -5
                out[owner, 1] = np.maximum.reduceat(value, starts)
            parts.append(out)
        return np.concatenate(parts)

    def scores(self, column: pa.Array, known: dict[str, str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.summaries(column, known) @ self.weights[1:] + self.weights[0])))


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns labels from: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of documents that are not held out.

    The letter model is counted over all texts. At most about ``most`` labelled
    documents are used: one half gives each word bin its evidence (log odds of
    being in a toxic document), the other half the weights of the summary.
    With repeated labels the highest counts; null labels are left out.
    """
    letters = letter_model(docs)
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    total = usable.count()
    drawn = usable.where(unit_hash("doc_id") < F.lit(min(1.0, most / max(1, total)))).withColumn(
        "half", unit_hash("doc_id", F.lit(1)) < 0.5)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            toxic, sums, at = batch.column(1).to_numpy(), [np.empty(0, np.int64)], 0
            for count, rows, bins in word_features(batch.column(0), letters, known):
                pairs = np.unique((rows[:, None] * BINS + bins).ravel())
                sums.append(pairs % BINS * 2 + toxic[at + pairs // BINS])
                at += count
            keys, times = np.unique(np.concatenate(sums), return_counts=True)
            yield pa.record_batch([pa.array(keys >> 1), pa.array(keys & 1), pa.array(times)], ["bin", "toxic", "docs"])

    half = texts.where("half")
    found = half.select("text", "toxic").mapInArrow(counted, "bin long, toxic long, docs long").groupBy("bin").agg(
        F.sum(F.col("docs") * F.col("toxic")).alias("bad"), F.sum("docs").alias("all")).where("all > 1").toPandas()
    rate = min(0.99, max(0.01, (drawn.where("half").agg(F.avg("toxic")).first()[0] or 0.0)))
    evidence = np.full(BINS, 0.0, np.float32)
    bad, every = found["bad"].to_numpy(float), found["all"].to_numpy(float)
    evidence[found["bin"].to_numpy(int)] = (np.log((bad + 2 * rate) / (every - bad + 2 * (1 - rate)))
                                            - np.log(rate / (1 - rate)))
    model = ToxicityModel(letters, evidence, np.zeros(5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = materialize(add_columns(texts.where("not half").select("text", "toxic"), "text", "s array<double>",
                                   lambda c: [pa.array(list(shared.value.summaries(c, {})), pa.list_(pa.float64()))])
                       .select("toxic", *[F.col("s")[i].alias(f"s{i}") for i in range(4)]), "toxicity-fit")
    if rest.select("toxic").distinct().count() == 2:
        frame = VectorAssembler(inputCols=[f"s{i}" for i in range(4)], outputCol="s").transform(rest)
        fit = LogisticRegression(featuresCol="s", labelCol="toxic", regParam=1e-4, maxIter=50).fit(frame)
        model.weights = np.append(fit.intercept, fit.coefficients.toArray())
    else:  # one kind of label says nothing of words: all texts get its smoothed share
        n, toxic = rest.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        model.weights[0] = np.log((toxic + 0.5) / (n - toxic + 1.5))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null, empty and blank texts score alike."""
    shared, known = docs.sparkSession.sparkContext.broadcast(model), {}
    return add_columns(docs, "text", f"{column} double", lambda c: [pa.array(shared.value.scores(c, known))])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of ``documents``: whether it was held out, its toxicity score and the decision."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
