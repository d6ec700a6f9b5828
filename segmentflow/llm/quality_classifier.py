"""A text quality classifier: naive Bayes features with a linear support vector machine.

A text is described by the n-grams it contains, each counted once: runs of three
bytes, and patterns of repetition over five words (whether a word equals one of the
three before it). How much more often an n-gram occurs in good texts than in poor ones,
as the logarithm of a ratio, scales its indicator. A linear model with hinge loss is
then fitted to the scaled indicators by dual coordinate descent.

The ratios come from all labelled texts, counted by Spark. The linear model is
fitted on a bounded sample of them in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.llm.batches import map_batches

#: N-grams are numbered by a hash of so many bits.
BITS = 18
BYTES, WORDS, LAGS = 3, 5, 3
#: How much the counts are smoothed, how much a single text may weigh, and rounds over the sample.
SMOOTHING, MOST, ROUNDS = 1.0, 10.0, 10


def numbered(grams: np.ndarray, kind: int) -> np.ndarray:
    mixed = grams * np.uint32(2654435761) + np.uint32(kind * 40503)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(2246822519)) >> np.uint32(32 - BITS)


def runs(symbols: np.ndarray, length: int, base: int) -> np.ndarray:
    """Every run of ``length`` symbols as one number."""
    count = max(0, len(symbols) - length + 1)
    found = np.zeros(count, np.uint32)
    for i in range(length):
        found = found * np.uint32(base) + symbols[i : i + count]
    return found


class Features:
    """Finds the numbers of a text's n-grams, ascending and without repeats."""

    def __init__(self):
        self.present = np.zeros(1 << BITS, bool)

    def of(self, text: str | None) -> np.ndarray:
        text = text or ""
        symbols = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
        words = np.fromiter(map(hash, text.split()), np.int64)
        repeats = np.zeros(len(words), np.uint32)
        for lag in range(1, LAGS + 1):
            repeats[lag:] |= (words[lag:] == words[:-lag]).astype(np.uint32) << np.uint32(lag - 1)
        self.present[numbered(runs(symbols, BYTES, 256), 1)] = True
        self.present[numbered(runs(repeats, WORDS, 1 << LAGS), 2)] = True
        found = np.flatnonzero(self.present)
        self.present[found] = False
        return found


@dataclass
class Classifier:
    """Log-count ratios, weights of the scaled indicators and a constant."""

    ratios: np.ndarray
    weights: np.ndarray
    constant: float = 0.0

    def scaled(self, found: np.ndarray) -> np.ndarray:
        """Ratios of a text's n-grams, brought to length 1."""
        values = self.ratios[found]
        return values / max(1e-9, float(np.sqrt(values @ values)))

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found] @ self.scaled(found)) + self.constant

    def fit(self, texts: list[np.ndarray], good: list[bool]) -> None:
        """Minimise hinge loss by dual coordinate descent: one text's dual variable at a time, in random order."""
        signs = np.where(good, 1.0, -1.0)
        duals = np.zeros(len(texts))
        values = [self.scaled(found) for found in texts]
        squares = [float(v @ v) + 1 for v in values]
        order = np.random.default_rng(0)
        for _ in range(ROUNDS):
            for i in order.permutation(len(texts)):
                slope = signs[i] * (self.weights[texts[i]] @ values[i] + self.constant) - 1
                dual = min(max(duals[i] - slope / squares[i], 0.0), MOST)
                if dual != duals[i]:
                    step = (dual - duals[i]) * signs[i]
                    self.weights[texts[i]] += step * values[i]
                    self.constant += step
                    duals[i] = dual


def log_ratios(labelled: DataFrame) -> np.ndarray:
    """Log-count ratio of every n-gram, from all labelled texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(), np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for found, good in zip(map(features.of, batch.column(0).to_pylist()), batch.column(1).to_pylist()):
                counts[int(good), found] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *counts[:, used])], names=["gram", "poor", "good"])

    counts = (
        labelled.select("text", "good")
        .mapInArrow(counted, "gram long, poor long, good long")
        .groupBy("gram").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good"))
        .toArrow()
    )
    smoothed = np.full((2, 1 << BITS), SMOOTHING)
    smoothed[:, counts.column("gram").to_numpy()] += [counts.column(n).to_numpy() for n in ("poor", "good")]
    poor, good = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log(good / poor)


def learn(texts: DataFrame, labels: DataFrame, sample: int = 10_000, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> Classifier:
    """A classifier from ``texts`` and the ``labels`` of some of them, 1 (good) or 0.

    The linear model sees at most ``sample`` texts, chosen by a hash of their id.
    Other labels and ids without a text don't count; a null text counts as an empty
    one. Without any labelled text, every text gets a margin of 0.
    """
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labels = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good"))
    # labels grow with the texts, so they are never broadcast
    model = Classifier(log_ratios(texts.join(labels.hint("merge"), "id")), np.zeros(1 << BITS))
    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(sample)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, found, good = Features(), [], []
        for batch in batches:
            found += [features.of(t).astype(np.int32) for t in batch.column(0).to_pylist()]
            good += batch.column(1).to_pylist()
        model.fit(found, good)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.constant])], names=["w", "c"])

    # a repeated id may bring more texts than asked for
    fit = texts.join(F.broadcast(chosen), "id").select("text", "good").limit(sample).repartition(1).mapInArrow(fitted, "w binary, c double").first()
    return model if fit is None else Classifier(model.ratios, np.frombuffer(fit.w), fit.c)


def score_texts(texts: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the ``score`` of every text, from 0 to 1: the higher, the likelier it is good.

    0.5 is the border between good and poor. Every row gives one row, whatever
    repeats or is null; a null text counts as an empty one. Other columns are ignored.
    """

    def scored(ids: list, texts: list) -> Iterator[tuple]:
        features = Features()
        for key, text in zip(ids, texts):
            yield key, float(1 / (1 + np.exp(-2 * model.margin(features.of(text)))))

    kind = texts.schema[id_column].dataType.simpleString()
    columns = {"id": F.col(id_column), "text": F.col(text_column)}
    return map_batches(texts, columns, scored, f"`{id_column}` {kind}, score double")
