"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL.

A document is a sparse vector of hashed features: its words and punctuation runs, pairs of
neighbours, and one feature per distance at which a token repeats (which marks stuttering
text in any language). Feature values are square roots of relative frequencies, so a text's
length does not matter. Weights come from follow-the-regularised-leader updates, one document
at a time, over a bounded labelled sample; scoring is a sparse dot product per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.llm.samples import labelled_texts, split_of
from wagerkit.llm.tasks import map_batches
from wagerkit.llm.words import Tokens, mix, tokens_of
from wagerkit.sources import read_source

TRAINING_ROWS = 15_000
ACCEPT = 0.7
_BITS = 20
_REPEAT_LAGS = (1, 2, 3)


class Model(NamedTuple):
    """Non-zero weights by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << _BITS, np.float32)
        out[self.features] = self.weights
        return out


def features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; none for a text without tokens."""
    words = tokens.hashes
    if words.size == 0:
        return np.empty(0, np.int64), np.empty(0)
    parts = [words, mix(words[1:] * np.uint64(3) + words[:-1])]
    for lag in _REPEAT_LAGS:
        repeats = int((words[lag:] == words[:-lag]).sum())
        parts.append(mix(np.full(repeats, lag, np.uint64)))
    number, count = np.unique(np.concatenate(parts) >> np.uint64(64 - _BITS), return_counts=True)
    return number.astype(np.int64), np.sqrt(count / count.sum())


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = 3, rate: float = 1.0, l1: float = 0.1
) -> Model:
    """Follow-the-regularised-leader logistic regression over (features, values, target) rows."""
    lean, square = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)
    bias = 1 << _BITS  # the last cell; it has no L1 penalty

    def weights(lean: np.ndarray, square: np.ndarray, penalty: np.ndarray | float) -> np.ndarray:
        shrunk = np.sign(lean) * np.maximum(np.abs(lean) - penalty, 0)
        return -shrunk * rate / (1 + np.sqrt(square))

    for _ in range(epochs):
        for number, value, target in rows:
            at, x = np.append(number, bias), np.append(value, 1.0)
            penalty = np.full(at.size, l1)
            penalty[-1] = 0
            now, seen = weights(lean[at], square[at], penalty), square[at]
            gradient = (_sigmoid(now @ x) - target) * x
            lean[at] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / rate * now
            square[at] = seen + gradient**2
    final = weights(lean[:bias], square[:bias], l1)
    used = np.flatnonzero(final)
    return Model(used, final[used].astype(np.float32), float(weights(lean[bias:], square[bias:], 0)[0]))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Fit the classifier on at most ``rows`` documents that ``labels`` (doc_id, 0/1) marks.

    FTRL is sequential, so the bounded sample is read by one task; only weights reach the
    driver. With no labelled document the model is empty and scores everything 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for tokens, target in zip(tokens_of(batch.column("text").to_pylist()), batch.column("target").to_pylist()):
                number, value = features(tokens)
                rows.append((number.astype(np.int32), value.astype(np.float32), target))
        model = fit_ftrl(rows)
        number = np.append(model.features, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int64()), pa.array(np.append(model.weights, model.bias).astype(np.float64))],
            names=["feature", "weight"],
        )

    sample = labelled_texts(documents, labels, label, rows)
    in_order = sample.repartition(1).sortWithinPartitions("order").select("target", "text")
    found = map_batches(in_order, fit, "feature long, weight double").toPandas()
    bias = found["feature"] < 0
    return Model(
        found.loc[~bias, "feature"].to_numpy(np.int64),
        found.loc[~bias, "weight"].to_numpy(np.float32),
        float(found.loc[bias, "weight"].sum()),
    )


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Probability of label 1 per document, from its whole text: columns doc_id and score.

    Null and empty texts have no features and get the model's bias alone. Repeated rows are
    scored each; other columns of ``documents`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            found = (features(t) for t in tokens_of(batch.column("text").to_pylist()))
            sums = np.fromiter((weights[number] @ value for number, value in found), np.float64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_sigmoid(sums + model.bias))], names=["doc_id", "score"]
            )

    ids = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {ids}, score double")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document, with a quarter of the ids held out of training.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7).
    """
    documents, labels = read_source(spark, source, "documents"), read_source(spark, source, "labels")
    held_out = F.coalesce(split_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = train(documents, labels.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
