"""Text quality with Naive Bayes support vectors.

Texts become sets of hashed n-grams.  Each n-gram is scaled by how much more
often it marks good than poor texts, and a linear hinge-loss model over the
scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.common import column, other_columns, text_or_empty

BITS = 18
_MIX = np.uint32(0x9E3779B1)


def _distinct(hashes: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Distinct values; ``scratch`` has a place for each possible one."""
    order = np.arange(len(hashes), dtype=np.int32)
    scratch[hashes] = order
    return hashes[scratch[hashes] == order]


def _word_shapes(data: np.ndarray) -> np.ndarray:
    """A small code for each word: its case, its ending, and whether it repeats."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.r_[True, space, True].astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint32)
    upper = np.r_[0, np.cumsum((data >= 65) & (data <= 90))]
    other = np.r_[0, np.cumsum((data < 48) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128)))]
    # Sums of weighted bytes stand for the words when looking for repeats.
    total = np.r_[0, np.cumsum(data.astype(np.int64) * data)]
    size, capitals, signs = end - start, upper[end] - upper[start], other[end] - other[start]
    word = total[end] - total[start]
    repeats = np.r_[False, (word[1:] == word[:-1]) & (size[1:] == size[:-1])]
    case = np.where(capitals == 0, 0, np.where(capitals == 1, 1, 2))
    return (((case * 4 + np.minimum(signs, 3)) * 2 + repeats) * 4 + np.minimum(size // 4, 3)).astype(np.uint32)


def ngrams(text: str, scratch: np.ndarray) -> np.ndarray:
    """Distinct hashed byte 3-grams and 4-grams and word-shape 1- to 3-grams."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = []
    if len(data) > 2:
        wide = data.astype(np.uint32)
        three = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
        found += [three * _MIX, (three[:-1] << np.uint32(8) | wide[3:]) * np.uint32(0x85EBCA6B) ^ np.uint32(0x5BD1E995)]
    shapes = _word_shapes(data)
    for n in (1, 2, 3):
        if len(shapes) >= n:
            code = np.full(len(shapes) - n + 1, n, np.uint32)
            for i in range(n):
                code = code * np.uint32(129) + shapes[i:len(shapes) - n + 1 + i]
            found.append(code * np.uint32(0xC2B2AE35))
    if not found:
        return np.empty(0, np.int32)
    return _distinct((np.concatenate(found) >> np.uint32(32 - BITS)).astype(np.int32), scratch)


@dataclass
class QualityModel:
    """Weights of hashed n-grams, and how margins become probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(max(1, len(features)))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, penalty: float, passes: int) -> np.ndarray:
    """Dual coordinate descent for a linear hinge loss over scaled indicators.

    Rows count as vectors of unit n-gram mass.  The rarer class weighs more, so
    that both matter alike.  Returns the weight of each n-gram.
    """
    values = [scale[row] / np.sqrt(max(1, len(row))) for row in rows]
    norms = np.array([v @ v for v in values]) + 1e-12
    share = np.array([np.mean(signs == s) for s in signs])
    limit = penalty * 0.5 / share
    alpha, weights = np.zeros(len(rows)), np.zeros(len(scale))
    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])
            new = min(max(alpha[i] + slack / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights * scale


def _calibrated(weights: np.ndarray, rows: list[np.ndarray], signs: np.ndarray) -> QualityModel:
    """Logistic fit of labels to margins by Newton's method, a little shrunk."""
    margins = np.array([weights[row].sum() / np.sqrt(max(1, len(row))) for row in rows])
    x, y = np.c_[margins, np.ones(len(rows))], (signs > 0).astype(float)
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * (beta - [1.0, 0.0]))
    return QualityModel(weights.astype(np.float32), max(float(beta[0]), 1e-3), float(beta[1]))


def fit(rows: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0, passes: int = 10) -> QualityModel:
    """Fit on n-gram sets and 0/1 labels; a fifth of them sets the probabilities.

    With one class only, or none, every text scores the share of good labels
    (one half without any), a little towards the middle.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    held = np.arange(len(rows)) % 5 == 4
    if min((signs[~held] > 0).sum(), (signs[~held] < 0).sum()) == 0:
        good = ((signs > 0).sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(1 << BITS, np.float32), 1.0, float(np.log(good / (1 - good))))
    counts = np.ones((2, 1 << BITS))
    for row, sign in zip(rows, signs):
        counts[int(sign > 0), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    train, rest = np.flatnonzero(~held), np.flatnonzero(held)
    weights = fit_hinge([rows[i] for i in train], signs[train], ratio, penalty, passes)
    return _calibrated(weights, [rows[i] for i in rest], signs[rest])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    That bound keeps the fit in one task whatever the corpus size; the model
    itself has 2**18 weights.  Rows without an id or label are passed over.
    """
    chosen = (labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "label").limit(sample_rows))
    texts = (docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select("label", "text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.empty(1 << BITS, np.int32)
        for batch in batches:
            sets = [ngrams(text.as_py(), scratch).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["label", "ngrams"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled = [(row.as_py(), label.as_py()) for batch in batches for label, row in zip(*batch.columns)]
        labelled.sort()  # the order of arrival must not matter
        np.random.default_rng(3).shuffle(order := np.arange(len(labelled)))
        model = fit([np.frombuffer(labelled[i][0], np.int32) for i in order], np.array([labelled[i][1] for i in order]))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.slope]), pa.array([model.offset])],
                                         names=["weights", "slope", "offset"])

    row = (texts.mapInArrow(features, "label int, ngrams binary").repartition(1)
           .mapInArrow(train, "weights binary, slope double, offset double").first())
    return QualityModel(np.frombuffer(row.weights, np.float32), row.slope, row.offset)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.

    Null texts count as empty.  Only the text decides: equal texts get equal
    scores.  An input column named like the score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.offset))
    kept = other_columns(docs, score_col)
    source = docs.select(*[column(name) for name in kept], text_or_empty(text_col).alias("_scored"))
    schema = StructType([*source.schema.fields[:-1], StructField(score_col, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, scratch = QualityModel(*shared.value), np.empty(1 << BITS, np.int32)
        for batch in batches:
            scores = [scorer.score(ngrams(text.as_py(), scratch)) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*kept, score_col])

    return source.mapInArrow(run, schema)
