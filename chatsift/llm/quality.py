"""A text quality classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.llm.shared import slices

MARKS = np.frombuffer(string.punctuation.encode(), dtype=np.uint8)
BINS = 16
PENALTY = 1e-4
LEAST_FOR_PRIOR = 100


def text_features(texts: list[str | None]) -> np.ndarray:
    """A row of numbers for each whole text: length, repetition, letter case and the share of each mark.

    Words are runs without spaces and line ends. An empty or null text gives zeros.
    """
    coded = [(t or "").encode() for t in texts]
    sizes = np.array([len(t) for t in coded], dtype=np.int64)
    data = np.frombuffer(b"".join(coded), dtype=np.uint8)
    owner = np.repeat(np.arange(len(coded)), sizes)
    kinds = np.zeros(256, dtype=np.int64)  # 0 others, 1 spaces, 2 line ends, 3 capitals, 4 small letters, 5 digits, then marks
    kinds[[9, 32]], kinds[[10, 13]], kinds[65:91], kinds[97:123], kinds[48:58] = 1, 2, 3, 4, 5
    kinds[MARKS] = np.arange(len(MARKS)) + 6
    n_kinds = 6 + len(MARKS)
    counts = np.bincount(owner * n_kinds + kinds[data], minlength=len(coded) * n_kinds).reshape(-1, n_kinds)

    repetition = np.zeros((len(coded), 5))
    for k, text in enumerate(coded):
        if words := text.split():
            distinct = set(words)
            lines = text.split(b"\n")
            repetition[k] = (np.log1p(len(words)), len(distinct) / len(words), len(set(zip(words, words[1:]))) / len(words),
                             len(set(lines)) / len(lines), sum(map(len, words)) / len(words))
    most = np.maximum(1, sizes)[:, None]
    capitals = counts[:, 3] / np.maximum(1, counts[:, 3] + counts[:, 4])
    return np.column_stack([repetition, capitals, counts / most]).astype(np.float32)


@dataclass
class QualityModel:
    """A sum of one learned step function per feature, as a probability."""

    edges: np.ndarray  # features x (BINS - 1)
    weights: np.ndarray  # features x BINS
    bias: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)]
        return np.stack(found, axis=1)

    def total(self, features: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[np.arange(len(self.edges)), self.bins(features)].sum(axis=1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.total(text_features(texts)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.2) -> QualityModel:
    """Minimises the non-negative unbiased risk of positive and unlabelled feature rows.

    The unlabelled rows stand for all texts, of which ``prior`` are good. Their loss as
    bad texts, less the part that good ones cause, estimates the loss of bad texts; once
    that is no longer positive, only the loss of good texts is lowered. The weights are the mean of
    the second half of the steps; last, the bias is set so that the scores of the
    unlabelled rows average to the prior.
    """
    everything = np.concatenate([positive, unlabelled])
    edges = np.quantile(everything, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
    model = QualityModel(edges, np.zeros((len(edges), BINS)), float(np.log(prior / (1 - prior))))
    one_hot = lambda rows: (model.bins(rows)[:, :, None] == np.arange(BINS)).reshape(len(rows), -1).astype(np.float32)
    p, u = one_hot(positive), one_hot(unlabelled)
    share = (p.sum(axis=0) + u.sum(axis=0)) / len(everything)
    used = np.flatnonzero((share > 0) & (share < 1))
    p, u = p[:, used], u[:, used]
    w, b = np.zeros(len(used), dtype=np.float32), np.float32(model.bias)
    first, second, total = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used))
    mean = lambda rows, slope: np.append(slope @ rows, slope.sum()) / len(rows)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w + b, u @ w + b
        slope = prior * mean(p, sigmoid(at_p) - 1)
        if np.logaddexp(0, at_u).mean() > prior * np.logaddexp(0, at_p).mean():
            slope += mean(u, sigmoid(at_u)) - prior * mean(p, sigmoid(at_p))
        slope[:-1] += PENALTY * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = (w - change[:-1]).astype(np.float32), np.float32(b - change[-1])
        total += w * (2 * step > steps)
    w = total / (steps - steps // 2)
    model.weights.reshape(-1)[used] = w
    at_u, low, high = u @ w, -50.0, 50.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if sigmoid(at_u + middle).mean() < prior else (low, middle)
    model.bias = low
    return model


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from good and unlabelled texts alone.

    A first model tells the two samples apart, learned from one half of each. Above any score, unlabelled texts hold at least their good ones; so in the
    other halves, the share of unlabelled texts above a score divided by that of good texts is never much below the prior, and comes
    near it where few bad texts score so high. The smallest such quotient is taken, over scores that a fifth of the good texts reach. Small samples give too much, and fewer than a hundred good texts say nothing.
    """
    if len(positive) < LEAST_FOR_PRIOR:
        return 1.0
    model = fit(positive[::2], unlabelled[::2], 0.5)
    scores = [model.total(rows[1::2]) for rows in (positive, unlabelled)]
    levels = np.quantile(scores[0], np.linspace(0.0, 0.8, 41))
    shares = [np.array([(own >= level).mean() for level in levels]) for own in scores]
    return float(np.clip((shares[1] / shares[0]).min(), 0.01, 0.99))


def bounded(rows: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` of the rows, chosen by a hash of doc_id; all if there are no more."""
    share = min(1.0, most_rows / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**12)) < int(share * 10**12))


def collected_features(docs: DataFrame) -> np.ndarray:
    """The features of each text, on the driver."""

    def extract(batches):
        for batch in slices(batches, "text", 4 << 20):
            rows = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32()))], ["features"])

    rows = docs.select("text").mapInArrow(extract, "features array<float>").toPandas()["features"]
    return np.stack(rows) if len(rows) else text_features([])


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> QualityModel:
    """Learns from labelled good texts and unlabelled texts, a bounded sample of each.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown); give only labels
    that may be learned from. About ``most_rows`` of the documents labelled good give their features to the driver, however few they are
    among all documents, and about as many of all documents. The latter serve as unlabelled texts, whatever their labels say, as those must
    stand for the whole table. The share of good texts among them is estimated from both samples (see ``estimated_prior``). As that estimate can only
    be too high, bad labels may lower it to the share of good labels. Without any good text the model gives every text the same score: the share of good
    labels, or a half if nothing is labelled. Null and empty texts count like others, long ones whole; repeated rows count each.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good, labelled = known.agg(F.sum("quality"), F.count("*")).first()
    prior = min(0.99, max(0.01, good / labelled)) if labelled else 0.5
    # Ids alone meet the labels, so that no text is shuffled.
    trusted = bounded(docs.select("doc_id").join(known.where("quality = 1"), "doc_id", "left_semi"), most_rows)
    positive = collected_features(docs.join(F.broadcast(trusted.distinct()), "doc_id", "left_semi"))
    if not len(positive):
        width = positive.shape[1]
        return QualityModel(np.zeros((width, BINS - 1)), np.zeros((width, BINS)), float(np.log(prior / (1 - prior))))
    unlabelled = collected_features(bounded(docs, most_rows))
    return fit(positive, unlabelled, min(prior, estimated_prior(positive, unlabelled)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a score from 0 (bad) to 1 (good) of each whole text, null and empty ones included.

    Only the text counts. Repeated rows are scored each; a column named score is
    replaced; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, "text", 4 << 20):
            scores = pa.array(shared.value.score(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], batch.schema.names)

    own = docs.select(*[c for c in docs.columns if c != "score"], F.lit(0.0).alias("score"))
    return own.mapInArrow(run, own.schema)
