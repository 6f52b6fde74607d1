"""Toxicity scores: logistic regression over hashed n-grams and skip-grams, fitted by FTRL-proximal.

Each weight has its own learning rate, and the L1 penalty leaves most at exactly zero, so the
model that travels to the scoring tasks is a short list of buckets and weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.batches import NOT_ALPHANUMERIC, Words, byte_classes, mix, run_hashes, saved, split_words, text_pieces

WORD_BYTES = byte_classes(NOT_ALPHANUMERIC, fold_case=True)
BUCKET_BITS = 22


def features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text's words, word pairs and pairs that skip a word, text by
    text, and where each text's buckets begin. `wanted` (one flag per bucket) leaves out others."""
    text, h = words.text_of, words.hashes
    pairs, skips = run_hashes(h, 2), mix(h[:-2] * np.uint64(3) + h[2:])
    cells = []
    for reach, keys in enumerate((h, pairs, skips)):
        buckets = keys >> np.uint64(64 - BUCKET_BITS)
        fits = text[: len(keys)] == text[reach : reach + len(keys)]
        if wanted is not None:
            fits &= wanted[buckets.astype(np.int64)]
        at = np.flatnonzero(fits)
        cells.append(text[at].astype(np.uint64) << np.uint64(BUCKET_BITS) | buckets[at])
    cells = np.unique(np.concatenate(cells))
    first = np.searchsorted(cells, np.arange(len(words.first), dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return (cells & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64), first


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal parameters. At most `most_examples` labelled documents are used. The final
    curve is fitted to scores that each of `folds` parts gets from weights learned on the others."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    passes: int = 4
    folds: int = 3
    most_examples: int = 12_000


@dataclass(frozen=True)
class Model:
    """Nonzero weights by ascending bucket, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, words: Words) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS)
        table[self.buckets] = self.weights
        cells, first = features(words, table != 0)
        sums = np.concatenate([[0.0], np.cumsum(table[cells])])
        return logistic(self.bias + sums[first[1:]] - sums[first[:-1]])


def follow_leader(examples: list[tuple[np.ndarray, int]], settings: Settings) -> np.ndarray:
    """Weights of all buckets, and the bias, by following the regularised leader, one example at a time."""
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - settings.l1, 0) * -np.sign(z[at])
        return pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for cells, label in examples:
            at = np.append(cells, 1 << BUCKET_BITS)
            w = weights(at)
            error = logistic(w.sum()) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / settings.alpha
            z[at] += error - rate * w
            n[at] += error * error
    return weights(slice(None))


def fit(examples: list[tuple[np.ndarray, int]], settings: Settings) -> Model:
    """Fit weights to all examples, and the curve that turns their sums into scores."""
    sums = np.zeros(len(examples))
    for fold in range(settings.folds):
        w = follow_leader([e for i, e in enumerate(examples) if i % settings.folds != fold], settings)
        sums[fold :: settings.folds] = [w[cells].sum() for cells, _ in examples[fold :: settings.folds]]
    slope, shift = fit_curve(sums, np.array([label for _, label in examples]))
    w = follow_leader(examples, settings)
    buckets = np.flatnonzero(w[:-1])
    return Model(buckets, w[buckets] * slope, shift)


def fit_curve(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through labelled sums, with targets drawn slightly
    towards each other so that separable labels give finite values."""
    ones = labels.sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([sums, np.ones(len(sums))], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(100):
        p = logistic(x @ curve)
        slope = x.T @ (p - targets) + 1e-3 * (curve - [1.0, 0.0])
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(max(curve[0], 1e-3)), float(curve[1])


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on labelled documents (docs: doc_id, text; labels: doc_id, label 0 or 1).

    Labels that are null, or whose document is missing, are left out. Beyond
    `settings.most_examples` a fixed pseudo-random choice of labelled ids is fitted.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(settings.most_examples)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            found, first = features(split_words(piece.column("text"), WORD_BYTES))
            rows = [found[a:b].astype("<u4").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "cells"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(c, "<u4").astype(np.int64), y)
            for b in batches for c, y in zip(b.column("cells").to_pylist(), b.column("label").to_pylist())
        ]
        m = fit(examples, settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(m.buckets, -1)), pa.array(np.append(m.weights, m.bias))], ["bucket", "weight"]
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))), "doc_id")
    examples = saved(rows.select("doc_id", "text", "label").mapInArrow(cells, "doc_id long, label int, cells binary"), "toxicity_examples")
    # One task learns from the bounded sample, in a fixed order.
    model = examples.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(2 * settings.most_examples).coalesce(1).mapInArrow(follow, "bucket long, weight double")
    learned = np.array([tuple(r) for r in model.collect()] or [(-1, 0.0)])  # at most one row per bucket
    weights = learned[learned[:, 0] >= 0]
    return Model(weights[:, 0].astype(np.int64), weights[:, 1], float(learned[learned[:, 0] < 0][0, 1]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text): doc_id and score, 0 to 1. A text without
    words, or null, gets the score of the bias alone."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            scores = sent.value.scores(split_words(piece.column("text"), WORD_BYTES))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, "doc_id long, score double")
