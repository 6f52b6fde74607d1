"""Quality scores from document statistics, by a kernel ridge model.

Random Fourier features approximate a Gaussian kernel over the statistics. Every task sums its
part of the normal equations, so all labelled documents count and only sums are gathered. An
isotonic curve, fitted on labelled documents that the ridge did not see, turns the raw scores
into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.batches import SPACES, byte_classes, run_hashes, saved, split_words, text_bytes, text_offsets, text_pieces

WORD_BYTES = byte_classes(SPACES, fold_case=False)
# Bytes whose shares of a text are statistics, one group each.
BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"#$%&*@^~=+<>\\", b"|/_-", b"\"'()[]{}:;", b"\n", b" \t\r",
)
STATISTICS = len(BYTE_GROUPS) + 8


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: log length, byte-group shares, word lengths, and how much
    repeats: distinct words and word triples, words equal to the last or second last one."""
    data, offsets = text_bytes(texts), text_offsets(texts)
    counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])]).reshape(-1, 256)
    size = np.maximum(1, np.diff(offsets))
    columns = [np.log1p(np.diff(offsets)), counts[:, 0x80:].sum(1) / size]
    columns += [counts[:, np.frombuffer(g, np.uint8)].sum(1) / size for g in BYTE_GROUPS]
    words = split_words(texts, WORD_BYTES)
    text, n, many = words.text_of, np.diff(words.first), len(texts)
    some = np.maximum(1, n)
    columns.append(np.bincount(text, words.ends - words.starts, many) / some / 10)
    columns.append(np.sqrt(np.bincount(text, (words.ends - words.starts) ** 2.0, many) / some) / 10)
    for length in (1, 3):
        runs = run_hashes(words.hashes, length)
        of = text[: len(runs)][text[: len(runs)] == text[length - 1 :]]
        keys = of.astype(np.uint64) << np.uint64(44) | runs[text[: len(runs)] == text[length - 1 :]] >> np.uint64(20)
        distinct = np.bincount((np.unique(keys) >> np.uint64(44)).astype(np.int64), minlength=many)
        columns.append(distinct / np.maximum(1, np.bincount(of, minlength=many)))
    for back in (1, 2):
        same = (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])
        columns.append(np.bincount(text[back:][same], minlength=many) / some)
    return np.stack(columns, 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every whole text of `docs` (doc_id, text; null: empty)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            rows = pa.array(list(statistics(piece.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), rows], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class Model:
    """Scaling of the statistics, random frequencies, ridge weights and the isotonic curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, scaled, np.ones((len(stats), 1))], 1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """The curve has flat parts; a small share of the raw score keeps their order."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, *self.curve) + 0.01 * (raw + 0.5) / 2


def _stats(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("stats").flatten()).reshape(-1, STATISTICS)


def isotonic(x: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nondecreasing curve closest to the observed shares, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for at, p, t in zip(x, positive, total):
        blocks.append([p, t, at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p2, t2, _, end = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p2, blocks[-1][1] + t2, blocks[-1][2], end]
    if not blocks:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    ends = np.array([b[2:] for b in blocks]).ravel()
    return ends, np.repeat([(b[0] + 0.5 * b[0] / b[1]) / (b[1] + 0.5) for b in blocks], 2)


def train(stats: DataFrame, labels: DataFrame, waves: int = 256, ridge: float = 1e-3) -> Model:
    """Fit on all labelled documents (stats: doc_id, stats; labels: doc_id, label 0 or 1).

    Every fourth labelled document (by a hash of its id) fits the isotonic curve, the others
    the ridge. Without labels every score is one half.
    """
    known = labels.where("label IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label"))
    rows = saved(
        stats.join(known, "doc_id").select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("curve")), "quality_examples"
    )
    each = [F.col("stats")[i] for i in range(STATISTICS)]
    moments = rows.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    mean, scale = np.array([x or 0.0 for x in moments], float).reshape(2, -1)
    rng = np.random.default_rng(7)
    frequencies = rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, waves))
    size = waves + STATISTICS + 1
    model = Model(mean, np.maximum(scale, 1e-6), frequencies, rng.uniform(0, 2 * np.pi, waves), np.zeros(size))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(_stats(batch))
            total += z.T @ np.concatenate([z, np.asarray(batch.column("label"))[:, None]], 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([r.tobytes() for r in total])], ["line", "part"])

    def add(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p) for p in table.column("part").to_pylist()]
        return pa.table({"line": table.column("line")[:1], "part": [np.sum(parts, axis=0).tobytes()]})

    lines = rows.where("NOT curve").mapInArrow(sums, "line long, part binary").groupBy("line").applyInArrow(add, "line long, part binary")
    normal = np.zeros((size, size + 1))
    for line, part in lines.collect():  # one row per feature
        normal[line] = np.frombuffer(part)
    strength = ridge * max(1.0, normal[-1, -2]) * np.append(np.ones(size - 1), 1e-6)
    weights = np.linalg.solve(normal[:, :-1] + np.diag(strength), normal[:, -1])
    model = Model(model.mean, model.scale, frequencies, model.phases, weights)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.round(model.raw(_stats(batch)) * 200).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("label")], ["cell", "label"])

    # At most 401 cells, whatever the number of labels.
    cells = rows.where("curve").mapInArrow(bins, "cell long, label double").groupBy("cell").agg(F.sum("label"), F.count("label")).orderBy("cell").collect()
    curve = isotonic(*np.array([tuple(c) for c in cells], float).reshape(-1, 3).T * np.array([[1 / 200], [1], [1]]))
    return Model(model.mean, model.scale, frequencies, model.phases, weights, curve)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from `labels` (doc_id, label) and score every document (doc_id, text): doc_id, score."""
    stats = saved(document_statistics(docs), "document_statistics")
    sent = docs.sparkSession.sparkContext.broadcast(train(stats, labels))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sent.value.scores(_stats(batch)))], ["doc_id", "score"])

    return stats.mapInArrow(scan, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` (doc_id, text, ...) that score `least` or more, with all columns."""
    sent = docs.sparkSession.sparkContext.broadcast(train(document_statistics(docs), labels))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            yield piece.filter(pa.array(sent.value.scores(statistics(piece.column("text"))) >= least))

    return docs.mapInArrow(scan, docs.schema)
