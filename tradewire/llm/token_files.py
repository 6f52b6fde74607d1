"""Token files: the corpus as Simple-8b coded token ids in ascending document order.

A token file is a Parquet table with one row per block of whole documents. `words` holds the
block's ids, packed into 64-bit words: four selector bits say how many ids share the other 60
bits. Ids too wide for that follow an escape word as a full word. `marks` gives the number of
ids before every 1024th word, so a reader decodes any document without its whole block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import text_pieces
from tradewire.llm.tokens import encoder, ids_column, read_definition

# Ids per word and bits per id, by selector. The last selector is the escape.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 64])
ESCAPE = 15
MARK_EVERY = 1024


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids into 64-bit words; also the number of ids before every 1024th word."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    padded = np.concatenate([ids, np.zeros(COUNTS[0], np.uint64)])
    # Bits of each id. Rounding only touches ids that need an escape anyway.
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    widest = {1: bits}
    selector = np.full(n, ESCAPE, np.uint8)
    for s in range(ESCAPE):
        too_wide = (_widest(widest, int(COUNTS[s]))[:n] > WIDTHS[s]).view(np.uint8)
        np.minimum(selector, too_wide * np.uint8(ESCAPE) | np.uint8(s), out=selector)
    step = COUNTS.astype(np.uint8)[selector].tobytes()
    at, i = [], 0
    while i < n:
        at.append(i)
        i += step[i]
    at = np.array(at, np.int64)
    chosen = selector[at] if n else np.zeros(0, np.uint8)
    place = np.cumsum(1 + (chosen == ESCAPE)) - 1
    words = np.zeros(place[-1] + 1 if n else 0, np.uint64)
    for s in np.unique(chosen):
        where = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[place[where] - 1] = ESCAPE
            words[place[where]] = ids[at[where]]
            continue
        packed = np.full(len(where), s, np.uint64)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            packed |= padded[at[where] + k] << np.uint64(4 + k * WIDTHS[s])
        words[place[where]] = packed
    heads = place - (chosen == ESCAPE)  # an escape's value never starts a block
    marks = np.searchsorted(heads, np.arange(0, len(words), MARK_EVERY))
    return words, np.stack([heads[marks], at[marks]], 1).ravel() if n else np.zeros(0, np.int64)


def _widest(known: dict[int, np.ndarray], count: int) -> np.ndarray:
    """The widest of the `count` ids from each id on, from overlapping shorter runs."""
    if count not in known:
        half = 1 << (count - 1).bit_length() - 1
        a = _widest(known, half)
        out = a.copy()
        shift = count - half
        np.maximum(a[:-shift], a[shift:], out=out[:-shift])
        known[count] = out
    return known[count]


def unpack(words: np.ndarray, marks: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids from position start to stop, decoding only the blocks that hold them."""
    if start >= stop:
        return np.zeros(0, np.uint64)
    heads, before = marks[::2], marks[1::2]
    a, b = np.searchsorted(before, start, side="right") - 1, np.searchsorted(before, stop)
    part = words[heads[a] : heads[b] if b < len(heads) else len(words)]
    selector = (part & np.uint64(15)).astype(np.uint8)
    head = np.ones(len(part), bool)
    # A full word after an escape may look like another escape: in a run of such words, every
    # second one is a value.
    for i in np.flatnonzero(selector == ESCAPE):
        if head[i]:
            head[i + 1] = False
    at = np.flatnonzero(head)
    selector = selector[at]
    counts = COUNTS[selector]
    place = np.cumsum(counts) - counts
    out = np.zeros(counts.sum(), np.uint64)
    for s in np.unique(selector):
        where = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[place[where]] = part[at[where] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if WIDTHS[s] else 0):
            out[place[where] + k] = part[at[where]] >> np.uint64(4 + k * WIDTHS[s]) & mask
    return out[start - before[a] : stop - before[a]]


FILE_SCHEMA = (
    "part int, part_start long, doc_ids array<bigint>, lengths array<bigint>, n_ids long, words binary, marks binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text of `docs` (doc_id, text) and write token files to a new folder.

    Documents are stored in ascending doc_id order (without an id first), each followed by
    `end_id`. A null text counts as empty. Texts meet the tokenizer after one range shuffle,
    so the ids themselves are never shuffled.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for piece in text_pieces(batches):
            ids, lengths = encoder(definition.value).encode(piece.column("text"), end_id)
            words, marks = pack(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "part_start": pa.array([start]),
                "doc_ids": pa.array([piece.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())), "n_ids": pa.array([len(ids)]),
                "words": pa.array([words.tobytes()]), "marks": pa.array([marks.tobytes()]),
            })
            start += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: doc_id, start (ids of all documents
    before it), n_tokens and ids (binary, little-endian unsigned 32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                words, marks = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["marks"], np.int64)
                ids = unpack(words, marks, 0, row["n_ids"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + np.cumsum(lengths) - lengths),
                    "n_tokens": pa.array(lengths), "ids": ids_column(ids, lengths),
                })

    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per file part: small enough for one task and for a broadcast at any corpus size.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("part_start"))
    return placed.select("start", "doc_ids", "lengths", "n_ids", "words", "marks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
