"""Helpers shared by the text operators: bounded pieces of Arrow batches, word tables, scratch tables."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradewire.storage import new_run_dir

PIECE_BYTES = 2 << 20


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a fresh folder under the shared checkpoint folder and read it
    back, so that later steps neither repeat its work nor depend on a live executor."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about two megabytes of text (`size`); a longer text is
    a piece of its own. Working memory then follows the longest text, not the batch size."""
    for batch in batches:
        ends = text_offsets(batch.column(column))[1:]
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def schema_with(df: DataFrame, added: str) -> StructType:
    """The DataFrame's schema followed by more columns."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def with_columns(piece: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*piece.columns, *added.values()], [*piece.schema.names, *added])


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts of a string array, from 0. A null holds no bytes."""
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1]
    return raw.astype(np.int64) - raw[0]


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts of a string array, joined."""
    offsets = text_offsets(texts)
    if not offsets[-1]:
        return np.zeros(0, np.uint8)
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = int(np.frombuffer(texts.buffers()[1], wide)[texts.offset])
    return np.frombuffer(texts.buffers()[2], np.uint8)[first : first + int(offsets[-1])]


def byte_classes(separators: bytes, fold_case: bool) -> np.ndarray:
    """Maps each byte to itself (A-Z to a-z if folded), and separators to 0 with NUL moved to
    another value that UTF-8 never holds."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if fold_case:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


SPACES = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240513).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= PIECE_BYTES + 1:  # the table of an exceptional text isn't kept
            _powers[base] = known
    return known[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """All words of several texts in order: their hashes, byte spans in the joined texts, and
    for each text the index of its first word (with the total as last entry)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, classes: np.ndarray) -> Words:
    """Split texts at separator bytes. Equal words get equal 64-bit polynomial hashes."""
    data, offsets = classes[text_bytes(texts)], text_offsets(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data != 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (border | ~before))
    ends = np.flatnonzero(before & (border | ~inside))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of `length` words from each word on (the last length - 1 have none)."""
    n = max(0, len(words) - length + 1)
    out = words[:n].copy()
    for k in range(1, length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + n]
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, joined."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def lookup(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each value in the sorted array `known`, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    # A table over the top 16 bits rules out most values before the binary search.
    present = np.zeros(1 << 16, bool)
    present[(known >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(present[(values >> np.uint64(48)).astype(np.int64)])
    at, hit = np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at[maybe] = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    hit[maybe] = known[at[maybe]] == values[maybe]
    return at, hit
