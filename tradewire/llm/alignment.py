"""Alignment of two tokenizers over a corpus: which tokens of one cover those of the other.

Both tokenizers cut a text's bytes. Where a token of each ends at the same byte, the text can be
cut; between neighbouring cuts lie the smallest groups of tokens that cover each other. The two
tokens that end together at a cut are linked, and links are counted over the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import ragged, saved, schema_with, text_bytes, text_offsets, text_pieces, with_columns
from tradewire.llm.tokens import PieceEncoder, TokenEncoder, read_definition

# Linked pairs whose counts travel to the tasks at once.
PAIRS_PER_BLOCK = 4_000_000
# Bytes of words that each of the two encoders remembers, and of text aligned at once. A worker
# holds two vocabularies, so both are small.
REMEMBERED = 48 << 20
ALIGNED_BYTES = 1 << 20


@dataclass
class TokenBytes:
    """The bytes of every token of a vocabulary, joined, with each one's start and size."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "TokenBytes":
        sizes = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.sizes[ids])]


def byte_level_tokens(names: dict[str, int]) -> list[bytes]:
    """Token bytes of a byte-level vocabulary, which writes each byte as one printable character:
    itself where that is printable, else the next character from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    out = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        out[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
    return out


def piece_tokens(processor) -> list[bytes]:
    """Token bytes of a sentencepiece vocabulary: its mark for a space read as one, and bytes
    written as <0xHH>."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_texts: np.ndarray, b_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the tokens of either side that end where one of the other side ends.

    `a_ends` and `b_ends` are the tokens' byte ends in the joined texts, `a_texts` and `b_texts`
    their number per text (at least one). Each text is an interval that both sides end together.
    All intervals are halved at once: the A token nearest the middle whose end a bisection finds
    among the B ends makes a cut, and both halves go on. An interval without one, or with a single
    token on a side, is a group.
    """
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a1, b1 = np.cumsum(a_texts), np.cumsum(b_texts)
    a_cut[a1 - 1] = b_cut[b1 - 1] = True
    a0, b0 = a1 - a_texts, b1 - b_texts
    while True:
        open_ = (a1 - a0 > 1) & (b1 - b0 > 1)
        a0, a1, b0, b1 = a0[open_], a1[open_], b0[open_], b1[open_]
        if not len(a0):
            return a_cut, b_cut
        middle = (a0 + a1 - 1) // 2
        cut, mate = np.full(len(a0), -1), np.zeros(len(a0), np.int64)
        left, step = np.arange(len(a0)), 0
        while len(left):
            # Tokens are tried from the middle outwards: 0, +1, -1, +2, -2, ...
            tried = middle[left] + ((step + 1) // 2 if step % 2 else -(step // 2))
            inside = (tried >= a0[left]) & (tried < a1[left] - 1)
            at, where = tried[inside], left[inside]
            found = np.searchsorted(b_ends, a_ends[at])
            same = b_ends[found] == a_ends[at]
            cut[where[same]], mate[where[same]] = at[same], found[same]
            step += 1
            left = left[(cut[left] < 0) & (step <= a1[left] - a0[left])]
        ok = cut >= 0
        a0, a1, b0, b1, cut, mate = a0[ok], a1[ok], b0[ok], b1[ok], cut[ok], mate[ok]
        a_cut[cut] = b_cut[mate] = True
        a0, a1 = np.concatenate([a0, cut + 1]), np.concatenate([cut + 1, a1])
        b0, b1 = np.concatenate([b0, mate + 1]), np.concatenate([mate + 1, b1])


class GroupText:
    """Writes groups as `a1,a2|b1;a3|b2,b3`, from ready-made texts of all ids."""

    def __init__(self, a_size: int, b_size: int):
        self.a_size, self.b_size = a_size, b_size
        parts = [f"{i}{s}".encode() for size, signs in ((a_size, ",|"), (b_size, ",;")) for s in signs for i in range(size)]
        self.parts = np.array(parts, object)

    def write(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> list[bytes]:
        """One text part per token, in the order of the groups, each group's A tokens first."""
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        b_before = np.concatenate([[0], np.flatnonzero(b_cut) + 1])
        a_through = np.flatnonzero(a_cut) + 1
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_before[a_group]] = a + a_cut * self.a_size
        codes[np.arange(len(b)) + a_through[b_group]] = 2 * self.a_size + b + b_cut * self.b_size
        return self.parts[codes].tolist()


def _of_texts(keep: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ids[np.repeat(keep, counts)], counts[keep]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = TokenEncoder(definition, REMEMBERED), PieceEncoder(model, REMEMBERED)
        self.a_bytes = TokenBytes.of(byte_level_tokens(self.a.tokenizer.get_vocab()))
        self.b_bytes = TokenBytes.of(piece_tokens(self.b.processor))
        self.text = GroupText(len(self.a_bytes.sizes), len(self.b_bytes.sizes))

    def align(self, texts: pa.Array, render: Callable[[bytes], str]) -> dict[str, pa.Array]:
        """Columns for the texts: token, group and link counts, rendered groups, and link keys."""
        rows = np.flatnonzero(np.diff(text_offsets(texts)))
        spaced = pc.binary_join_element_wise("", texts.take(pa.array(rows)), " ")
        (a, a_n), (b, b_n) = self.a.encode(spaced), self.b.encode(texts.take(pa.array(rows)))
        target, size = text_bytes(spaced), np.diff(text_offsets(spaced))
        for length_only in (True, False):
            keep = np.ones(len(rows), bool)
            for table, ids, n in ((self.a_bytes, a, a_n), (self.b_bytes, b, b_n)):
                if not len(rows):
                    break
                if length_only:
                    ends = np.concatenate([[0], np.cumsum(table.sizes[ids])])
                    keep &= (np.diff(ends[np.concatenate([[0], np.cumsum(n)])]) == size) & (n > 0)
                else:
                    differs = np.concatenate([[0], np.cumsum(table.join(ids) != target)])
                    keep &= np.diff(differs[np.concatenate([[0], np.cumsum(size)])]) == 0
            (a, a_n), (b, b_n) = _of_texts(keep, a, a_n), _of_texts(keep, b, b_n)
            target, size = _of_texts(keep, target, size)
            rows = rows[keep]
        a_cut, b_cut = shared_cuts(np.cumsum(self.a_bytes.sizes[a]), np.cumsum(self.b_bytes.sizes[b]), a_n, b_n)
        parts = self.text.write(a, b, a_cut, b_cut)
        keys = a[a_cut].astype(np.uint64) * np.uint64(len(self.b_bytes.sizes)) + b[b_cut]
        groups = np.diff(np.concatenate([[0], np.cumsum(a_cut)])[np.concatenate([[0], np.cumsum(a_n)])])
        counts = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        for name, values in zip(counts, (a_n, b_n, groups, groups)):
            counts[name][rows] = values
        rendered, links = [""] * len(texts), [b""] * len(texts)
        ends, at = np.cumsum(a_n + b_n).tolist(), 0
        stops, first = np.cumsum(groups).tolist(), 0
        for row, end, stop in zip(rows.tolist(), ends, stops):
            rendered[row] = render(b"".join(parts[at:end])[:-1])
            links[row] = key_bytes(keys[first:stop])
            at, first = end, stop
        return {name: pa.array(values) for name, values in counts.items()} | {
            "groups": pa.array(rendered, pa.string()), "links": pa.array(links, pa.binary()),
        }


def key_bytes(keys: np.ndarray) -> bytes:
    """Numbers with their bytes grouped by significance, leaving out the high ones that are zero
    in all: the first byte says how many each has."""
    width = max(1, -(-int(keys.max()).bit_length() // 8))
    return bytes([width]) + keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def keys_from(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, : data[0]] = planes.T
    return wide.view("<u8").ravel()


_aligners: dict[int, Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept between its tasks."""
    key = hash((definition, model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def _drop_aligner() -> None:
    """Free the aligner in a worker that goes on with counts, and give its memory back."""
    if _aligners:
        _aligners.clear()
        pa.default_memory_pool().release_unused()


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many links hold each pair (key), and whether no other pair of its B token has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _drop_aligner()
        for batch in batches:
            found = [keys_from(x) for x in batch.column("links").to_pylist()]
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys.astype(np.int64)), "n": pa.array(n)})

    counts = aligned.select("links").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("key") % b_size)
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, render: Callable[[bytes], str] = bytes.decode,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentencepiece model (B) over documents (text, ...).

    Adds n_a, n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their B
    token), count_sum (the counts of all links) and `groups`, by default as `a1,a2|b1;a3|b2,b3`.
    A reads each text after a space, which B adds itself. A null or empty text, and one whose
    tokens don't spell it, has no tokens: zeros and an empty `groups`. Repeated rows all count.
    Other columns are kept; those named like a new one are replaced.

    Pair counts reach the tasks in blocks of `pairs_per_block`. Their number is bounded by the
    vocabularies, not by the corpus; each block reads the links again.
    """
    added = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary, n_best long, count_sum long"
    spark = docs.sparkSession
    docs = docs.drop(*[part.split()[0] for part in added.split(", ")])
    with open(piece_file, "rb") as f:
        files = spark.sparkContext.broadcast((read_definition(byte_level_file), f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for piece in text_pieces(batches, size=ALIGNED_BYTES):
            out = aligner.align(piece.column("text").fill_null(""), render)
            zero = pa.array(np.zeros(piece.num_rows, np.int64))
            kept = piece.drop_columns(["text"])
            yield with_columns(kept, **out, n_best=zero, count_sum=zero)

    aligned = saved(docs.mapInArrow(encode, schema_with(docs.drop("text"), added)), "aligned")
    pairs = saved(pair_counts(aligned, PieceEncoder(files.value[1]).processor.get_piece_size()), "linked_pairs")
    blocks = max(1, -(-pairs.count() // pairs_per_block))
    for k in range(blocks):
        block = pairs.where(F.pmod(F.hash("key"), F.lit(blocks)) == k).toArrow().sort_by("key")
        sent = spark.sparkContext.broadcast(tuple(block[name].to_numpy() for name in ("key", "n", "best")))
        aligned = aligned.mapInArrow(_adding(sent), aligned.schema)
        if k + 1 < blocks:
            aligned = saved(aligned, "aligned")
            sent.destroy()
    return aligned.drop("links")


def _adding(sent) -> Callable:
    """Add one block's counts to the sums of each row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _drop_aligner()
        keys, n, best = sent.value
        for batch in batches:
            found = [keys_from(x) for x in batch.column("links").to_pylist()]
            borders = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
            links = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64)
            at = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
            hit = keys[at] == links if len(keys) else np.zeros(len(links), bool)
            columns = dict(zip(batch.schema.names, batch.columns))
            for name, values in (("n_best", best), ("count_sum", n)):
                sums = np.concatenate([[0], np.cumsum(np.where(hit, values[at] if len(keys) else 0, 0), dtype=np.int64)])
                columns[name] = pc.add(columns[name], pa.array(np.diff(sums[borders])))
            yield pa.RecordBatch.from_pydict(columns)

    return add
