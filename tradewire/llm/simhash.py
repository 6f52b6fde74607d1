"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints with at most d different bits agree in at least 8 - d of their 8 bytes.
The positional index lists each fingerprint under the values of every choice of 8 - d byte
positions, so a pair that shares the guaranteed number of bytes meets in a list, and no other
pair is ever counted. A list holds fingerprints that differ only in the d bytes left, which
bounds its length whatever the corpus size.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.batches import saved, schema_with, text_pieces, with_columns
from tradewire.llm.components import connected_components, local_roots

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """Bit i is set if it is set in over half of the XXH64 hashes of the text's word shingles.
    Repeated shingles count each time; a text with fewer words is one shingle; without words
    the fingerprint is 0."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Replace each whole text of `docs` (text, ...) by its fingerprint, a signed long `print`."""
    texts = docs.drop("print").withColumn("text", F.coalesce("text", F.lit("")))
    schema = schema_with(texts.drop("text"), "print long")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            prints = np.array([fingerprint(t, shingle) for t in piece.column("text").to_pylist()], np.uint64)
            yield with_columns(piece.drop_columns("text"), print=pa.array(prints.view(np.int64)))

    return texts.mapInArrow(scan, schema)


def flips(positions: tuple[int, ...], distance: int) -> np.ndarray:
    """All masks of 1 to `distance` bits within the given byte positions."""
    bits = [8 * p + i for p in positions for i in range(8)]
    masks = [sum(1 << i for i in c) for n in range(1, distance + 1) for c in combinations(bits, n)]
    return np.array(masks, np.uint64)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints (`print`) with at most `distance` different
    bits: each list of the index yields one verified star per connected group in it."""
    free = list(combinations(range(8), distance))
    shared = [sum(0xFF << 8 * p for p in range(8) if p not in f) for f in free]
    signed = [m - (1 << 64) if m >> 63 else m for m in shared]
    lists = F.array(*[F.struct(F.lit(i).alias("place"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])

    def link(place: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        members = np.sort(members)
        a, b = [], []
        for mask in flips(free[place], distance):
            other = members ^ mask
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            hit = np.flatnonzero((members[at] == other) & (other > members))
            a.append(hit)
            b.append(at[hit])
        root = local_roots(np.concatenate(a), np.concatenate(b), len(members))
        linked = np.flatnonzero(root != np.arange(len(members)))
        return members[linked], members[root[linked]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("place", "shared", "print")])
                held = new if held is None else np.concatenate([held, new], axis=1)
            if held is None or not held.shape[1]:
                continue
            border = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            if batch is not None:  # the last list may go on in the next batch
                if not len(border):
                    continue
                ready, held = held[:, : border[-1]], held[:, border[-1] :]
                border = border[:-1]
            else:
                ready = held
            sizes = np.diff([0, *border, ready.shape[1]])
            ready = ready[:, np.repeat(sizes > 1, sizes)]
            for place in np.unique(ready[0]):
                a, b = link(int(place), ready[2, ready[0] == place].view(np.uint64))
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    index = prints.select("print", F.explode(lists).alias("entry")).select("entry.place", "entry.shared", "print")
    return index.repartition("place", "shared").sortWithinPartitions("place", "shared").mapInArrow(scan, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents (doc_id, text) linked by fingerprints at most `distance` bits apart.

    Returns the columns without the text, fingerprint (16 hex digits), component_id (the smallest
    doc_id that a chain of links reaches) and group_print (one fingerprint of the group). Words are separated by ASCII white space, A-Z count as a-z, and a
    null text has no words; texts without words share fingerprint 0. Rows without a doc_id
    link others but never name a component. Copies meet as one fingerprint, so no pairs of
    documents are formed.
    """
    prints = saved(fingerprints(docs.drop("fingerprint", "component_id", "group_print"), shingle), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    components = connected_components(close_links(distinct.select("print"), distance))
    placed = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("group_print")
    )
    names = placed.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    known = placed.join(names, "group_print").select("print", "component_id", "group_print")
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(known, "print").select(
        *[c for c in prints.columns if c != "print"], hexadecimal, "component_id", "group_print"
    )


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, or any row of a
    group without ids. All columns are kept."""
    numbered = saved(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(numbered.select("row_number", "doc_id", "text"), shingle, distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = groups.groupBy("group_print").agg(F.min(order).alias("first")).select("first.row_number")
    return numbered.join(first, "row_number", "left_semi").drop("row_number")
