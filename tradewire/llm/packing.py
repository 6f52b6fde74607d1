"""Training sequences without padding: documents cut into pieces of power-of-two length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.batches import text_pieces
from tradewire.llm.tokens import encoder, ids_column, read_definition


def cut_lengths(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each count into full pieces of `longest` (a power of two) and one piece for each set
    bit of the rest, longest first. Returns each piece's item, start and length, in order."""
    item, start, length = [], [], []
    full = counts // longest
    item.append(np.repeat(np.arange(len(counts)), full))
    start.append((np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)) * longest)
    length.append(np.full(full.sum(), longest))
    size = longest // 2
    while size:
        has = np.flatnonzero(counts & size)
        item.append(has)
        start.append(counts[has] & ~(2 * size - 1))
        length.append(np.full(len(has), size))
        size //= 2
    item, start, length = map(np.concatenate, (item, start, length))
    order = np.lexsort((start, item))
    return item[order], start[order], length[order]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Cut the token ids of every document (doc_id, text; null text: empty) into sequences.

    Each piece has a power-of-two length up to `longest` and is a sequence of its own, so no
    sequence crosses documents or needs padding. Sequences of one length have adjacent
    sequence_ids: the id's top bits name the length, then come task and position. Returns
    doc_id, start, length, ids (binary, little-endian unsigned 32-bit), doc_tokens (with the
    end id), sequence_id and offset (always 0). No row is shuffled.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        for piece in text_pieces(batches):
            ids, counts = encoder(definition.value).encode(piece.column("text"), end_id)
            item, start, length = cut_lengths(counts, longest)
            bucket = np.log2(length).astype(np.int64)
            number = (bucket << 58) + (task << 36) + made + np.arange(len(item))
            made += len(item)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id").take(pa.array(item)), "start": pa.array(start),
                "length": pa.array(length), "ids": ids_column(ids, length),
                "doc_tokens": pa.array(counts[item]), "sequence_id": pa.array(number),
                "offset": pa.array(np.zeros(len(item), np.int64)),
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
