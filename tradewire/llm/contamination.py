"""Benchmark passages in documents, by a prefix-filtered join on rare words.

A passage is a window of consecutive item words. A document holds it only if it holds all of
its short shingles, so looking for the rarest one finds every occurrence: the prefix of a
complete match has one element. Documents send the words around each such shingle to a join,
where the shingle's position in the window fixes the passage's place and all words are compared.
The benchmark stays a distributed table; tasks get only a bitmap of fixed size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.llm.batches import (
    NOT_ALPHANUMERIC, Words, byte_classes, ragged, run_hashes, saved, schema_with, split_words, text_bytes, text_pieces,
    with_columns,
)

WORD_BYTES = byte_classes(NOT_ALPHANUMERIC, fold_case=True)

BITS = 1 << 26
"""Size of a shingle bitmap: 8 MB, for any number of shingles."""
_PART_BITS = 8 * 4096  # of one bitmap_construct_agg result
ROWS_AT_ONCE = 20_000


def word_lists(words: Words, texts: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """For each run of words (first word, length) the list of its words, letters A-Z lower-cased."""
    # Words and what lies between them alternate, so that word i is element 2 * i.
    borders = np.stack([words.starts, words.ends], axis=1).astype(np.int32).ravel()
    data = WORD_BYTES[text_bytes(texts)]
    pieces = pa.StringArray.from_buffers(max(0, len(borders) - 1), pa.py_buffer(borders), pa.py_buffer(data))
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pieces.take(pa.array(2 * ragged(starts, lengths))))


def item_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """All windows of the items' texts: item_id as text, the window's words, and the hashes of its
    shingles in order. An item with fewer words than a window is one window; one without words
    has none. A window shorter than a shingle is one shingle."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = split_words(piece.column("text"), WORD_BYTES)
            size = np.diff(words.first)
            windows = np.where(size > 0, np.maximum(1, size - window + 1), 0)
            starts = ragged(words.first[:-1], windows)
            item = np.repeat(np.arange(len(size)), windows)
            lengths = np.minimum(window, size[item])
            for n in range(1, shingle + 1):
                runs = run_hashes(words.hashes, n).view(np.int64)
                of_length = np.flatnonzero(np.minimum(shingle, lengths) == n)
                for at in range(0, len(of_length), ROWS_AT_ONCE):
                    rows = of_length[at : at + ROWS_AT_ONCE]
                    places = lengths[rows] - n + 1
                    ends = np.concatenate([[0], np.cumsum(places)]).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "item_id": piece.column("item_id").take(pa.array(item[rows])),
                        "words": word_lists(words, piece.column("text"), starts[rows], lengths[rows]),
                        "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(runs[ragged(starts[rows], places)])),
                    })

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, words array<string>, shingles array<long>")


def shingle_bitmap(shingles: DataFrame) -> np.ndarray:
    """A bitmap of the column `shingle`: every value's bit is set, few others are. Its size does
    not depend on the number of values."""
    bit = F.pmod("shingle", F.lit(BITS))
    parts = shingles.groupBy(F.floor(bit / _PART_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(bit % _PART_BITS).alias("bits")
    )
    bitmap = np.zeros((BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
    for part, bits in parts.collect():  # at most 2048 parts of 4 KB
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def listed(bitmap: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Where in `runs` the shingles lie whose bits are set."""
    bit = (runs & np.uint64(BITS - 1)).astype(np.int64)
    return np.flatnonzero((bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)


def shingle_counts(texts: DataFrame, shingles: DataFrame, lengths: list[int]) -> DataFrame:
    """How often the shingles occur in all texts: shingle, n. A few others are counted too."""
    bitmap = texts.sparkSession.sparkContext.broadcast(shingle_bitmap(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = split_words(piece.column("text"), WORD_BYTES).hashes
            for runs in (run_hashes(words, n) for n in lengths):
                found, n = np.unique(runs[listed(bitmap.value, runs)], return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": pa.array(found.view(np.int64)), "n": pa.array(n)})

    return texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def surroundings(texts: DataFrame, shingles: DataFrame, lengths: list[int], window: int, shingle: int) -> DataFrame:
    """Every place in the texts (text_key, text) that holds one of the shingles: text_key, the
    shingle, its first word's number, the words that a window around it can reach, and how
    many of these come before it."""
    bitmap = texts.sparkSession.sparkContext.broadcast(shingle_bitmap(shingles))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = split_words(piece.column("text"), WORD_BYTES)
            for n in lengths:
                runs = run_hashes(words.hashes, n)
                places = listed(bitmap.value, runs)
                reach = window - n if n == shingle else 0  # a shorter shingle is a whole window
                for at in range(0, len(places), ROWS_AT_ONCE):
                    place = places[at : at + ROWS_AT_ONCE]
                    text = np.searchsorted(words.first, place, side="right") - 1
                    begin = np.maximum(place - reach, words.first[text])
                    end = np.minimum(place + n + reach, words.first[text + 1])
                    yield pa.RecordBatch.from_pydict({
                        "text_key": piece.column("text_key").take(pa.array(text)),
                        "shingle": pa.array(runs[place].view(np.int64)),
                        "place": pa.array(place - words.first[text]),
                        "around": word_lists(words, piece.column("text"), begin, end - begin),
                        "before": pa.array((place - begin).astype(np.int32)),
                    })

    return texts.mapInArrow(find, "text_key string, shingle long, place long, around array<string>, before int")


def words_covered(spans: Column) -> Column:
    """How many words the spans (start, end) cover together."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["end"]))).alias("n"),
            F.greatest(so_far["end"], span["end"]).alias("end"),
        ),
        lambda total: total["n"],
    )


def passages(texts: DataFrame, benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """For each text (text_key, text) that holds passages of items: text_key, n_hit and items."""
    windows = saved(item_windows(benchmark, window, shingle), "item_windows")
    places = windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect())
    # Texts hold no window of which they lack a shingle; of the others the rarest shingle is joined.
    counts = shingle_counts(texts, places, lengths)
    rarest = places.join(counts, "shingle", "left").groupBy("item_id", "words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    )
    prefixes = saved(rarest.where("rarest.n > 0").select("item_id", "words", "rarest.shingle", "rarest.offset"), "item_prefixes")
    start = F.col("place") - F.col("offset")
    found = surroundings(texts, prefixes, lengths, window, shingle).join(prefixes, "shingle").where(
        (F.col("before") >= F.col("offset"))
        & (F.slice("around", F.greatest(F.lit(1), F.col("before") - F.col("offset") + 1), F.size("words")) == F.col("words"))
    )
    return found.groupBy("text_key").agg(
        words_covered(F.collect_set(F.struct(start.alias("start"), (start + F.size("words")).alias("end")))).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Add the number of words of each text: n_words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            yield with_columns(piece, n_words=pa.array(np.diff(split_words(piece.column("text"), WORD_BYTES).first)))

    return docs.mapInArrow(count, schema_with(docs, "n_words long"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, shingle: int = 3) -> DataFrame:
    """Add to documents (text, ...) how many of their words lie in passages of benchmark items
    (item_id, text), and which items these are: n_words, n_hit and items.

    Words are runs of ASCII letters (case folded), digits and characters beyond ASCII. A null
    text has no words. An item without an id marks words but is not listed. Repeated rows get
    equal results. Other columns are kept; those named like a new one are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    key = "text_key".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any other name
    texts = docs.select(F.md5("text").alias("text_key"), "text").where("text is not null")
    found = saved(passages(texts, benchmark, window, shingle), "benchmark_passages").withColumnRenamed("text_key", key)
    return count_words(docs.withColumn(key, F.md5("text"))).join(found, key, "left").select(
        *docs.columns, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that benchmark passages don't contaminate."""
    return benchmark_hits(docs, benchmark).where(~is_contaminated()).drop("n_words", "n_hit", "items")
