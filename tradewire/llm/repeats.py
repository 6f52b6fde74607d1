"""Removal of passages that an earlier document already holds.

Every window of consecutive words is an edge of a De Bruijn graph, from the window without its
last word to the window without its first. Edges found in several documents are compacted:
consecutive repeated edges whose first source is consecutive too form one path, a span of one
document with its coordinates in the source. The words at both coordinates are then compared.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import SPACES, byte_classes, mix, ragged, run_hashes, saved, split_words, text_pieces

WORD_BYTES = byte_classes(SPACES, fold_case=False)
ANCHOR = 5
MOST_TRIES = 4
SPAN = np.dtype([
    ("doc_id", "<i8"), ("salt", "<i4"), ("start", "<i4"), ("n", "<i4"),
    ("source_id", "<i8"), ("source_salt", "<i4"), ("source_start", "<i4"),
])
SPAN_SCHEMA = "doc_id long, salt int, start int, n int, source_id long, source_salt int, source_start int"
RUN = np.dtype([("doc_id", "<i8"), ("salt", "<i4"), ("start", "<i4"), ("n", "<i4")])


def planes(values: np.ndarray, keep: int | None = None) -> bytes:
    """Fixed-width values with their bytes grouped by significance, which compresses well; of
    unsigned numbers only the `keep` lowest bytes."""
    wide = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return wide[:, :keep].T.tobytes()


def from_planes(data: bytes, dtype: np.dtype, keep: int | None = None) -> np.ndarray:
    keep = keep or dtype.itemsize
    wide = np.zeros((len(data) // keep, dtype.itemsize), np.uint8)
    wide[:, :keep] = np.frombuffer(data, np.uint8).reshape(keep, -1).T
    return wide.view(dtype).ravel()


def first_sources(keys: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key also occurs in a document with a smaller id, each with the entry of
    the smallest such document."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    several = np.zeros(len(keys), bool)
    several[:-1] = same
    several[1:] |= same
    entries = order[several[: len(order)]]
    entries = entries[np.lexsort((entries, doc_ids[entries], keys[entries]))]
    fresh = np.ones(len(entries), bool)
    fresh[1:] = keys[entries[1:]] != keys[entries[:-1]]
    source = entries[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] if len(entries) else entries
    later = doc_ids[source] < doc_ids[entries]
    return entries[later], source[later]


def spans_of(entry: np.ndarray, source: np.ndarray, doc_id: np.ndarray, salt: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Join repeated windows that follow each other in a document and in its source."""
    order = np.lexsort((start[entry], salt[entry], doc_id[entry]))
    entry, source = entry[order], source[order]
    columns = [doc_id[entry], salt[entry], doc_id[source], salt[source], start[source] - start[entry]]
    fresh = np.ones(len(entry), bool)
    fresh[1:] = start[entry[1:]] != start[entry[:-1]] + 1
    for c in columns:
        fresh[1:] |= c[1:] != c[:-1]
    at = np.flatnonzero(fresh)
    out = np.zeros(len(at), SPAN)
    out["doc_id"], out["salt"], out["start"] = doc_id[entry[at]], salt[entry[at]], start[entry[at]]
    out["source_id"], out["source_salt"], out["source_start"] = doc_id[source[at]], salt[source[at]], start[source[at]]
    out["n"] = np.diff(np.append(at, len(entry)))
    return out


def repeated_windows(docs: DataFrame, window: int, seed: int = 0, key_bytes: int = 8) -> DataFrame:
    """Spans of windows (starts `start` to `start + n - 1`) that occur in an earlier document.

    Windows are spread by their smallest run of few words, which neighbours mostly share, so
    they travel as runs. Repeats within one piece of a task are settled before the shuffle:
    however many documents hold a passage, each piece sends it once. Windows meet by hashes of
    `key_bytes` bytes; another `seed` makes other windows collide.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            words = split_words(piece.column("text"), WORD_BYTES)
            if len(words.hashes) < window:
                continue
            hashes = mix(words.hashes + np.uint64(seed)) if seed else words.hashes
            keys = run_hashes(hashes, window) >> np.uint64(64 - 8 * key_bytes)
            low = np.lib.stride_tricks.sliding_window_view(run_hashes(hashes, min(ANCHOR, window)), max(1, window - ANCHOR + 1))
            lowest = low[:, 0].copy()
            for k in range(1, low.shape[1]):
                np.minimum(lowest, low[:, k], out=lowest)
            text = words.text_of
            at = np.flatnonzero(text[: len(keys)] == text[window - 1 :])
            keys, text, bucket = keys[at], text[at], (mix(lowest[at]) % np.uint64(buckets)).astype(np.int32)
            doc_id = np.asarray(piece.column("doc_id"))[text]
            salt = np.asarray(piece.column("salt"))[text]
            start = (at - words.first[text]).astype(np.int32)
            entry, source = first_sources(keys, doc_id)
            spans = spans_of(entry, source, doc_id, salt, start)
            left = np.ones(len(at), bool)
            left[entry] = False
            left = np.flatnonzero(left)
            left = left[np.argsort(bucket[left], kind="stable")]
            fresh = np.ones(len(left), bool)
            fresh[1:] = (at[left[1:]] != at[left[:-1]] + 1) | (bucket[left[1:]] != bucket[left[:-1]]) | (text[left[1:]] != text[left[:-1]])
            head = np.flatnonzero(fresh)
            runs = np.zeros(len(head), RUN)
            runs["doc_id"], runs["salt"], runs["start"] = doc_id[left[head]], salt[left[head]], start[left[head]]
            runs["n"] = np.diff(np.append(head, len(left)))
            of_run = bucket[left[head]]
            first = np.flatnonzero(np.diff(of_run, prepend=-1))
            stops = np.append(first[1:], len(head))
            ends = np.append(head, len(left))
            rows = [(int(of_run[a]), planes(runs[a:b]), planes(keys[left[ends[a] : ends[b]]], key_bytes), b"") for a, b in zip(first, stops)]
            if len(spans):
                # These are settled: any bucket will do, so pieces are dealt evenly by their first document.
                rows.append((int(mix(doc_id[:1].astype(np.uint64))[0] % np.uint64(buckets)), b"", b"", planes(spans)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["bucket", "runs", "keys", "spans"]
                )

    def match(table: pa.Table) -> pa.Table:
        rows = table.select(["runs", "keys", "spans"]).to_pylist()
        runs = np.concatenate([from_planes(r["runs"], RUN) for r in rows])
        keys = np.concatenate([from_planes(r["keys"], np.dtype("<u8"), key_bytes) for r in rows])
        doc_id, salt = np.repeat(runs["doc_id"], runs["n"]), np.repeat(runs["salt"], runs["n"])
        start = ragged(runs["start"].astype(np.int64), runs["n"].astype(np.int64)).astype(np.int32)
        entry, source = first_sources(keys, doc_id)
        spans = np.concatenate([spans_of(entry, source, doc_id, salt, start), *(from_planes(r["spans"], SPAN) for r in rows)])
        return pa.table({name: pa.array(np.ascontiguousarray(spans[name])) for name in SPAN.names})

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    sent = known.mapInArrow(edges, "bucket int, runs binary, keys binary, spans binary")
    return sent.groupBy("bucket").applyInArrow(match, SPAN_SCHEMA)


def compact_paths(spans: DataFrame) -> DataFrame:
    """Join spans that continue each other in both the document and its source."""
    order = Window.partitionBy("doc_id", "salt").orderBy("start")
    follows = (
        (F.lag(F.col("start") + F.col("n")).over(order) == F.col("start"))
        & (F.lag("source_id").over(order) == F.col("source_id"))
        & (F.lag("source_salt").over(order) == F.col("source_salt"))
        & (F.lag(F.col("source_start") + F.col("n")).over(order) == F.col("source_start"))
    )
    paths = spans.withColumn("fresh", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("fresh").over(order))
    return paths.groupBy("doc_id", "salt", "path").agg(
        F.min("start").alias("start"), F.sum("n").cast("int").alias("n"), F.first("source_id").alias("source_id"),
        F.first("source_salt").alias("source_salt"), F.min("source_start").alias("source_start"),
    ).drop("path")


def kept_text(words: list[bytes]) -> str:
    return b" ".join(words).decode()


def remove_repeats(
    docs: DataFrame, window: int = 13, render: Callable[[list[bytes]], str] = kept_text, key_bytes: int = 8
) -> DataFrame:
    """Remove every word covered by a window of `window` words that also occurs in a document
    with a smaller doc_id.

    Words are separated by ASCII white space and compared unchanged; windows are judged on the
    input, not on what is left. Returns doc_id, n_words, n_removed and `kept`, by default the
    remaining words joined by single spaces; `render` may turn them into something smaller.
    A null text has no words. A row without doc_id is returned unchanged and is no source, and
    rows that share a doc_id are no sources for each other.

    Windows are found by hashes of `key_bytes` bytes. Where the words of two of them turn out to
    differ, that document's windows are looked for again by other hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("salt"))
    paths = saved(compact_paths(repeated_windows(texts, window, key_bytes=key_bytes)), "repeated_paths")
    for seed in count(1):
        result = saved(_apply(texts, paths, window, render), "without_repeats")
        wrong = saved(_unequal(paths, result), "false_paths")
        if wrong.isEmpty():
            return result.drop("checks", "salt")
        right = paths.join(wrong, paths.columns, "left_anti")
        if seed < MOST_TRIES:
            again = compact_paths(repeated_windows(texts, window, seed, key_bytes))
            right = right.unionByName(again.join(wrong, ["doc_id", "salt"], "left_semi")).distinct()
        paths = saved(right, "repeated_paths")


def _apply(texts: DataFrame, paths: DataFrame, window: int, render: Callable[[list[bytes]], str]) -> DataFrame:
    """Remove the paths' words, and digest the words at each path and at its source."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            rows = []
            for row in piece.select(["text", "spans"]).to_pylist():
                words = row["text"].encode().split()
                gone, checks = np.zeros(len(words), bool), []
                for s in row["spans"] or ():
                    stop = s["start"] + s["n"] + window - 1
                    found = b" ".join(words[s["start"] : stop])
                    checks.append({"start": s["start"], "n": s["n"], "digest": blake2b(found, digest_size=16).digest()})
                    if s["remove"]:
                        gone[s["start"] : stop] = True
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((len(words), int(gone.sum()), render(kept), checks))
            columns = list(zip(*rows))
            checks = pa.array(columns[3], pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("digest", pa.binary())])))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("salt"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), checks],
                ["doc_id", "salt", "n_words", "n_removed", "kept", "checks"],
            )

    targets = paths.select("doc_id", "salt", "start", "n", F.lit(True).alias("remove"))
    sources = paths.select(
        F.col("source_id").alias("doc_id"), F.col("source_salt").alias("salt"), F.col("source_start").alias("start"), "n", F.lit(False).alias("remove")
    ).distinct()
    asked = targets.unionAll(sources).groupBy("doc_id", "salt").agg(F.collect_list(F.struct("start", "n", "remove")).alias("spans"))
    whole = texts.withColumn("text", F.coalesce("text", F.lit("")))
    return whole.join(asked.hint("shuffle_hash"), ["doc_id", "salt"], "left").mapInArrow(
        clean, "doc_id long, salt int, n_words long, n_removed long, kept string, checks array<struct<start:int,n:int,digest:binary>>"
    )


def _unequal(paths: DataFrame, result: DataFrame) -> DataFrame:
    """Paths whose words differ from those at their source."""
    checks = result.select("doc_id", "salt", F.explode("checks").alias("c")).select("doc_id", "salt", "c.*").distinct()
    sources = checks.select(
        F.col("doc_id").alias("source_id"), F.col("salt").alias("source_salt"), F.col("start").alias("source_start"), "n", F.col("digest").alias("source_digest")
    )
    return (
        paths.join(checks, ["doc_id", "salt", "start", "n"])
        .join(sources, ["source_id", "source_salt", "source_start", "n"])
        .where("digest <> source_digest").select(paths.columns)
    )
