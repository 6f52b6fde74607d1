"""Exact top-k inner products, pruned by segment statistics from coarse to fine.

Cut into segments, two vectors have squared distance of at least the sum, over segments, of
segment length times the squared differences of their means and of their deviations. With the
vectors' lengths that bounds the inner product from above. Finer segments bound it tighter and
cost more, so each level is computed only for pairs that the coarser one left.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import saved

PAIRS_AT_ONCE = 1 << 18


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that plain dot products bound the
    vectors' inner products."""
    parts = np.array_split(vectors, segments, axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.stack([p.mean(1) for p in parts] + [p.std(1) for p in parts], 1) * np.tile(root, 2)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k highest inner products among `vectors` (integers), its own id left out;
    equal scores go to the smaller id. Returns query, vector and score, exact in 64 bits."""
    width = queries.shape[1]
    q, v = queries.astype(np.float64), vectors.astype(np.float64)
    largest = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * width
    # Sums below 2^53 are exact in floating point, which is faster than whole numbers.
    exact_q, exact_v = (q, v) if largest < 1 << 53 else (queries, vectors)
    slack = 1e-9 * largest + 0.5
    levels = sorted({1, max(1, width // 8), max(1, width // 2)})
    coded = [(segment_statistics(q, s), segment_statistics(v, s)) for s in levels]
    out = []

    def threshold(bound: np.ndarray, own: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The k-th best exact score among each query's most promising vectors."""
        few = min(4 * k, len(columns))
        if few < k:
            return np.full(len(own), -np.inf)
        first = np.argpartition(-bound, few - 1, axis=1)[:, :few]
        scores = np.einsum("qd,qcd->qc", exact_q[own], exact_v[columns[first]]).astype(np.float64)
        scores[np.isneginf(np.take_along_axis(bound, first, 1))] = -np.inf
        return np.sort(scores, axis=1)[:, -k]

    for a in range(0, len(q), step := max(1, PAIRS_AT_ONCE * 8 // max(1, len(v)))):
        own = np.arange(a, min(a + step, len(q)))
        columns, left = np.arange(len(v)), query_ids[own][:, None] != ids[None, :]
        least = np.full(len(own), -np.inf)
        for coarse_q, coarse_v in coded:
            # A finer bound is taken only for vectors that some query still needs.
            needed = left.any(axis=0)
            columns, left = columns[needed], left[:, needed]
            bound = np.where(left, coarse_q[own] @ coarse_v[columns].T, -np.inf)
            least = np.maximum(least, threshold(bound, own, columns))
            left &= bound >= least[:, None] - slack
        row, column = np.nonzero(left)
        for b in range(0, len(row), PAIRS_AT_ONCE):
            r, c = own[row[b : b + PAIRS_AT_ONCE]], columns[column[b : b + PAIRS_AT_ONCE]]
            score = np.einsum("pd,pd->p", exact_q[r], exact_v[c])
            best = score >= least[r - a]
            out.append((r[best], c[best], score[best].astype(np.int64)))
    r, c, score = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((ids[c], -score, r))
    r, c, score = r[order], c[order], score[order]
    rank = np.arange(len(r)) - np.searchsorted(r, r)
    top = rank < k
    return query_ids[r[top]], ids[c[top]], score[top]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 8192) -> DataFrame:
    """The k highest inner products of each query among all vectors but its own id.

    Both inputs hold id and vector (array of whole numbers, long). Null vectors and vectors
    with a null take no part; a shorter vector counts as padded with zeros. Queries and vectors
    are cut into blocks of `block_rows`; each pair of blocks is one unit of work that returns at
    most k rows per query. Returns query_id, rank, vec_id and score, ties to the smaller id.
    """
    ok = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    clean = saved(vectors.where(ok).select(F.col("id").cast("long").alias("id"), "vector"), "search_vectors")
    asked = saved(queries.where(ok).select(F.col("id").cast("long").alias("id"), "vector"), "search_queries")
    width = clean.unionAll(asked).agg(F.max(F.size("vector"))).first()[0] or 1

    def blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        count = -(-rows.count() // block_rows) or 1

        def gather(table: pa.Table) -> pa.Table:
            values = np.zeros((len(table), width), np.int64)
            for i, v in enumerate(table.column("vector").to_pylist()):
                values[i, : len(v)] = v
            ids = table.column("id").to_numpy()
            return pa.table({name: table.column("block")[:1], f"{name}_ids": [ids.tobytes()], f"{name}_values": [values.tobytes()]})

        placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        return saved(placed.groupBy("block").applyInArrow(gather, f"{name} int, {name}_ids binary, {name}_values binary"), f"{name}_blocks"), count

    (left, lefts), (right, _) = blocks(asked, "q"), blocks(clean, "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["v_ids"], np.int64)
                found = best_matches(
                    query_ids, np.frombuffer(row["q_values"], np.int64).reshape(-1, width),
                    ids, np.frombuffer(row["v_values"], np.int64).reshape(-1, width), k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])

    every = right.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(lefts - 1))))
    found = every.join(left, "q").repartition("q", "v").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
