"""Exact search for the vectors with the highest inner product.

Vectors lie in vertical layout, one row per dimension. A query adds up its
products one block of dimensions at a time; what the remaining dimensions can
still add is bounded by the lengths of the remaining parts. Candidates that can
no longer reach the k best are dropped after each block, and the survivors are
moved together before the next one. The k best found so far also count when a
task goes on to its next vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etabflow.llm.rows import settled

#: Dimensions added up between two rounds of dropping candidates.
DIMENSION_BLOCK = 16
#: Vectors, and queries, that travel together. Every block of vectors gets a copy
#: of every query, so larger blocks mean fewer copies.
CANDIDATE_BLOCK, QUERY_BLOCK = 32_768, 1024
#: Vectors searched in one step of a task.
STEP = 4096


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows of 64-bit integers; short ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class VerticalBlock:
    """Candidates stored by dimension, with the length of what remains of each
    vector after every block of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int, exact_floats: bool):
        order = np.argsort(ids, kind="stable")
        padded = np.zeros((len(ids), dimensions), np.int64)
        padded[:, : vectors.shape[1]] = vectors[order]
        self._ids = ids[order]
        self._columns = np.ascontiguousarray(padded.T.astype(np.float64 if exact_floats else np.int64))
        self._cuts = [*range(0, dimensions, DIMENSION_BLOCK), dimensions]
        self._left = [np.linalg.norm(self._columns[cut:].astype(float), axis=0) for cut in self._cuts[1:]]

    def best(self, query_id: int, query: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best among ``known`` ones and the candidates
        other than ``query_id``; the smaller id wins a tie."""
        to_beat = known[1].min() if len(known[1]) >= k else -np.inf
        alive = np.flatnonzero(self._ids != query_id)
        query = query.astype(self._columns.dtype)
        scores = np.zeros(len(alive), self._columns.dtype)
        for start, stop, left in zip(self._cuts, self._cuts[1:], self._left):
            scores += query[start:stop] @ self._columns[start:stop, alive]
            # Rounding must never drop a candidate that could tie.
            reach = left[alive] * np.linalg.norm(query[stop:].astype(float)) * (1 + 1e-9)
            surely = to_beat
            if len(alive) > k:
                surely = max(surely, np.partition(scores - reach, len(alive) - k)[len(alive) - k])
            if surely == -np.inf:
                continue
            stays = scores + reach >= surely - 1e-9 * abs(surely)
            alive, scores = alive[stays], scores[stays]
        ids = np.concatenate([known[0], self._ids[alive]])
        scores = np.concatenate([known[1], scores.astype(np.int64)])
        top = np.lexsort((ids, -scores))[:k]
        return ids[top], scores[top]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = {side: batch[side][row].values for side in ("candidates", "queries")}
                ids = {side: rows.field("id").to_numpy() for side, rows in pack.items()}
                vectors = {side: _matrix(rows.field("vector")) for side, rows in pack.items()}
                dimensions = max(v.shape[1] for v in vectors.values())
                largest = [float(np.abs(v).max(initial=0)) for v in vectors.values()]
                exact_floats = largest[0] * largest[1] * dimensions < 2**53
                queries = np.pad(vectors["queries"], ((0, 0), (0, dimensions - vectors["queries"].shape[1])))
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
                for start in range(0, len(ids["candidates"]), STEP):
                    step = slice(start, start + STEP)
                    block = VerticalBlock(ids["candidates"][step], vectors["candidates"][step], dimensions, exact_floats)
                    found = [block.best(i, q, k, known) for i, q, known in zip(ids["queries"], queries, found)]
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(ids["queries"], [len(f[0]) for f in found]),
                        "vec_id": np.concatenate([f[0] for f in found]),
                        "score": np.concatenate([f[1] for f in found]),
                    }
                )

    return run


def _packed(vectors: DataFrame, per_block: int, name: str) -> tuple[DataFrame, int]:
    """Vectors collected in blocks of about ``per_block``, and their number."""
    blocks = vectors.count() // per_block + 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    return vectors.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias(name)), blocks


def highest_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The k best partners of each query among all vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x). ``is_query`` tells queries by their ``vec_id``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a query
    is never its own partner, the smaller vec_id wins a tie, and all partners
    are returned if there are fewer than k.

    Vectors that are null or hold a null or non-finite component, and those
    without a vec_id, take no part. Of rows that share a vec_id the smallest
    vector counts. Missing components of shorter vectors count as 0. An empty
    table gives an empty result.
    """
    embedding = F.col("embedding")
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = settled(
        vectors.where(F.col("vec_id").isNotNull() & embedding.isNotNull() & finite)
        .groupBy(F.col("vec_id").alias("id"))
        .agg(F.min(whole).alias("vector"))
    )
    candidates, blocks = _packed(usable, CANDIDATE_BLOCK, "candidates")
    queries, _ = _packed(usable.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id"), QUERY_BLOCK, "queries")
    # Every block of queries visits every block of candidates.
    visits = queries.select("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = candidates.join(visits, "block").select("candidates", "queries").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
