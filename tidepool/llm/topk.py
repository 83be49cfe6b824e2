"""Exact top-k by inner product, with candidates ruled out by a pivot table.

The distances of every vector to a fixed set of pivots are computed once, and
vectors are stored in blocks by the pivot that they are nearest to.  A block knows,
for each small group of its vectors, the range of their distances to every pivot
and their greatest length.  By the triangle inequality a query is at least as far
from a group as its own distance to a pivot is outside of the group's range; the
pivot that says most bounds the inner products with the whole group from above.
Groups are evaluated in the order of that bound, and a query takes part until its
k-th best score is above every bound that is left.

Components are turned into whole numbers first, so that scores and ties are
exact (as long as they stay below 2^53).  Null vectors, and vectors with null or
non-finite components, take no part.  A shorter vector counts as if filled with
zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import materialize

#: Pivots, vectors that are bounded together, and groups that are evaluated together.
PIVOTS = 32
GROUP_ROWS = 32
STEP_GROUPS = 16
#: Vectors packed into one row.
BLOCK_ROWS = 2048


def whole_vectors(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """(id, v) with components floor(scale * x), without vectors that aren't finite numbers throughout."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return (vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite))
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _widen(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m


def _distances(m: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(m.shape[1], pivots.shape[1])
    m, pivots = _widen(m, width), _widen(pivots, width)
    return np.sqrt(np.maximum(0, (m ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * m @ pivots.T))


def pack(vectors: DataFrame, pivots: np.ndarray, rows: int) -> DataFrame:
    """Blocks (ids, vectors, distances) of at most ``rows`` vectors, of which those near the same pivot are together."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = _distances(_matrix(batch["v"]), pivots)
            yield batch.assign(pivot=apart.argmin(1), apart=apart.min(1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                some = batch.iloc[start:start + rows]
                m = _matrix(some["v"])
                yield pd.DataFrame({"ids": [some["id"].to_numpy(np.int64).tobytes()], "vectors": [m.tobytes()],
                                    "distances": [_distances(m, pivots).tobytes()]})

    placed = vectors.select("id", "v").mapInPandas(nearest, "id long, v array<double>, pivot int, apart double")
    return (placed.repartitionByRange("pivot", "apart", "id").sortWithinPartitions("pivot", "apart", "id")
            .select("id", "v").mapInPandas(run, "ids binary, vectors binary, distances binary"))


class _Best:
    """The k best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, k: int):
        self.ids, self.vectors, self.distances, self.k = ids, vectors, distances, k
        self.squares = (vectors ** 2).sum(1)
        self.least = np.full(len(ids), -np.inf)
        self.query, self.who, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def bounds(self, squares: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with each group of candidates."""
        starts = np.arange(0, len(squares), GROUP_ROWS)
        low, high, longest = np.minimum.reduceat(distances, starts), np.maximum.reduceat(distances, starts), np.maximum.reduceat(squares, starts)
        apart = np.zeros((len(self.ids), len(starts)))
        for own, lower, upper in zip(self.distances.T, low.T, high.T):
            np.maximum(apart, np.maximum(lower - own[:, None], own[:, None] - upper), out=apart)
        together = self.squares[:, None] + longest
        return (together - apart ** 2) / 2 + 1e-9 * together + 1e-3         # distances are rounded, scores are not

    def meet(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        width = max(vectors.shape[1], self.vectors.shape[1])
        own, vectors = _widen(self.vectors, width), _widen(vectors, width)
        bounds = self.bounds((vectors ** 2).sum(1), distances)
        order = np.argsort(-bounds.max(0), kind="stable")
        for start in range(0, len(order), STEP_GROUPS):
            if (bounds[:, order[start:]].max(1) < self.least).all():
                break
            groups = order[start:start + STEP_GROUPS]
            some = (groups[:, None] * GROUP_ROWS + np.arange(GROUP_ROWS)).ravel()
            some, asking = some[some < len(ids)], np.flatnonzero(bounds[:, groups].max(1) >= self.least)
            scores = own[asking] @ vectors[some].T
            row, column = np.nonzero(scores >= self.least[asking][:, None])
            query, who = asking[row], ids[some[column]]
            other = who != self.ids[query]
            self._keep(query[other], who[other], scores[row, column][other])

    def _keep(self, query: np.ndarray, who: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, who, score = np.append(self.query, query), np.append(self.who, who), np.append(self.score, score)
        order = np.lexsort((who, -score, query))
        query, who, score = query[order], who[order], score[order]
        first = np.searchsorted(query, np.arange(len(self.ids)))
        rank = np.arange(len(query)) - first[query]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        kept = rank < self.k
        self.query, self.who, self.score = query[kept], who[kept], score[kept]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.ids[self.query], "vec_id": self.who, "score": self.score.astype(np.int64)})


def _unpacked(ids: bytes, *parts: bytes) -> tuple[np.ndarray, ...]:
    found = np.frombuffer(ids, np.int64)
    return found, *(np.frombuffer(part, np.float64).reshape(len(found), -1) for part in parts)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with other ids.

    Both frames have (id, v).  Ties go to the smaller id.  Blocks are stored, and
    every block of queries meets every block of candidates; a task keeps a query
    block's best while candidate blocks pass, so it gives k rows per query at most.
    """
    spark = candidates.sparkSession
    drawn = candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    pivots = _matrix(drawn["v"]) if len(drawn) else np.zeros((1, 1))
    asked = materialize(spark, pack(queries, pivots, query_rows).toDF("q_ids", "q_vectors", "q_distances"), "query-blocks")
    blocks = materialize(spark, pack(candidates, pivots, BLOCK_ROWS), "vector-blocks")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, best = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.q_ids != key:
                    if best:
                        yield best.rows()
                    key, best = row.q_ids, _Best(*_unpacked(row.q_ids, row.q_vectors, row.q_distances), k)
                best.meet(*_unpacked(row.ids, row.vectors, row.distances))
        if best:
            yield best.rows()

    found = asked.crossJoin(blocks).mapInPandas(run, "query_id long, vec_id long, score long")       # of blocks, not of rows
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
