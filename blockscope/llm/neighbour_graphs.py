"""Approximate nearest vectors by cosine with hierarchical navigable small-world graphs.

Vectors are dealt to shards, and each shard gets a graph of its own, stored as flat neighbour arrays.  A vector is
linked to near ones that came before it, chosen so that no two lie in the same direction, and they link back.  The
first sixteenth of a shard's vectors, in random order, also form a sparser graph, the first sixteenth of those another
one, and so on.  A search starts in the sparsest and takes the best vectors found down to the next.  The shards'
answers are merged by their exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.common import stored
from blockscope.llm.sharded_search import build_shards, matrix, search_shards, usable_vectors

#: Links that a vector makes itself (it may hold twice as many), and the near ones they are chosen from.
LINKS, CHOICE = 16, 64
#: Vectors kept in view during a search of the full graph, and of a sparser one.
WIDTH, UPPER_WIDTH = 160, 8
LAYER_SHARE, SMALLEST_LAYER = 16, 64
BLOCK = 256
_FOUND = "query_id long, vec_id long, score double"


def evenly_scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which changes no cosine, so that squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _spread_out(unit: np.ndarray, base: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors ``near`` (nearest first, -1 for none) each of ``base``.

    One that is nearer to a vector already chosen than to the base is put last."""
    others = unit[near]
    to_base = np.where(near >= 0, np.einsum("bcd,bd->bc", others, base), -np.inf)
    between = others @ others.transpose(0, 2, 1)
    chosen, closest = np.zeros(near.shape, bool), np.full(near.shape, -np.inf, np.float32)
    for k in range(near.shape[1]):
        chosen[:, k] = (near[:, k] >= 0) & (closest[:, k] < to_base[:, k])
        closest = np.maximum(closest, np.where(chosen[:, k : k + 1], between[:, k], -np.inf))
    order = np.argsort(np.where(near >= 0, 1 - chosen, 2), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, order, axis=1)


def _linked(unit: np.ndarray) -> np.ndarray:
    """The neighbours of each vector, as an array with -1 where there are fewer."""
    own = np.full((len(unit), LINKS), -1, np.int32)
    for start in range(0, len(unit), BLOCK):
        end = min(len(unit), start + BLOCK)
        scores = unit[start:end] @ unit[:end].T
        scores[np.arange(end)[None, :] >= np.arange(start, end)[:, None]] = -np.inf
        near = np.argpartition(-scores, min(CHOICE, end) - 1, axis=1)[:, :CHOICE]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, axis=1), axis=1), axis=1)
        near[np.take_along_axis(scores, near, axis=1) == -np.inf] = -1
        found = _spread_out(unit, unit[start:end], near, LINKS)
        own[start:end, : found.shape[1]] = found
    one, other = np.repeat(np.arange(len(unit)), LINKS), own.ravel()
    one, other = one[other >= 0], other[other >= 0]
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    score = np.concatenate([np.einsum("nd,nd->n", unit[one[k : k + 65536]], unit[other[k : k + 65536]]) for k in range(0, len(one), 65536)] or [one])
    order = np.lexsort((-score, one))
    one, other = one[order], other[order]
    place = np.arange(len(one)) - np.searchsorted(one, one)
    near = np.full((len(unit), CHOICE), -1, np.int32)
    near[one[place < CHOICE], place[place < CHOICE]] = other[place < CHOICE]
    return np.concatenate([_spread_out(unit, unit[k : k + BLOCK], near[k : k + BLOCK], 2 * LINKS) for k in range(0, len(unit), BLOCK)])


class NeighbourGraph:
    """Distinct vectors with the ids that share each, and the neighbour array of every layer, the full one first."""

    def __init__(self, ids: list[list[int]], vectors: np.ndarray):
        order = np.random.default_rng(7).permutation(len(ids))
        self.ids, self.vectors = [ids[k] for k in order], vectors[order]
        self.layers, unit, size = [], self.unit(), len(ids)
        while not self.layers or size >= SMALLEST_LAYER:
            self.layers.append(_linked(unit[:size]))
            size //= LAYER_SHARE

    def unit(self) -> np.ndarray:
        return (self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)).astype(np.float32)

    def near(self, unit: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Numbers of the vectors found near each unit vector of ``asked``, -1 where there are fewer."""
        found = np.zeros((len(asked), 1), np.int64)
        for number in reversed(range(len(self.layers))):
            found = _walk(unit, self.layers[number], asked, found, UPPER_WIDTH if number else WIDTH)
        return found


def _walk(unit: np.ndarray, links: np.ndarray, asked: np.ndarray, start: np.ndarray, width: int, at_once: int = 4) -> np.ndarray:
    """Follow links from ``start`` to ever nearer vectors, for all of ``asked`` in step, keeping the best ``width``."""
    best = np.full((len(asked), width), -1)
    scores = np.full((len(asked), width), -np.inf, np.float32)
    fresh = np.zeros((len(asked), width), bool)
    seen = np.zeros((len(asked), len(links) + 1), bool)
    rows, new = np.arange(len(asked)), start
    while len(rows):
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows[:, None], new]] = -1
        seen[rows[:, None], new] = True
        own = np.where(new >= 0, np.einsum("bnd,bd->bn", unit[new], asked[rows]), -np.inf)
        every = [np.concatenate(pair, axis=1) for pair in ((best[rows], new), (scores[rows], own), (fresh[rows], new >= 0))]
        order = np.argsort(-every[1], axis=1, kind="stable")[:, :width]
        best[rows], scores[rows], fresh[rows] = (np.take_along_axis(values, order, axis=1) for values in every)
        rows = rows[fresh[rows].any(axis=1)]
        turn = np.argsort(~fresh[rows], axis=1, kind="stable")[:, :at_once]
        open_ = np.take_along_axis(fresh[rows], turn, axis=1)
        fresh[rows[:, None], turn] = False
        from_ = np.take_along_axis(best[rows], turn, axis=1)
        new = np.where(open_[:, :, None], links[from_], -1).reshape(len(rows), turn.shape[1] * links.shape[1])
    return best


def _index(table: pa.Table) -> NeighbourGraph:
    table = table.sort_by("first_id")
    return NeighbourGraph(table["vec_ids"].to_pylist(), evenly_scaled(matrix(table["embedding"])))


def _search(k: int):
    def search(graph: NeighbourGraph, queries: pa.RecordBatch) -> pa.RecordBatch:
        unit, vectors = graph.unit(), evenly_scaled(matrix(queries.column(1)))
        keys, sizes = queries.column(0).to_pylist(), np.linalg.norm(vectors, axis=1)
        lengths = np.linalg.norm(graph.vectors, axis=1)
        rows = []
        for start in range(0, len(keys), BLOCK):
            part = vectors[start : start + BLOCK]
            near = graph.near(unit, (part / sizes[start : start + BLOCK, None]).astype(np.float32))
            for key, vector, size, found in zip(keys[start:], part, sizes[start:], near, strict=False):
                found = found[found >= 0]
                scores = (graph.vectors[found] * vector).sum(axis=1) / (lengths[found] * size)
                first = np.argsort(-scores, kind="stable")[: k + 1]
                first = np.flatnonzero(scores >= scores[first[-1]])
                own = sorted((-scores[n], vec_id) for n in first for vec_id in graph.ids[found[n]] if vec_id != key)
                rows += [(key, vec_id, -score) for score, vec_id in own[:k]]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])

    return search


def nearest_by_cosine(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest found rows of ``embeddings`` (vec_id, embedding) for each row of ``queries``, by cosine.

    Returns query_id, rank from 1, vec_id and score, the exact cosine in double precision; ties go to the smaller
    vec_id.  The search is approximate: some of the nearest may be missed (see the tests for the share found).  A vector
    is not its own result, and only vectors of equal length are compared.  Vectors that are null, empty, zero, or hold a null or
    non-finite component take no part; rows that repeat a vec_id count once.  However many rows share one vector, only
    the ``k + 1`` smallest ids can be results, so no more of them are indexed.  Empty tables give an empty result.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        rows = usable_vectors(rows).where(F.exists("embedding", lambda x: x != 0))
        return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = prepared(embeddings).withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids"), F.min("vec_id").alias("first_id"))
    shards, count = build_shards(stored(distinct, "distinct-vectors"), "embedding", _index)
    asked = prepared(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    found = search_shards(shards, count, asked, "embedding", _search(k), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_cosine_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding of a folder, the five nearest others by cosine."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_cosine(embeddings, embeddings.where("vec_id % 50 = 0"))
