"""Exact nearest vectors by inner product with pairs of cover trees.

Vectors are packed into blocks, each with a cover tree: a node has a centre and the radius that covers its vectors, and
its children cover it with about half the radius.  Query blocks and candidate blocks are indexed alike.  A search goes
down both trees at once.  For a pair of nodes, the centres' product and the two radii bound every score between them;
where that bound lies below the worst k-th score of the query node's members, the pair is left out.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.common import bucket_count, stored
from blockscope.llm.sharded_search import LOWEST, Best, exact_type, kth_largest

BLOCK, LEAF, CHILDREN = 4096, 256, 16
#: Queries that are compared with a whole tree at once, and bytes of candidate trees that a task keeps.
TOGETHER = 512
TASK_BYTES = 16 << 20
_BLOCKS = "size int, number long, tree binary"
_SCORES = "query_id long, vec_id long, score long"


class CoverTree:
    """Vectors in the tree's order, with each node's range, centre, covering radius and children."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        order: list[np.ndarray] = []
        nodes: list[tuple[int, int, np.ndarray, float]] = []
        below: list[list[int]] = []
        waiting = [(np.arange(len(keys)), None)]
        size, exact = 0, vectors.astype(float)
        while waiting:
            rows, parent = waiting.pop()
            if parent is not None:
                below[parent].append(len(nodes))
            own = exact[rows]
            far = _distances(own, own[0])
            radius = float(far.max())
            nodes.append((size, size + len(rows), own[0], radius))
            below.append([])
            if len(rows) <= LEAF or radius == 0:
                order.append(rows)
                size += len(rows)
                continue
            owner, centres = np.zeros(len(rows), int), [0]
            while far.max() > radius / 2 and len(centres) < CHILDREN:
                centres.append(int(far.argmax()))
                away = _distances(own, own[centres[-1]])
                owner[away < far] = len(centres) - 1
                far = np.minimum(far, away)
            for k, first in enumerate(centres):
                part = rows[owner == k]
                waiting.append((np.concatenate([rows[first : first + 1], part[part != rows[first]]]), len(nodes) - 1))
        rows = np.concatenate(order)
        self.keys, self.vectors = keys[rows], vectors[rows]
        self.start, self.end, self.centre, self.radius = map(np.array, zip(*nodes, strict=True))
        self.length = np.sqrt((self.centre**2).sum(axis=1))
        self.children = np.array([len(own) for own in below])
        self.first = np.cumsum(self.children) - self.children
        self.child = np.array([node for own in below for node in own], int)

    def below(self, nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children of ``nodes``, and for each the entry of ``others`` that its parent had."""
        count = self.children[nodes]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return self.child[np.repeat(self.first[nodes], count) + place], np.repeat(others, count)

    def typed(self, kind: type) -> np.ndarray:
        """The vectors as ``kind``, converted once."""
        if self.vectors.dtype != kind:
            self.vectors = self.vectors.astype(kind)
        return self.vectors


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = vectors - centre
    return np.sqrt(np.einsum("ij,ij->i", away, away))


class Search:
    """The ``k`` best candidates so far of each query in a tree."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.best = queries, Best(len(queries.keys), k)

    def add(self, other: CoverTree) -> None:
        """Search a candidate tree: go down both trees level by level, then compare what is left of their leaves."""
        mine, worst = self.queries, self.best.scores[:, -1]
        kind = exact_type(mine.vectors, other.vectors)
        asked, offered = mine.typed(kind), other.typed(kind)
        floors = np.array([worst[start:end].min() for start, end in zip(mine.start, mine.end, strict=True)])
        q = c = np.zeros(1, int)
        pairs = [(q[:0], c[:0])]
        while len(q):
            near = self._bounds(other, q, c) >= floors[q]
            q, c = q[near], c[near]
            leaves = (mine.children[q] == 0) & (other.children[c] == 0)
            pairs.append((q[leaves], c[leaves]))
            q, c = q[~leaves], c[~leaves]
            split = (mine.children[q] > 0) & ((other.children[c] == 0) | (mine.radius[q] > other.radius[c]))
            (q1, c1), (c2, q2) = mine.below(q[split], c[split]), other.below(c[~split], q[~split])
            q, c = np.concatenate([q1, q2]), np.concatenate([c1, c2])
        q, c = map(np.concatenate, zip(*pairs, strict=True))
        if not len(q):
            return
        order = np.argsort(q, kind="stable")
        q, c = q[order], c[order]
        cuts, most = np.flatnonzero(np.diff(q, prepend=-1)), []
        for from_, to in zip(cuts, [*cuts[1:], len(q)], strict=True):
            rows, leaves = np.arange(mine.start[q[from_]], mine.end[q[from_]]), c[from_:to]
            if 2 * (other.end[leaves] - other.start[leaves]).sum() > len(other.keys):
                most.append(rows)  # cheaper to compare with the whole tree, together with others
            else:
                near = np.concatenate([np.arange(other.start[leaf], other.end[leaf]) for leaf in leaves])
                self._compare(rows, asked[rows], other.keys[near], offered[near])
        most = np.concatenate(most or [[]]).astype(int)
        for at in range(0, len(most), TOGETHER):
            rows = most[at : at + TOGETHER]
            self._compare(rows, asked[rows], other.keys, offered)

    def _bounds(self, other: CoverTree, q: np.ndarray, c: np.ndarray) -> np.ndarray:
        """The highest score that vectors of query nodes can have with those of candidate nodes."""
        mine = self.queries
        middle = np.einsum("ij,ij->i", mine.centre[q], other.centre[c])
        size = mine.length[q] * other.radius[c] + other.length[c] * mine.radius[q] + mine.radius[q] * other.radius[c]
        return middle + size + 1 + 1e-12 * (mine.length[q] * other.length[c] + size)

    def _compare(self, queries: np.ndarray, asked: np.ndarray, keys: np.ndarray, offered: np.ndarray) -> None:
        """Score some queries, given by their rows, with some candidates."""
        scores = asked @ offered.T
        least = self.best.scores[queries, -1]
        floor = least.astype(scores.dtype)
        if least.min() == LOWEST:
            floor = np.maximum(floor, kth_largest(scores[:, :1024], self.best.k + 1))  # one more, as a query can find itself
        hits = np.flatnonzero(scores >= floor[:, None])
        row, column = np.divmod(hits, len(keys))
        row, keys, scores = queries[row], keys[column], scores.ravel()[hits].astype(np.int64)
        others = keys != self.queries.keys[row]
        self.best.add(row[others], keys[others], scores[others])

    def result(self) -> pa.RecordBatch:
        row, column = np.nonzero(self.best.scores > LOWEST)
        columns = [self.queries.keys[row], self.best.found[row, column], self.best.scores[row, column]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _first_copies(keys: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows of the ``copies`` smallest keys of each vector."""
    seen: Counter[bytes] = Counter()
    kept = []
    for row in np.argsort(keys):
        vector = vectors[row].tobytes()
        seen[vector] += 1
        if seen[vector] <= copies:
            kept.append(row)
    return np.array(kept)


def _trees(copies: int | None = None):
    """Pack (vec_id, vector) rows into blocks of vectors of one length, each as a tree, with at most ``copies`` equal
    vectors."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def packed(size: int) -> pa.RecordBatch:
            rows = waiting.pop(size)
            keys, vectors = np.array([key for key, _ in rows], np.int64), np.stack([vector for _, vector in rows])
            if copies:
                kept = _first_copies(keys, vectors, copies)
                keys, vectors = keys[kept], vectors[kept]
            largest = max(-int(vectors.min()), int(vectors.max()))
            small = vectors.astype(np.int16 if largest < 2**15 else np.int32 if largest < 2**31 else np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.array([int(keys[0])], pa.int64()), pa.array([pickle.dumps(CoverTree(keys, small))], pa.binary())],
                names=["size", "number", "tree"],
            )

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                vector = vector.values.to_numpy(zero_copy_only=False)
                rows = waiting.setdefault(len(vector), [])
                rows.append((key, vector))
                if len(rows) == BLOCK:
                    yield packed(len(vector))
        for size in list(waiting):
            yield packed(size)

    return trees


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, candidates = None, []
        for batch in batches:
            for size, asks, tree in zip(*batch.columns, strict=True):
                if size.as_py() != length:
                    length, candidates = size.as_py(), []
                if not asks.as_py():
                    candidates.append(pickle.loads(tree.as_buffer()))
                elif candidates:
                    state = Search(pickle.loads(tree.as_buffer()), k)
                    for other in candidates:
                        state.add(other)
                    yield state.result()

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector of longs) with the highest inner product for each of ``queries``.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id, and a vector is not its own result.
    Vectors of other lengths than the query's are not compared with it.  Blocks of candidates are dealt to tasks.  Each
    task keeps its own ones, and every block of queries passes it once.
    """
    candidates = stored(vectors.mapInArrow(_trees(k + 1), _BLOCKS), "candidate-trees")
    asked = stored(queries.mapInArrow(_trees(), _BLOCKS), "query-trees")
    tasks = bucket_count(candidates, TASK_BYTES)
    dealt = candidates.select(F.pmod(F.xxhash64("number"), F.lit(tasks)).cast("int").alias("task"), "size", F.lit(False).alias("asks"), "tree")
    copied = asked.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "size", F.lit(True).alias("asks"), "tree")
    both = dealt.unionByName(copied).repartitionById(tasks, "task").select("size", "asks", "tree")
    found = both.sortWithinPartitions("size", "asks").mapInArrow(_search(k), _SCORES)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x).  Rows without a vec_id or a vector, and vectors with
    a null or non-finite component, are left out; rows that repeat a vec_id count once."""
    whole = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.where("vec_id IS NOT NULL").where(whole)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding of a folder, the five others with the highest inner product."""
    vectors = stored(whole_numbers(spark.read.parquet(f"{folder}/embeddings.parquet")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
