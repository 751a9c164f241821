"""Searching an index that is split into shards: every query visits every shard, and the shards' answers are merged."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.common import bucket_count, stored

SHARD_BYTES = 8 << 20
LOWEST = np.iinfo(np.int64).min


def comparable(embeddings: DataFrame) -> DataFrame:
    """The rows of ``embeddings`` that can be compared, with vec_id as a long.

    Rows without a vec_id or an embedding, empty vectors, and those with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite
    return embeddings.where(whole).withColumn("vec_id", F.col("vec_id").cast("long"))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """The :func:`comparable` rows, with ``embedding`` as doubles."""
    return comparable(embeddings).withColumn("embedding", F.col("embedding").cast("array<double>"))


def narrowed(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the lists of longs in ``column`` as the smallest type that holds all of them, as every shard gets a
    copy of each query."""
    low, high = rows.agg(F.min(F.array_min(column)), F.max(F.array_max(column))).first()
    most = max(-(low or 0), high or 0)
    return rows.withColumn(column, F.col(column).cast(f"array<{'short' if most < 2**15 else 'int' if most < 2**31 else 'long'}>"))


def exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest type in which all inner products of two matrices of whole numbers are exact."""
    largest = [max(-int(side.min(initial=0)), int(side.max(initial=0)), 1) for side in (left, right)]
    size = largest[0] * largest[1] * left.shape[1]
    return np.float32 if size < 2**23 else np.float64 if size < 2**52 else np.int64


class Best:
    """The ``k`` best (score, id) so far of each of ``count`` searches; ties go to the smaller id."""

    def __init__(self, count: int, k: int):
        self.k = k
        self.scores = np.full((count, k), LOWEST)
        self.found = np.full((count, k), np.iinfo(np.int64).max)

    def add(self, row: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates, each for the search ``row``."""
        touched = np.unique(row)
        row = np.concatenate([row, np.repeat(touched, self.k)])
        keys = np.concatenate([keys, self.found[touched].ravel()])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        order = np.lexsort((keys, ~scores, row))
        first = np.searchsorted(row[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.found[touched] = scores[best], keys[best]


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest score of each row, the smallest one where there are fewer."""
    at = max(scores.shape[1] - k, 0)
    return np.partition(scores, at, axis=1)[:, at]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_shards(rows: DataFrame, vector: str, build: Callable[[pa.Table], object], shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """Deal ``rows`` to shards of a few MB by the hash of ``vector`` and store what ``build`` makes of each.

    Returns (size, shard, index) and the number of shards; vectors of different lengths lie in different indexes.
    """
    count = bucket_count(rows, shard_bytes)

    def run(table: pa.Table) -> pa.Table:
        head = [pa.array([table[name][0].as_py()], pa.int32()) for name in ("size", "shard")]
        return pa.table([*head, pa.array([pickle.dumps(build(table))], pa.binary())], names=["size", "shard", "index"])

    dealt = rows.withColumns({"size": F.size(vector), "shard": F.pmod(F.xxhash64(vector), F.lit(count)).cast("int")})
    return stored(dealt.groupBy("size", "shard").applyInArrow(run, "size int, shard int, index binary"), "shards"), count


def search_shards(
    shards: DataFrame, count: int, queries: DataFrame, vector: str, search: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """What ``search`` finds for every row of ``queries`` in every shard whose vectors have the length of the query's.

    A task reads one index and then streams the queries past it, so its memory doesn't grow with their number.
    """
    names = queries.columns
    asked = queries.select(F.size(vector).alias("size"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("shard"), F.lit(None).cast("binary").alias("index"), *names)
    both = shards.unionByName(asked, allowMissingColumns=True).select("size", "shard", "index", *names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = index = None
        for batch in batches:
            where = np.stack([batch.column(k).to_numpy() for k in (0, 1)], axis=1)
            starts = np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([0, *starts], [*starts, len(where)], strict=True):
                if start in starts:
                    place, index, start = where[start], pickle.loads(batch.column(2)[int(start)].as_py()), start + 1
                own = (where[start:end] == place).all(axis=1) if index is not None else np.zeros(end - start, bool)
                if own.any():
                    yield search(index, batch.slice(start, end - start).filter(pa.array(own)).select(names))

    return both.repartitionById(count, "shard").sortWithinPartitions("size", "shard", F.col("index").isNull()).mapInArrow(run, schema)
