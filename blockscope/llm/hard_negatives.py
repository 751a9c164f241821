"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Whole-number vectors are packed into R-trees, one for each shard, by sort-tile-recursive packing: sorted by label, then
cut into tiles by the coordinates that vary most.  A node's bounding box gives, for each coordinate, an interval of its
product with the anchor's, and their sums bound all scores in the box.  Anchors go down a tree together and meet its
leaves with the highest bounds first.  A box is left out when its scores lie outside the wanted window, strictly below
the worst kept score, or when its labels can't match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.llm.common import stored
from blockscope.llm.sharded_search import LOWEST, Best, build_shards, comparable, exact_type, kth_largest, matrix, narrowed, search_shards

LEAF, FANOUT, TILED = 128, 16, 3
#: Anchors that are searched together, and leaves compared with them at once: few at first, to know what can be left out.
TOGETHER, FIRST_LEAVES, LEAVES = 256, 8, 32
SHARD_BYTES = 16 << 20
HIGHEST = np.iinfo(np.int64).max
_FOUND = "anchor_id long, number int, vec_id long, score long"


def _tiles(values: np.ndarray, rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
    """Cut ``rows`` into leaves: sorted by the first axis and sliced, each slice then by the next one."""
    if len(rows) <= LEAF:
        return [rows]
    rows = rows[np.argsort(values[rows, axes[0]], kind="stable")]
    leaves = -(-len(rows) // LEAF)
    slices = leaves if len(axes) == 1 else int(np.ceil(leaves ** (1 / len(axes))))
    parts = np.array_split(rows, slices)
    return parts if len(axes) == 1 else [leaf for part in parts for leaf in _tiles(values, part, axes[1:])]


class BoxTree:
    """Vectors by leaf, and for each node its box, its range of labels, and its children or (in a leaf) its rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        axes = np.argsort(-vectors.std(axis=0, dtype=np.float32), kind="stable")[:TILED].tolist()
        order = np.lexsort((ids, labels))
        groups, start = [], 0
        for end in [*(np.flatnonzero(np.diff(labels[order])) + 1), len(order)]:
            if end - start >= LEAF or end == len(order):
                groups.append(order[start:end])
                start = end
        leaves = [leaf for group in groups for leaf in _tiles(vectors, group, axes)]
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        ends = np.cumsum([len(leaf) for leaf in leaves])
        starts = ends - [len(leaf) for leaf in leaves]
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        first, last = np.minimum.reduceat(self.labels, starts), np.maximum.reduceat(self.labels, starts)
        levels, self.leaves, below = [(low, high, first, last, starts, ends)], len(leaves), 0
        while len(levels[-1][0]) > 1:
            low, high, first, last = levels[-1][:4]
            cuts = np.arange(0, len(low), FANOUT)
            levels.append((
                np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.minimum.reduceat(first, cuts),
                np.maximum.reduceat(last, cuts), below + cuts, below + np.minimum(cuts + FANOUT, len(low)),
            ))
            below += len(low)
        self.low, self.high, self.first, self.last, self.start, self.end = (np.concatenate(part) for part in zip(*levels, strict=True))

    def typed(self, kind: type) -> np.ndarray:
        """The vectors as ``kind``, converted once."""
        if self.vectors.dtype != kind:
            self.vectors = self.vectors.astype(kind)
        return self.vectors

    def bounds(self, asked: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest product that each vector of ``asked`` can have in each node's box."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        low, high = self.low[nodes].T.astype(asked.dtype), self.high[nodes].T.astype(asked.dtype)
        return up @ low + down @ high, up @ high + down @ low


def _best_first(
    tree: BoxTree, vectors: np.ndarray, asked: np.ndarray, labels: np.ndarray, keys: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int
) -> Best:
    """The ``k`` best rows of each anchor's label, or of the others, for each of its windows of scores.

    ``low`` and ``high`` have a row for each anchor and a column for each window.  Anchors go down the tree together."""
    count, windows = low.shape
    best = Best(count * windows, k)
    floors = low.copy()

    def wanted(nodes: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        first, last, own = tree.first[nodes], tree.last[nodes], labels[:, None]
        fits = (first <= own) & (own <= last) if same else (first != own) | (last != own)
        return fits & (most >= floors.min(axis=1)[:, None]) & (least <= high.max(axis=1)[:, None])

    nodes = np.array([len(tree.start) - 1])
    while True:
        least, most = tree.bounds(asked, nodes)
        fits = wanted(nodes, least, most)
        there = fits.any(axis=0)
        nodes, least, most, fits = nodes[there], least[:, there], most[:, there], fits[:, there]
        if not len(nodes) or nodes[0] < tree.leaves:
            break
        nodes = np.concatenate([np.arange(tree.start[node], tree.end[node]) for node in nodes])
    order = np.argsort(-np.where(fits, most, most.min(initial=0)).max(axis=0, initial=LOWEST), kind="stable")
    start, step = 0, FIRST_LEAVES
    while start < len(order):
        part = order[start : start + step]
        start, step = start + step, LEAVES
        part = part[wanted(nodes[part], least[:, part], most[:, part]).any(axis=0)]
        if not len(part):
            continue
        rows = np.concatenate([np.arange(tree.start[node], tree.end[node]) for node in nodes[part]])
        scores = asked @ vectors[rows].T
        floor = floors.min(axis=1)
        if same and floor.min() == LOWEST:
            usable = (tree.labels[rows] == labels[:, None]) & (tree.ids[rows] != keys[:, None])
            floor = np.maximum(floor, kth_largest(np.where(usable, scores, LOWEST), k).astype(np.int64))
        hits = np.flatnonzero(scores >= floor.astype(scores.dtype)[:, None])
        row, column = np.divmod(hits, len(rows))
        found, ids = scores.ravel()[hits].astype(np.int64), tree.ids[rows[column]]
        fits = (tree.labels[rows[column]] == labels[row]) == same
        if same:
            fits &= ids != keys[row]
        hit, window = np.nonzero(fits[:, None] & (found[:, None] >= floors[row]) & (found[:, None] <= high[row]))
        best.add(row[hit] * windows + window, ids[hit], found[hit])
        floors = np.maximum(low, best.scores[:, -1].reshape(count, windows))
    return best


def _index(table: pa.Table) -> BoxTree:
    return BoxTree(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"]))


def _windows(positives: list[list[int]], percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the negatives' scores for each positive's; places without a positive, or with one whose
    bounds exclude each other, get an empty window."""
    low = np.full((len(positives), max(map(len, positives))), HIGHEST)
    high = np.full(low.shape, LOWEST)
    for row, scores in enumerate(positives):
        for window, score in enumerate(scores):
            least, most = -(-percent[0] * score // 100), percent[1] * score // 100
            if least <= most:
                low[row, window], high[row, window] = least, most
    return low, high


def _search(k: int, same: bool, percent: tuple[int, int] | None):
    """Search for the positives of anchors, or for the negatives within ``percent`` of each positive's score."""

    def search(tree: BoxTree, anchors: pa.RecordBatch) -> pa.RecordBatch:
        asked = matrix(anchors.column(2))
        kind = exact_type(asked, tree.vectors)
        asked, vectors = asked.astype(kind), tree.typed(kind)
        keys, labels = anchors.column(0).to_numpy(), anchors.column(1).to_numpy()
        if percent:
            low, high = _windows(anchors.column(3).to_pylist(), percent)
        else:
            low, high = np.full((len(keys), 1), LOWEST), np.full((len(keys), 1), HIGHEST)
        order, columns = np.argsort(labels, kind="stable"), []
        for start in range(0, len(keys), TOGETHER):
            own = order[start : start + TOGETHER]
            best = _best_first(tree, vectors, asked[own], labels[own], keys[own], same, low[own], high[own], k)
            slot, place = np.nonzero(best.scores > LOWEST)
            anchor, number = np.divmod(slot, low.shape[1])
            columns.append((keys[own][anchor], number, best.found[slot, place], best.scores[slot, place]))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c), t) for c, t in zip(zip(*columns, strict=True), types, strict=True)], names=["anchor_id", "number", "vec_id", "score"]
        )

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` (vec_id, embedding, label) whose vec_id is in ``anchors``.

    Scores are inner products of the vectors with every component x as floor(``scale`` * x); higher ones come first,
    ties by the smaller vec_id.  An anchor's positives are its best ``positives`` other rows of the same label.  For each,
    the best ``negatives`` rows of other labels are returned whose score lies within ``percent`` of the positive's:
    anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.

    Rows without a vec_id or label, and vectors that are null, empty, or hold a null or non-finite component take no
    part; rows that repeat a vec_id count once, and only vectors of equal length are compared.  However many rows share a
    vector and label, only the smallest ids can be results, so no more of them are indexed.  Empty tables give an empty
    result, and scores must fit a long.
    """
    usable = comparable(embeddings).where(F.col("label").isNotNull())
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = stored(
        usable.select("vec_id", F.col("row.label").cast("long").alias("label"), F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")),
        "labelled-vectors",
    )
    rows = narrowed(rows, "vector")
    place = F.row_number().over(Window.partitionBy("vector", "label").orderBy("vec_id"))
    few = rows.withColumn("place", place).where(F.col("place") <= max(positives + 1, negatives)).drop("place")
    shards, count = build_shards(stored(few, "distinct-labelled-vectors"), "vector", _index, SHARD_BYTES)

    asked = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    near = stored(_ranked(search_shards(shards, count, asked, "vector", _search(positives, True, None), _FOUND), positives), "positives")
    by_rank = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    windows = asked.join(by_rank, "anchor_id").select("anchor_id", "label", "vector", F.col("positives.score").alias("scores"))
    found = _ranked(search_shards(shards, count, windows, "vector", _search(negatives, False, percent), _FOUND), negatives)
    own = near.select("anchor_id", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(own, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
