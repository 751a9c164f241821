"""Near-duplicate documents by b-bit MinHash.

Every document becomes the set of its word shingles, and 128 hash functions give 128 minima over the set.  Groups of
five minima form 25 band keys, which propose candidates; of all minima only the two lowest bits are kept, packed into
four longs.  Two documents agree in a field either because the minima are equal or by chance (one in four), so the
share of agreeing fields, corrected for chance, estimates their similarity with a few bit counts.  Candidates whose
estimate lies near or above the threshold are confirmed on the full sets.

No bucket is expanded into all its pairs.  Documents with equal sets first collapse into one representative.  Each
representative is then compared with the smallest id of its buckets only, and the links found so join it to a group.
Buckets that still hold several groups are then compared block by block for links between different groups, so none
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.common import ROW_KEY, documents, releasing, stored, with_row_keys, without_rows
from blockscope.llm.components import connected_components
from blockscope.llm.words import hashed_words, mix, windows
from blockscope.operators.relational import maybe_broadcast

HASHES, BAND_ROWS, BITS = 128, 5, 2
_BANDS = HASHES // BAND_ROWS
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_BAND_FACTORS = mix(np.arange(5001, 5001 + _BANDS * BAND_ROWS, dtype=np.uint64)).reshape(_BANDS, BAND_ROWS, 1)
#: How far below the threshold an estimate may lie for a candidate to be confirmed: over five standard errors.
SLACK = 0.22
#: Documents of one side that a task compares at once.
BLOCK = 2000
#: Pairs whose full sets a task holds at once.
CONFIRMED = 500
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, s0 long, s1 long, s2 long, s3 long"
_SIGNATURE = ["s0", "s1", "s2", "s3"]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: index of the first, the distinct shingle hashes of each text in ascending order, and
    the bounds of each text in them.  A text of fewer than ``size`` words has its whole word sequence as one."""
    for at, words, bounds, _, _ in hashed_words(texts, lower=True):
        counts = np.diff(bounds)
        whole = windows(words, size)
        room = np.maximum(counts - size + 1, 0)
        usable = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room) + np.arange(room.sum())
        found = np.split(whole[usable], np.cumsum(room)[:-1])
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            found[i] = windows(words[bounds[i] : bounds[i + 1]], counts[i]) ^ np.uint64(counts[i])
        for one in found:
            one.sort()
        values = np.concatenate(found)
        ends = np.cumsum([len(one) for one in found])
        fresh = np.ones(len(values), bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[np.concatenate([[0], ends[:-1]])[[len(one) > 0 for one in found]]] = True
        yield at, values[fresh], np.concatenate([[0], np.concatenate([[0], np.cumsum(fresh)])[ends]])


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for at, values, bounds in shingle_sets(batch.column(1), size):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                starts = bounds[:-1][full]
                minima = np.empty((HASHES, len(full)), np.uint32)
                sums = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    short = values.astype(np.uint32)
                    for k in range(HASHES):
                        minima[k] = np.minimum.reduceat(short * _FACTORS[k] + _OFFSETS[k], starts)
                    sums[0, full] = np.add.reduceat(mix(values), starts)
                    sums[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts)
                used = minima[: _BANDS * BAND_ROWS].astype(np.uint64).reshape(_BANDS, BAND_ROWS, -1)
                keys = mix((used * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))
                fields = (minima & np.uint32(3)).astype(np.uint64).reshape(4, 32, -1)
                packed = (fields << (2 * np.arange(32, dtype=np.uint64))[None, :, None]).sum(axis=1, dtype=np.uint64)
                signature = np.zeros((4, len(sizes)), np.uint64)
                signature[:, full] = packed
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * _BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(sizes)), pa.array(sizes.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(keys.T).view(np.int64).ravel())),
                     *(pa.array(s.view(np.int64)) for s in signature)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", *_SIGNATURE],
                )

    return releasing(sketch)


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity of two packed signatures (column prefixes): agreeing fields, less those that agree by chance."""
    differ = F.lit(0)
    for name in _SIGNATURE:
        bits = F.col(left + name).bitwiseXOR(F.col(right + name))
        field = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(field)
    chance = 1 / 2**BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, CONFIRMED) for batch in batches for at in range(0, len(batch), CONFIRMED)):
            sets = []
            for column in (2, 3):
                parts = list(shingle_sets(batch.column(column), size))
                sets.append([values[a:b] for _, values, ends in parts for a, b in zip(ends[:-1], ends[1:], strict=True)])
            linked = []
            for one, other in zip(*sets, strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return releasing(confirm)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids`` (doc_id), taken out of all texts in one pass and stored.

    The ids are stored first, so that the planner knows their size: where it allows a broadcast, no other text is
    shuffled to find them."""
    wanted = maybe_broadcast(stored(ids.distinct(), "wanted-texts"))
    return stored(texts.join(wanted, "doc_id", "left_semi"), "taken-texts")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    full = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return stored(full.mapInArrow(_confirm(size, percent), "a long, b long"), "near-links")


def _candidates(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose set sizes allow the similarity and whose signatures suggest it, with the estimate."""
    side = [F.col(c) for c in ("doc_id", "n_shingles", *_SIGNATURE)]
    left = sketches.select(*[c.alias("a" if k == 0 else f"a_{n}") for k, (c, n) in enumerate(zip(side, ("doc_id", "n_shingles", *_SIGNATURE), strict=True))])
    right = sketches.select(*[c.alias("b" if k == 0 else f"b_{n}") for k, (c, n) in enumerate(zip(side, ("doc_id", "n_shingles", *_SIGNATURE), strict=True))])
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
        .select("a", "b", estimated_similarity("a_", "b_").alias("estimate"))
        .where(F.col("estimate") >= percent / 100 - SLACK)
    )


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set on the left with each on the right, as products of incidence matrices."""
    values = [np.concatenate(sets) for sets in (left, right)]
    owners = [np.repeat(np.arange(len(sets)), [len(one) for one in sets]) for sets in (left, right)]
    common = np.intersect1d(*values)
    total = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(common), 1024):
        part, there = common[k : k + 1024], []
        for sets, value, owner in zip((left, right), values, owners, strict=True):
            at = np.minimum(np.searchsorted(part, value), len(part) - 1)
            hit = part[at] == value
            matrix = np.zeros((len(sets), len(part)), np.float32)
            matrix[owner[hit], at[hit]] = 1
            there.append(matrix)
        total += there[0] @ there[1].T
    return total


def _compare_blocks(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, first, where = np.unique(table["doc_id"].to_numpy(), return_index=True, return_inverse=True)
        texts = table["text"].take(pa.array(first)).combine_chunks()
        sets = [values[a:b] for _, values, ends in shingle_sets(texts, size) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes = np.array([len(one) for one in sets])
        unit, asked, group = (table[name].to_numpy() for name in ("unit", "asked", "group_id"))
        order = np.argsort(unit, kind="stable")
        found: dict[tuple[int, int], int] = {}
        for rows in np.split(order, np.flatnonzero(np.diff(unit[order])) + 1):
            ask, tell = rows[asked[rows]], rows[~asked[rows]]
            if not len(ask) or not len(tell):
                continue
            a, b = where[ask], where[tell]
            both = _overlaps([sets[k] for k in a], [sets[k] for k in b])
            linked = (100 * both >= percent * (sizes[a][:, None] + sizes[b] - both)) & (group[ask][:, None] != group[tell])
            for one, other in zip(*np.nonzero(linked), strict=True):
                found[int(ids[a[one]]), int(group[tell[other]])] = int(ids[b[other]])
        return pa.table({"a": pa.array([k[0] for k in found], pa.int64()), "b": pa.array(list(found.values()), pa.int64())})

    return run


def _links_across(members: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents that share a bucket (band, doc_id) but not yet a group, one for each document and group.

    In such a bucket the documents outside its largest group are compared with all others on their full sets.  Both
    sides are dealt out in blocks of about BLOCK documents, and a task gets a pair of blocks; pairs of documents are
    never rows.
    """
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("group_id")
    )
    mixed = (
        placed.groupBy("band", "group_id").agg(F.count("*").alias("n"))
        .groupBy("band").agg(F.max_by("group_id", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
        .where("n > most")
        .select("band", "main", F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("asking"), F.ceil(F.col("n") / BLOCK).alias("telling"))
    )
    placed = stored(placed.join(mixed, "band"), "mixed-bands")

    def dealt(rows: DataFrame, asked: bool, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own)).alias(own)
        pairs = rows.select("band", "doc_id", "group_id", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))
        return pairs.select("doc_id", "group_id", F.lit(asked).alias("asked"), F.xxhash64("band", "asking", "telling").alias("unit"))

    rows = dealt(placed.where("group_id <> main"), True, "asking", "telling").unionByName(dealt(placed, False, "telling", "asking"))
    task = F.pmod("unit", F.lit(placed.count() // BLOCK + 1))
    compared = rows.join(_texts_of(placed.select("doc_id"), texts), "doc_id").groupBy(task).applyInArrow(_compare_blocks(size, percent), "a long, b long")
    return stored(compared, "bridges")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with the group of near-duplicates that it belongs to.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of ``shingle_words``-word
    shingles (A-Z lower-cased); groups follow chains of links.  Returns doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether it is this document).  Null and wordless texts have an empty set and are
    linked with nothing.  Rows without a doc_id can't be linked; they stay, without a component.  Rows that repeat a
    doc_id count as one document.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches(shingle_words), _SKETCH), "sketches")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "classes")
    distinct = stored(full.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "distinct-sketches")
    texts = docs.where("doc_id IS NOT NULL")

    members = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    members = stored(members.join(shared, "band").select("band", "doc_id", "b"), "shared-bands")
    tried = members.where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    best = stored(_candidates(tried, distinct, percent).groupBy("a").agg(F.max_by("b", "estimate").alias("b")), "candidates")
    compared = best.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = _linked(best, _texts_of(compared, texts), shingle_words, percent)
    groups = stored(connected_components(links), "near-groups")

    more = _links_across(members, groups, texts, shingle_words, percent)
    bridges = (
        more.join(groups.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
        .join(groups.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left")
        .select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b"))
    )
    merged = connected_components(bridges)
    final = (
        classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("node"))
        .join(merged, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.join(final, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, with all columns.

    Every row is a document of its own here, also where rows share a doc_id or have none.  The smallest doc_id of a
    group stays (a null id last).
    """
    rows = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), shingle_words, percent)
    placed = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(rows.select(ROW_KEY, "doc_id"), ROW_KEY)
    placed = stored(placed, "near-components")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW_KEY)).alias("first")
    kept = placed.groupBy("component_id").agg(first).select(f"first.{ROW_KEY}")
    return without_rows(rows, placed.join(kept, ROW_KEY, "left_anti"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents of a folder, on four-word shingles."""
    return near_duplicates(documents(spark, folder), shingle_words=4)
