"""Packing documents into training sequences by patterns of lengths.

Only the histogram of piece lengths, one count for each possible length, decides how sequences are filled.  All
patterns of two lengths that fill a sequence exactly are listed, and a selection of those of three, so that the plan
stays small.  Non-negative least squares fits how often each should be used to match the histogram, and the rounded
counts are taken.  What remains is packed best-fit, again by
whole patterns.  Each piece then finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.common import bucket_count, documents, file_bytes, releasing, stored, vocabulary_file
from blockscope.llm.token_ids import forget_chunks, ids_of_texts

CAPACITY = 4096
END_ID = 1
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(vocabulary: bytes, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column(1))
            for key, ids in zip(batch.column(0).to_pylist(), ids_of_texts(texts, vocabulary, False), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        forget_chunks()

    return releasing(cut)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut documents of more than ``capacity`` tokens.  Each has an end id, so
    null and empty texts have one token."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_cut(file_bytes(vocabulary), capacity), _PIECES)


def fit_patterns(counts: np.ndarray, capacity: int, steps: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of two or three lengths that fill a sequence, each with its number of uses by least squares.

    Of three lengths, up to 24 evenly spaced second lengths are tried for each first one."""
    there = np.flatnonzero(counts)
    patterns = set()
    for a in there[there < capacity]:
        rest = capacity - a
        if counts[rest]:
            patterns.add(tuple(sorted((int(a), int(rest)))))
        room = there[there < rest]
        for b in room[np.linspace(0, len(room) - 1, 24).astype(int)] if len(room) else []:
            if counts[rest - b]:
                patterns.add(tuple(sorted((int(a), int(b), int(rest - b)))))
    if not patterns:
        return []
    chosen = sorted(patterns)
    lengths = np.array([length for p in chosen for length in p])
    owner = np.repeat(np.arange(len(chosen)), [len(p) for p in chosen])
    uses, wanted = np.zeros(len(chosen)), counts.astype(float)
    # Dividing by each pattern's own share of its lengths' patterns keeps the projected gradient steps stable.
    degree = np.maximum(np.bincount(lengths, minlength=len(counts)), 1)
    scale = 1 / np.bincount(owner, weights=3.0 * degree[lengths])
    for _ in range(steps):
        missing = wanted - np.bincount(lengths, weights=uses[owner], minlength=len(counts))
        uses = np.maximum(0, uses + 2 * scale * np.bincount(owner, weights=missing[lengths]))
    return [(p, int(n)) for p, n in zip(chosen, np.rint(uses), strict=True) if n >= 1]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """How the pieces of each length fill sequences.

    ``counts[n]`` pieces have length n.  Each row of the plan covers the pieces of one length from a rank on:
    ``each`` of them in a row share a sequence, starting with sequence ``first`` at ``offset``.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    rows, sequences = [], 0

    def use(pattern: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in zip(*np.unique(pattern, return_counts=True), strict=True):
            rows.append((length, taken[length], each, sequences, offset))
            taken[length] += each * times
            left[length] -= each * times
            offset += int(length * each)
        sequences += times

    def most(pattern: list[int]) -> int:
        return min(int(left[length] // each) for length, each in zip(*np.unique(pattern, return_counts=True), strict=True))

    for pattern, times in sorted(fit_patterns(left, capacity), key=lambda p: -p[0][-1]):
        if times := min(times, most(pattern)):
            use(pattern, times)
    while left.any():
        pattern, room, spare = [], capacity, left.copy()
        while room and len(fits := np.flatnonzero(spare[: room + 1])):
            length = int(fits[-1])
            number = min(int(spare[length]), room // length)
            pattern += [length] * number
            spare[length] -= number
            room -= number * length
        use(pattern, most(pattern))
    names = ("length", "rank", "each", "first", "offset")
    table = np.array(rows, np.int64).reshape(-1, 5)
    return dict(zip(names, table[np.lexsort((table[:, 1], table[:, 0]))].T, strict=True))


def _place(plan: dict[str, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.searchsorted(plan["length"], np.arange(plan["length"].max(initial=0) + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.empty(len(length), np.int64)
            for one in np.unique(length):
                own = length == one
                lo, hi = bounds[one], bounds[one + 1]
                row[own] = lo + np.searchsorted(plan["rank"][lo:hi], rank[own], "right") - 1
            number = rank - plan["rank"][row]
            sequence = plan["first"][row] + number // plan["each"][row]
            offset = plan["offset"][row] + number % plan["each"][row] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add to each of ``pieces`` the sequence that it goes to (sequence_id) and its place there (offset).

    Ranks within a length are made in two steps, within hash buckets and over the buckets' counts, so a length that
    most pieces share is no single task's work.
    """
    buckets = bucket_count(pieces)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    groups = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each possible length
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("own", F.row_number().over(own)).join(starts, ["length", "bucket"])
    names = [c.split()[0] for c in _PIECES.split(", ")]
    return ranked.select(*names, (F.col("before") + F.col("own") - 1).alias("rank")).mapInArrow(
        _place(plan_sequences(counts, capacity)), _PIECES + ", sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its sequence and offset.  Rows that repeat a doc_id are
    packed as separate documents; a null doc_id stays null."""
    return pack(stored(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), vocabulary_file("word_bpe_49k.json"))
