"""Byte-level BPE encoding and decoding with segment trees.

For every piece of text a segment tree over its byte positions holds the rank of the pair that starts at each
position.  Its root is the lowest rank, the leftmost one on ties.  A merge joins the two tokens, takes the right one
out, and updates the three leaves it touched on their paths to the root.  The trees of many pieces of like length are
the rows of one array, so a step merges once in each of them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.common import documents, file_bytes, vocabulary_file
from blockscope.llm.token_ids import REMEMBERED, spaced_chunks

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 60
CELLS = 1 << 20
_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
_CODECS: dict[int, BytePairs] = {}


class BytePairs:
    """Encoder and decoder for a rank file: lines of a token in base64 and its rank."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (self.ranks[token[:k]] << 32) | self.ranks[token[k:]]: rank
            for token, rank in self.ranks.items() for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int64)
        self.find = regex.compile(pattern).findall
        self.memory: dict[str, list[int]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Merge pieces of up to ``width`` bytes, a power of two, one tree per row."""
        rows, sizes = len(pieces), np.array([len(piece) for piece in pieces])
        flat = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(rows, width)
        place = np.arange(width)
        live = place < sizes[:, None]
        token = self.bytes[flat]
        after = np.tile(place + 1, (rows, 1))
        before = np.tile(place - 1, (rows, 1))
        tree = np.full((rows, 2 * width), NONE)
        ranks = self._rank(token[:, :-1], token[:, 1:])
        tree[:, width : 2 * width - 1] = np.where(live[:, 1:] & (ranks < NONE), ranks * width + place[:-1], NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(rows, -1, 2).min(axis=2)
            level //= 2

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[row, node] = value
            while node[0] > 1:
                node = node // 2
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        def pair(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rank = self._rank(token[row, left], token[row, right])
            return np.where(rank < NONE, rank * width + left, NONE)

        while len(row := np.flatnonzero(tree[:, 1] < NONE)):
            at, rank = tree[row, 1] % width, tree[row, 1] // width
            gone = after[row, at]
            then = after[row, gone]
            token[row, at], live[row, gone], after[row, at] = rank, False, then
            put(row, gone, np.full(len(row), NONE))
            on = then < sizes[row]
            before[row[on], then[on]] = at[on]
            value = np.full(len(row), NONE)
            value[on] = pair(row[on], at[on], then[on])
            put(row, at, value)
            if (back := at > 0).any():
                left = before[row[back], at[back]]
                put(row[back], left, pair(row[back], left, at[back]))
        found = token[live].tolist()
        ends = np.cumsum(live.sum(axis=1)).tolist()
        return [found[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of each piece; a piece that is a token itself needs no merging."""
        done = {piece: [self.ranks[piece]] for piece in pieces if piece in self.ranks}
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece and piece not in done:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, CELLS // width)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                done.update(zip(part, self._merge(part, width), strict=True))
        return done

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text.  Chunks of text seen before by this worker are not encoded again."""
        cut = [spaced_chunks(text) for text in texts]
        missing = set(chain.from_iterable(cut)).difference(self.memory)
        if len(self.memory) + len(missing) > REMEMBERED:
            self.memory.clear()
            missing = set(chain.from_iterable(cut))
        split = {chunk: [piece.encode() for piece in self.find(chunk)] for chunk in missing}
        ids = self.encode_pieces(list(set(chain.from_iterable(split.values()))))
        for chunk, pieces in split.items():
            self.memory[chunk] = list(chain.from_iterable(map(ids.__getitem__, pieces)))
        for chunks in cut:
            yield list(chain.from_iterable(map(self.memory.__getitem__, chunks)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _blocks(column: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column in blocks of about ``size`` characters, each with the index of its first text."""
    block, start, total = [], 0, 0
    for k, text in enumerate(column):
        block.append(text.as_py() or "")
        total += len(block[-1])
        if total >= size:
            yield start, block
            block, start, total = [], k + 1, 0
    if block:
        yield start, block


def _round_trip(ranks: bytes):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(ranks)
        if key not in _CODECS:
            _CODECS.clear()
            _CODECS[key] = BytePairs(ranks)
        codec = _CODECS[key]
        decimal = {rank: str(rank) for rank in codec.tokens}
        for batch in batches:
            for start, texts in _blocks(batch.column(1)):
                counts, ids_sums, text_sums = [], [], []
                for ids in codec.encode(texts):
                    counts.append(len(ids))
                    ids_sums.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    text_sums.append(hashlib.sha256(codec.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return work


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again: the number of ids, a digest of the ids
    and one of the decoded bytes.  Null counts as empty; repeated rows give repeated results."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_round_trip(file_bytes(vocabulary)), _SCHEMA)


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents of a folder."""
    return round_trip(documents(spark, folder), vocabulary_file("byte_bpe_50k.tiktoken"))
