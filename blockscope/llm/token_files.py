"""Token ids in files of directly addressable codes.

Ids are split into chunks of eight bits.  The lowest chunks of all tokens form the first level; a bitmap marks the
tokens that go on, whose next chunks form the second level, and so on.  Counts of the set bits before every 512th
bit (the rank directory) lead from a token to its chunk one level down, so any token can be read without decoding
those before it, while frequent small ids take one byte.

File: eight-byte words ``MAGIC, documents, tokens, levels``, then the documents' ids, their first tokens (one more
than documents), and for each level its number of chunks, the rank directory, the bitmap and the chunks, each padded
to eight bytes.  All numbers are little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.common import bucket_count, documents, file_bytes, scratch_folder, stored, vocabulary_file
from blockscope.llm.token_ids import ids_of_texts

MAGIC = 0x31434144
END_ID = 0
NO_ID = np.iinfo(np.int64).min
TOKENS_PER_FILE = 1 << 22
_FILES = "part int, number int, path string, tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _padded(values: np.ndarray) -> bytes:
    data = values.tobytes()
    return data + bytes(-len(data) % 8)


def encode_file(keys: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's content from document ids, each document's first token (and the end), and all token ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % 64, np.uint8)])
        ones = np.bitwise_count(bits.view("<u8")).reshape(-1, 8).sum(axis=1)
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<i8")
        levels.append(np.array([len(rest)], "<i8").tobytes() + _padded(ranks) + _padded(bits) + _padded((rest & 255).astype(np.uint8)))
        rest = rest[more] >> 8
    head = np.array([MAGIC, len(keys), len(ids), len(levels)], "<i8").tobytes()
    return b"".join([head, keys.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), *levels])


class TokenFile:
    """Random access to the tokens of one file's content."""

    def __init__(self, data: bytes | pa.Buffer):
        self.data, self.at = data, 0
        magic, size, self.tokens, depth = self._take("<i8", 4)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.keys, self.starts, self.levels = self._take("<i8", size), self._take("<i8", size + 1), []
        for _ in range(depth):
            count = int(self._take("<i8", 1)[0])
            blocks = -(-count // 512)
            self.levels.append((self._take("<i8", blocks + 1), self._take(np.uint8, 64 * blocks), self._take(np.uint8, count)))

    def _take(self, kind: object, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, int(count), self.at)
        self.at += -(-found.nbytes // 8) * 8
        return found

    def _rank(self, level: int, at: int) -> int:
        """Set bits before position ``at`` of a level's bitmap."""
        ranks, bits, _ = self.levels[level]
        block = at // 512
        if at % 512 == 0:
            return int(ranks[block])
        return int(ranks[block]) + int(np.unpackbits(bits[64 * block : 64 * block + 64], bitorder="little")[: at % 512].sum())

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Token ids from position ``start`` to before ``end``."""
        if start >= end:
            return np.zeros(0, np.uint32)
        _, bits, chunks = self.levels[level]
        found = chunks[start:end].astype(np.uint32)
        more = np.unpackbits(bits[start // 8 : -(-end // 8)], bitorder="little")[start % 8 : start % 8 + end - start].view(bool)
        if more.any():
            below = self._rank(level, start)
            found[more] |= self.slice(below, below + int(more.sum()), level + 1) << np.uint32(8)
        return found

    def document(self, k: int) -> np.ndarray:
        """Token ids of the k-th document."""
        return self.slice(int(self.starts[k]), int(self.starts[k + 1]))


def _write(vocabulary: bytes, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        part, end, number = TaskContext.get().partitionId(), np.array([END_ID], "<u4").tobytes(), 0
        keys, texts, size = [], [], 0

        def save() -> pa.RecordBatch:
            nonlocal keys, texts, size, number
            starts = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in texts])])
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(encode_file(np.array(keys, np.int64), starts, np.frombuffer(b"".join(texts), "<u4")))
            row = [[part], [number], [f"{folder}/{name}"], [int(starts[-1])]]
            keys, texts, size, number = [], [], 0, number + 1
            types = [pa.int32(), pa.int32(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types, strict=True)], names=["part", "number", "path", "tokens"])

        for batch in batches:
            own = (text.as_py() for text in batch.column(1))
            for key, ids in zip(batch.column(0).to_pylist(), ids_of_texts(own, vocabulary, True), strict=True):
                keys.append(NO_ID if key is None else key)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= TOKENS_PER_FILE:
                    yield save()
        if keys:
            yield save()

    return write


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text), append the end id to each, and write them to ``folder`` in the order of doc_id.

    Returns one row per file: path, the position of its first token among all tokens (start) and tokens.  A task that
    runs again writes files of other names; only those that the returned table lists count.  ``folder`` must be
    reachable from all tasks.  Null texts count as empty; rows without a doc_id come first.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(bucket_count(docs, 12 << 20), "doc_id").sortWithinPartitions("doc_id")
    scratch = fs.FileSystem.from_uri(folder)
    scratch[0].create_dir(scratch[1], recursive=True)
    files = stored(ordered.mapInArrow(_write(file_bytes(vocabulary), folder), _FILES), "token-file-list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            system, path = fs.FileSystem.from_uri(uri)
            with system.open_input_file(path) as source:
                file = TokenFile(source.read_buffer())
            sums = [zlib.crc32(file.document(k).astype("<u4").tobytes()) for k in range(len(file.keys))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.keys, mask=file.keys == NO_ID), pa.array(file.starts[:-1] + first),
                 pa.array(np.diff(file.starts)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold: each document's place among all tokens, its number of tokens and their checksum."""
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(_read, _DOCUMENTS)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents of a folder to files and report what the files hold."""
    to = scratch_folder(spark, "token-files")
    return read_token_files(write_token_files(documents(spark, folder), vocabulary_file("byte_bpe_50k.json"), to))
