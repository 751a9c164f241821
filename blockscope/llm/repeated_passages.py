"""Removal of passages that earlier documents already hold, found with suffix automata.

Every window of words has an anchor: the smallest hash among its seven-word runs, so equal windows have equal anchors.
A first pass over the texts finds the anchors that several documents share; all other text can't repeat.  A second pass
sends only the passages around shared anchors to where those of the same anchor meet.  There a suffix automaton grows
from the passages in the order of doc_id: each passage is first streamed through it, which gives the longest match
ending at every word, and matches of a whole window or more are spans that an earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.common import ROW_KEY, bucket_count, documents, scratch_folder, stored, with_file_keys, with_row_keys
from blockscope.llm.hash_files import HashTable, bucket_of, mounted, write_hashes
from blockscope.llm.words import hashed_words, windows

WINDOW = 13
ANCHOR_WORDS = 7
_ANCHORS = "bucket long, anchors binary, docs binary"
_PASSAGES = "bucket long, anchors binary, docs binary, rows binary, starts binary, sizes binary, words binary"
_SPANS = f"{ROW_KEY} long, start int, end int"
_KEPT = "doc_id long, n_words long, n_removed long, text string"


class SuffixAutomaton:
    """All runs of words of the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs that end in ``target`` by way of ``state`` a state of their own."""
        copy = len(self.next)
        self.next.append(self.next[target].copy())
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new = len(self.next)
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][word]
                exact = self.length[target] == self.length[state] + 1
                self.link[new] = target if exact else self._split(state, word, target)
            last = new

    def matches(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest run ending there that was added before."""
        state = length = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            else:
                length = 0
            found.append(length)
        return found


def _passages(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: the anchor, the text's index, the first word and the end of the words."""
    count = len(words) - window + 1
    if count <= 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    runs = windows(words, ANCHOR_WORDS)
    best, place = runs[:count].copy(), np.arange(count)
    for k in range(1, window - ANCHOR_WORDS + 1):
        other = runs[k : k + count]
        better = other < best
        np.copyto(best, other, where=better)
        np.copyto(place, np.arange(k, k + count), where=better)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    inside = np.flatnonzero(np.arange(count) + window <= bounds[text + 1])
    if not len(inside):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    first = np.flatnonzero((np.diff(place[inside], prepend=-1) != 0) | (np.diff(text[inside], prepend=-1) != 0))
    last = np.append(first[1:], len(inside)) - 1
    return best[inside[first]], text[inside[first]], inside[first], inside[last] + window


def _by_bucket(bits: int, anchors: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    bucket = bucket_of(anchors, bits)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    if not len(cuts):
        return order, bucket, [[] for _ in (anchors, *columns)]
    return order, bucket[order][cuts], [[part.tobytes() for part in np.split(c[order], cuts[1:])] for c in (anchors, *columns)]


def _gather(batches: Iterator[pa.RecordBatch], window: int, size: int = 8) -> Iterator[tuple[np.ndarray, ...]]:
    """Passages of about ``size`` blocks of texts (doc_id, text, row key) at once: anchors, doc_ids, row keys, first words
    in the text, sizes, first words in the block, and the block's words."""
    block: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        keys, rows = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        for at, words, bounds, _, _ in hashed_words(batch.column(1)):
            anchors, text, start, end = _passages(words, bounds, window)
            block.append((anchors, keys[at + text], rows[at + text], start - bounds[text], end - start, start, words))
            if len(block) == size:
                yield from [_together(block)]
                block = []
    if block:
        yield _together(block)


def _together(block: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    shift = np.cumsum([0, *(len(part[6]) for part in block[:-1])])
    columns = [np.concatenate([part[k] for part in block]) for k in range(5)]
    return *columns, np.concatenate([part[5] + by for part, by in zip(block, shift, strict=True)]), np.concatenate([part[6] for part in block])


def _all_anchors(window: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, docs, *_ in _gather(batches, window):
            _, buckets, parts = _by_bucket(bits, anchors, docs)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), *(pa.array(p, pa.binary()) for p in parts)], names=["bucket", "anchors", "docs"])

    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared(folder: str):
    def run(table: pa.Table) -> pa.Table:
        anchors, docs = _joined(table["anchors"], np.uint64), _joined(table["docs"], np.int64)
        order = np.argsort(anchors)
        first = np.flatnonzero(np.diff(anchors[order], prepend=~anchors[order[:1]]))
        several = np.minimum.reduceat(docs[order], first) < np.maximum.reduceat(docs[order], first)
        found = anchors[order[first[several]]]
        write_hashes(folder, table["bucket"][0].as_py(), found, np.ones((len(found), 1), bool))
        return pa.table({"shared": pa.array([len(found)], pa.int64())})

    return run


def _shared_passages(shared: HashTable, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *columns, words in _gather(batches, window):
            own = shared.look_up(columns[0], 1, bool)[:, 0]
            anchors, docs, rows, starts, sizes, at = (c[own] for c in columns)
            order, buckets, parts = _by_bucket(shared.bits, anchors, docs, rows, starts.astype(np.int32), sizes.astype(np.int32))
            sizes, at = sizes[order], at[order]
            ends = np.cumsum(sizes)
            flat = (words >> np.uint64(32)).astype(np.uint32)[np.repeat(at - ends + sizes, sizes) + np.arange(sizes.sum())]
            per_bucket = np.cumsum([len(p) // 4 for p in parts[4]])
            texts = [p.tobytes() for p in np.split(flat, ends[per_bucket[:-1] - 1])] if len(buckets) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets), *(pa.array(p, pa.binary()) for p in (*parts, texts))],
                names=["bucket", "anchors", "docs", "rows", "starts", "sizes", "words"],
            )

    return run


def _match(window: int):
    def run(table: pa.Table) -> pa.Table:
        anchors, docs = _joined(table["anchors"], np.uint64), _joined(table["docs"], np.int64)
        rows = _joined(table["rows"], np.int64).tolist()
        starts, sizes = _joined(table["starts"], np.int32), _joined(table["sizes"], np.int32)
        words, ends = _joined(table["words"], np.uint32), np.cumsum(sizes)
        found: list[tuple[int, int, int]] = []
        anchor = doc = None
        order = np.lexsort((starts, docs, anchors))
        for k, own, key, start in zip(order.tolist(), anchors[order].tolist(), docs[order].tolist(), starts[order].tolist(), strict=True):
            if own != anchor:
                automaton, waiting, anchor, doc = SuffixAutomaton(), [], own, key
            elif key != doc:
                for passage in waiting:
                    automaton.add(passage)
                waiting, doc = [], key
            passage = words[ends[k] - sizes[k] : ends[k]].tolist()
            lengths = automaton.matches(passage)
            whole = [i for i, length in enumerate(lengths) if length >= window]
            if len(whole) < len(passage) - window + 1:
                waiting.append(passage)
            done = None
            for i in whole:
                if done is not None and i + 1 - window <= done[2] - start:
                    done = (rows[k], done[1], start + i + 1)
                else:
                    if done:
                        found.append(done)
                    done = (rows[k], start + i + 1 - window, start + i + 1)
            if done:
                found.append(done)
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.table({name: pa.array(c, t) for name, c, t in zip((ROW_KEY, "start", "end"), columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)})

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words (ROW_KEY, start, end) of ``docs`` (doc_id, text, ROW_KEY) that a smaller doc_id's text holds too.

    Spans may overlap; together they cover exactly the words in repeated windows.  Words other than those of the anchor
    are compared by 32 bits of their hashes each.
    """
    bits = max(4, (bucket_count(docs, 4 << 20) - 1).bit_length())
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", ROW_KEY)
    folder = mounted(scratch_folder(docs.sparkSession, "shared-anchors"))
    anchors = rows.mapInArrow(_all_anchors(window, bits), _ANCHORS)
    written = stored(anchors.groupBy("bucket").applyInArrow(_shared(folder), "shared long"), "shared-anchor-counts").count()
    passages = rows.mapInArrow(_shared_passages(HashTable(folder, bits, written), window), _PASSAGES)
    return passages.groupBy("bucket").applyInArrow(_match(window), _SPANS)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode().split()
            total = len(words)
            if spans.is_valid:
                stay = np.ones(total, bool)
                for span in spans.as_py():
                    stay[span["start"] : span["end"]] = False
                words = [words[k] for k in np.flatnonzero(stay)]
            rows.append((key, total, total - len(words), b" ".join(words).decode()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) without the words of windows that start in an earlier document.

    Returns doc_id, n_words, n_removed and text, the words that stay joined by single spaces.  Windows are judged on
    the texts as given.  Null, empty and short texts have no windows.  Rows without a doc_id have no place in the order:
    they stay whole and remove nothing.  Rows that share a doc_id remove nothing from each other, and each loses its own
    words only.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = with_row_keys(docs)
    spans = stored(repeated_spans(rows, window), "repeated-spans").groupBy(ROW_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", ROW_KEY).join(spans, ROW_KEY, "left")
    return found.select("doc_id", "text", "spans").mapInArrow(_remove, _KEPT)


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without repeated passages, the remaining words as a digest."""
    kept = remove_repeats(with_file_keys(documents(spark, folder)))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
