"""Periodic runs of words: passages that repeat themselves at a fixed distance, such as looping model output.

Texts are searched in blocks.  Short periods are found by comparing every word with the one ``q`` places before it.
Longer ones are searched in scales of periods ``low`` to ``high``.  A stretch of ``high`` words inside a run comes back
after exactly one period and not before, and so does the smallest hash of such stretches in a window.  So equal window
minima that follow each other are the seeds of runs, which are then extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.llm.words import hashed_words, mix

#: Periods up to this one are found by direct comparison.
SHORT = 15
_FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def _short_runs(words: np.ndarray, period: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of at least ``least`` words that repeat after ``period`` words."""
    same, size, need = words[period:] == words[:-period], 1, least - period
    while size < need:
        step = min(size, need - size)
        same = same[:-step] & same[step:]
        size += step
    at = np.flatnonzero(same)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return at[first], at[np.append(first[1:], len(at)) - 1] + least if len(at) else at


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest of ``values`` in some window of ``width``."""
    bits = np.uint64(len(values).bit_length())
    low = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    return (low[np.flatnonzero(np.diff(low, prepend=~low[:1]))] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two sequences have in common at their start."""
    done, step, size = 0, 64, min(len(one), len(other))
    while done < size:
        differ = np.flatnonzero(one[done : done + step][: size - done] != other[done : done + step][: size - done])
        if len(differ):
            return done + int(differ[0])
        done, step = min(done + step, size), 2 * step
    return size


def _long_runs(words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the runs of at least three periods between ``low`` and ``high``, and perhaps of shorter ones."""
    factor = pow(0x9E3779B97F4A7C15, -1, 2**64)
    power = np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64)
    back = np.full(len(words) + 1, factor, np.uint64)
    power[0] = back[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(power)[:-1], out=sums[1:])
    stretches = mix((sums[high:] - sums[:-high]) * np.cumprod(back)[: len(words) - high + 1])
    at = _window_minima(stretches, 2 * low - high + 1)
    order = np.lexsort((at, stretches[at]))
    one, other = at[order[:-1]], at[order[1:]]
    gap = other - one
    seeds = np.flatnonzero((stretches[one] == stretches[other]) & (gap >= low) & (gap <= high))
    reached: dict[int, int] = {}
    for start, period in sorted(zip(one[seeds].tolist(), gap[seeds].tolist(), strict=True)):
        if start < reached.get(period, 0):
            continue
        end = start + period + _agreement(words[start:], words[start + period :])
        start -= _agreement(words[:start][::-1], words[: start + period][::-1])
        reached[period] = end - period
        yield start, end, period


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in the texts whose words lie between ``bounds``, by start and period.

    A run is a stretch that no neighbouring word extends, of at least ``least`` words and ``times`` periods (3 or more).
    """
    apart = mix(np.arange(1, len(bounds), dtype=np.uint64))  # between texts: words that equal no other
    words, moved = np.insert(words, bounds[1:], apart), bounds + np.arange(len(bounds))
    found: list[tuple[int, int, int]] = []
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        starts, ends = _short_runs(words, period, max(least, times * period))
        found += [(start, end, period) for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
    low, sizes = SHORT + 1, np.diff(moved)
    while True:
        long = np.flatnonzero(sizes > times * low)
        if not len(long):
            break
        high = low + low // 2
        if len(long) < len(sizes):
            where = np.concatenate([np.arange(moved[n], moved[n + 1]) for n in long])
        else:
            where = np.arange(len(words))
        for start, end, period in _long_runs(words[where], low, high):
            if end - start >= max(least, times * period):
                found.append((int(where[start]), int(where[end - 1]) + 1, period))
        low = high + 1
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]  # the same stretch: only its smallest period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(moved, runs[:, 0], "right") - 1
    runs[:, :2] -= text[:, None]
    return runs


def _find(least: int, times: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for at, words, bounds, _, _ in hashed_words(texts):
                runs = find_runs(words, bounds, least, times)
                cuts = np.searchsorted(runs[:, 0], bounds)
                kept, found = [], []
                for n, (first, last) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                    own = (texts[at + n].as_py() or "").encode().split()
                    rows = (runs[first:last] - [bounds[n], bounds[n], 0]).tolist()
                    if rows:
                        stay = np.ones(len(own), bool)
                        for start, end, period in rows:
                            stay[start + period : end] = False
                        own = [own[k] for k in np.flatnonzero(stay)]
                    kept.append(b" ".join(own).decode())
                    found.append([{"start": start, "length": end - start, "period": period} for start, end, period in rows])
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(kept)), pa.array(np.diff(bounds).astype(np.int64)), pa.array(found, kind), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "runs", "text"],
                )

    return find


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """The periodic runs of every text of ``docs`` (doc_id, text), and the text with one period of each.

    A run is a stretch of at least ``least`` words and ``times`` periods (3 or more) in which words one period apart are
    identical, with its smallest period, and which no neighbouring word extends.  Returns doc_id, n_words, runs (start
    and length in words, and period; by start, then period) and text: the words that stay, joined by single spaces,
    after all but the first period of each run is dropped.  Words are parted by white space and compared by their
    hashes.  Null and empty texts have no words; a very long text is searched as a whole.  Every row is judged by its
    own text, whatever its doc_id.  Other columns are ignored; an empty table gives an empty result.
    """
    if times < 3:
        raise ValueError("a run must hold at least three periods")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find(least, times), _FOUND)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs`` with the number of its periodic runs, its most repetitive run, and digests.

    The most repetitive run has the greatest length in periods, ties going to the smallest start, then period; its
    start, length, period and exponent_milli (thousandths of a period) are null where there is no run.  runs_sha256 is
    the digest of one line ``start,length,period`` per run, collapsed_sha256 that of the text without the repeats.
    """
    found = collapse_runs(docs)
    best = F.reduce(
        "runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda top, run: F.when(top.isNull() | (run.length * top.period > top.length * run.period), run).otherwise(top),
    )
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words",
    )
