"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Tasks count the word pairs of their documents and send the counts to buckets by the hashes of both words, so that no
frequent word is one task's work.  Each bucket sums its pairs, writes them as sorted hashes with counts, and passes on
what the smoothing needs for each word: occurrences, distinct words before it, and distinct words after it by how often
the pair was seen.  Workers map both tables into memory to score.  Only a handful of totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.common import bucket_count, documents, remainder_of_id, scratch_folder, stored
from blockscope.llm.hash_files import HashTable, bucket_of, mounted, write_hashes
from blockscope.llm.words import hashed_words, mix

#: Stand for the place before a text and for its end.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Tokens that a task counts or scores at once; longer texts are cut into such pieces.
BLOCK_TOKENS = 1_000_000
_PAIRS = "bucket long, left_words binary, right_words binary, counts binary"
_WORDS = "bucket long, words binary, facts binary, totals array<long>"
_TOTALS = "totals array<long>"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: Facts of a word: occurrences, distinct words before it, pairs that it begins, and those seen once, twice, more often.
FACTS = 6


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: first text, each token, the token before it, and each text's bounds; every text has an end."""
    for at, words, bounds, _, _ in hashed_words(texts, lower=True):
        right = np.insert(words, bounds[1:], END)
        ends = bounds + np.arange(len(bounds))
        left = np.empty_like(right)
        left[1:] = right[:-1]
        left[ends[:-1]] = START
        yield at, right, left, ends


def _pair_hash(left: np.ndarray, right: np.ndarray, a: int, b: int) -> np.ndarray:
    """A pair's hash, whose highest bits are those of both words' hashes: the pair's bucket."""
    bucket = (left >> np.uint64(64 - a) << np.uint64(b)) | (right >> np.uint64(64 - b))
    return (bucket << np.uint64(64 - a - b)) | (mix(left * np.uint64(3) + mix(right)) >> np.uint64(a + b))


def _count_pairs(a: int, b: int):
    def counted(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        words, code = np.unique(np.concatenate([left, right]), return_inverse=True)
        pairs, counts = np.unique(code[: len(left)] * len(words) + code[len(left) :], return_counts=True)
        left, right = words[pairs // len(words)], words[pairs % len(words)]
        bucket = bucket_of(left, a) << b | bucket_of(right, b)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        columns = [[part.tobytes() for part in np.split(values[order], cuts[1:])] for values in (left, right, counts.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[order][cuts]), *(pa.array(c, pa.binary()) for c in columns)],
            names=["bucket", "left_words", "right_words", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lefts, rights, size = [], [], 0
        for batch in batches:
            for _, right, left, _ in _tokens(batch.column(0)):
                for at in range(0, len(left), BLOCK_TOKENS):
                    lefts.append(left[at : at + BLOCK_TOKENS])
                    rights.append(right[at : at + BLOCK_TOKENS])
                    size += len(lefts[-1])
                    if size >= BLOCK_TOKENS:
                        yield counted(np.concatenate(lefts), np.concatenate(rights))
                        lefts, rights, size = [], [], 0
        if size:
            yield counted(np.concatenate(lefts), np.concatenate(rights))

    return count


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _of_counts(values: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4: the discounts follow from these."""
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5].tolist()


def _sum_pairs(folder: str, a: int, b: int, word_bits: int):
    def run(table: pa.Table) -> pa.Table:
        left, right = _joined(table["left_words"], np.uint64), _joined(table["right_words"], np.uint64)
        hashes = _pair_hash(left, right, a, b)
        order = np.argsort(hashes)
        first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        counts = np.add.reduceat(_joined(table["counts"], np.uint32)[order].astype(np.int64), first)
        left, right = left[order[first]], right[order[first]]
        write_hashes(folder, table["bucket"][0].as_py(), hashes[order[first]], counts.astype(np.uint32)[:, None])
        words, code = np.unique(np.concatenate([left, right]), return_inverse=True)
        facts = np.zeros((len(words), FACTS), np.int64)
        before, after = code[: len(left)], code[len(left) :]
        facts[:, 0] = np.bincount(after, counts, len(words))
        facts[:, 1] = np.bincount(after, minlength=len(words))
        facts[:, 2] = np.bincount(before, counts, len(words))
        for k in (1, 2, 3):
            facts[:, 2 + k] = np.bincount(before, np.minimum(counts, 3) == k, len(words))
        bucket = bucket_of(words, word_bits)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        totals = [_of_counts(counts), *[None] * (len(cuts) - 1)]
        return pa.table({
            "bucket": bucket[cuts], "words": pa.array([w.tobytes() for w in np.split(words, cuts[1:])], pa.binary()),
            "facts": pa.array([f.astype(np.uint32).tobytes() if f.max() < 2**32 else f.tobytes() for f in np.split(facts, cuts[1:])], pa.binary()),
            "totals": pa.array(totals, pa.list_(pa.int64())),
        })

    return run


def _sum_words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        facts = [
            np.frombuffer(f, np.uint32 if len(f) == 4 * FACTS * len(w) else np.int64).reshape(-1, FACTS).astype(np.int64)
            for w, f in zip(parts, table["facts"].to_pylist(), strict=True)
        ]
        words = np.concatenate(parts)
        order = np.argsort(words)
        first = np.flatnonzero(np.diff(words[order], prepend=~words[order[:1]]))
        sums = np.add.reduceat(np.concatenate(facts)[order], first, axis=0)
        write_hashes(folder, table["bucket"][0].as_py(), words[order[first]], sums)
        known = sums[sums[:, 0] > 0]
        totals = [int(known[:, 0].sum()), len(known), int(known[:, 1].sum()), *_of_counts(known[:, 1])]
        return pa.table({"totals": pa.array([totals], pa.list_(pa.int64()))})

    return run


def discounts(counts: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, from how many things were seen 1 to 4 times."""
    one, two, three, four = counts
    if not (one and two and three and four):
        return np.array([0, 0.5, 1.0, 1.5])
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(found))])


class BigramModel:
    """Where the tables of a model lie, and its totals."""

    def __init__(self, pair_table: HashTable, word_table: HashTable, bits: tuple[int, int], pair_totals: list[int], word_totals: list[int]):
        self.pair_table, self.word_table, self.bits = pair_table, word_table, bits
        self.tokens, self.words, self.pairs = word_totals[:3]
        self.pair_discounts, self.word_discounts = discounts(pair_totals), discounts(word_totals[3:])
        of = [0, *word_totals[3:5]]
        more = self.words - sum(of)
        self.spare = float(self.word_discounts @ [0, *of[1:], more])

    def chances(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each token in training, and its chance after the token before it."""
        words, code = np.unique(np.concatenate([left, right]), return_inverse=True)
        facts = self.word_table.look_up(words, FACTS)
        before, after = facts[code[: len(left)]], facts[code[len(left) :]]
        follows = after[:, 1]
        lower = np.full(len(right), 1 / (self.words + 1))
        if self.pairs:
            taken = self.word_discounts[np.minimum(follows, 3)]
            lower = (follows - taken + self.spare / (self.words + 1)) / self.pairs
        counts = self.pair_table.look_up(_pair_hash(left, right, *self.bits), 1)[:, 0]
        begun = np.maximum(before[:, 2], 1)
        spare = before[:, 3:] @ self.pair_discounts[1:]
        higher = (counts - self.pair_discounts[np.minimum(counts, 3)] + spare * lower) / begun
        return after[:, 0], np.where(before[:, 2] > 0, higher, lower)


def train(texts: DataFrame) -> BigramModel:
    """Count the column ``text`` of ``texts`` and write the model to the shared checkpoint folder."""
    folder = mounted(scratch_folder(texts.sparkSession, "bigrams"))
    bits = (bucket_count(texts) - 1).bit_length()
    a = bits // 2
    b, word_bits = bits - a, bits - a + 2
    pairs = texts.select("text").mapInArrow(_count_pairs(a, b), _PAIRS)
    words = stored(pairs.groupBy("bucket").applyInArrow(_sum_pairs(f"{folder}/pairs", a, b, word_bits), _WORDS), "word-facts")
    totals = stored(words.groupBy("bucket").applyInArrow(_sum_words(f"{folder}/words"), _TOTALS), "word-totals")

    def summed(table: DataFrame, size: int) -> list[int]:
        return [value or 0 for value in table.agg(*[F.sum(F.col("totals")[k]) for k in range(size)]).first()]

    pair_table = HashTable(f"{folder}/pairs", bits, words.where("totals IS NOT NULL").count())
    return BigramModel(pair_table, HashTable(f"{folder}/words", word_bits, totals.count()), (a, b), summed(words, 4), summed(totals, 7))


def _score(model: BigramModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, right, left, bounds in _tokens(batch.column(2)):
                parts = [model.chances(left[k : k + BLOCK_TOKENS], right[k : k + BLOCK_TOKENS]) for k in range(0, len(left), BLOCK_TOKENS)]
                counts, chances = (np.concatenate(part) for part in zip(*parts, strict=True))
                base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
                size, starts = len(bounds) - 1, bounds[:-1]
                columns = [np.diff(bounds), np.add.reduceat((counts > 0).astype(np.int64), starts), np.full(size, model.tokens),
                           np.add.reduceat(base, starts), np.add.reduceat(np.log10(chances), starts)]
                names = [field.split()[0] for field in _SCORES.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, size), batch.column(1).slice(at, size), *map(pa.array, columns)], names=names)

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those whose crc32(doc_id) mod 10 is not 0.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 of smoothed word frequencies) and score (log10 probability by the bigram model).  Null and empty
    texts consist of their end; rows without a doc_id are scored but not learnt from.  Very long texts are counted and
    scored in pieces.  An empty table gives an empty result.
    """
    held_out = F.coalesce(remainder_of_id(F.col("doc_id"), 10) == 0, F.lit(True))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    return rows.mapInArrow(_score(train(rows.where(~F.col("held_out")))), _SCORES)


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder."""
    return score_texts(documents(spark, folder))
