"""Shared steps of the corpus operators: written intermediate tables, size estimates and vocabulary files."""

from __future__ import annotations

import ctypes
import os
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.session import scratch_path

ROW_KEY = "row_key__"
Batches = Iterator[pa.RecordBatch]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the cluster's shared checkpoint folder."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    This cuts the lineage: a lost executor costs a read, not the work before it.  The files stay as long as the
    checkpoint folder keeps them, because the returned table is read lazily.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ROW_KEY that tells all rows apart, whatever their doc_ids.

    Rows that have keys already (see with_file_keys) stay as they are.  Others are stored with new ones: these depend on
    how rows are dealt to tasks, so they only hold once they are written.
    """
    if ROW_KEY in docs.columns:
        return docs
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def with_file_keys(docs: DataFrame) -> DataFrame:
    """A table just read from Parquet files, with the place of each row in them as its ROW_KEY.

    This needs no copy of the table.  The files are numbered on the driver, and their numbers (16 bytes for each file)
    are broadcast.
    """
    placed = docs.withColumns({"file__": F.xxhash64("_metadata.file_path"), "row__": F.col("_metadata.row_index")})
    files = sorted(row[0] for row in placed.select("file__").distinct().collect())
    numbered = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)), strict=True)), "file__ long, number__ long")
    numbers = stored(numbered, "file-numbers")  # as a file, its size is known to the planner
    keyed = placed.join(F.broadcast(numbers), "file__").withColumn(ROW_KEY, F.shiftleft("number__", 40) + F.col("row__"))
    return keyed.select(*docs.columns, ROW_KEY)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ROW_KEY isn't in ``dropped``, without that column.

    The keys are stored first.  Then their size is known, and where they are few, texts needn't be shuffled."""
    keys = stored(dropped.select(ROW_KEY), "dropped-rows")
    return rows.join(keys, ROW_KEY, "left_anti").drop(ROW_KEY)


def input_bytes(df: DataFrame) -> int:
    """The planner's size estimate of ``df``; for a Parquet scan, the size of its files.  Runs no job.

    A join counts as its inputs together; the planner alone would take the product of their sizes."""
    plan = df._jdf.queryExecution().optimizedPlan()
    size, leaves = int(str(plan.stats().sizeInBytes())), plan.collectLeaves()
    if leaves.size() > 1:
        size = min(size, sum(int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size())))
    return size


def release_memory() -> None:
    """Give memory that this process has freed back to the system; Arrow and the C library keep it for later use."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def releasing(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work`` for mapInArrow, with the memory that it took given back at the end of each task.

    Python workers outlive their tasks, so what they keep is missing in all later stages."""

    def run(batches: Batches) -> Batches:
        yield from work(batches)
        release_memory()

    return run


def bucket_count(df: DataFrame, bytes_each: int = 8 << 20) -> int:
    """How many hash buckets keep what is gathered from ``df`` small enough for one task each."""
    return max(12, min(1 << 20, input_bytes(df) // bytes_each))


def remainder_of_id(key: Column, divisor: int) -> Column:
    """crc32 of an id's decimal text modulo ``divisor``: a split into folds that any system can repeat."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder named by the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_bytes(path: str) -> bytes:
    """A vocabulary file's content, read where the job is planned and sent to the tasks (a few MB)."""
    with open(path, "rb") as file:
        return file.read()
