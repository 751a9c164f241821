"""Creating keyed tables with typed, unique keys in text or number order, filled from existing rows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.operators.relational import maybe_broadcast
from blockscope.session import scratch_path
from blockscope.sources.tables import read_table, write_table

#: What a key of each type looks like once white space around it is gone.
KEY_PATTERNS = {"integer": r"^-?[0-9]{1,38}$", "address": r"^(0[xX])?[0-9a-fA-F]{40}$", "bytes": r"^(0[xX])?([0-9a-fA-F]{2})+$", "text": ""}


@dataclass(frozen=True)
class KeyedTable:
    """A table to create: where its keys come from, their type, and whether they are ordered as 'text' or 'number'."""

    name: str
    source: str
    source_id: str
    column: str
    key_type: str = "text"
    key_order: str = "text"

    def __post_init__(self) -> None:
        if self.key_type not in KEY_PATTERNS:
            raise ValueError(f"unknown key type {self.key_type!r}")
        if self.key_order not in ("text", "number") or (self.key_order == "number" and self.key_type != "integer"):
            raise ValueError(f"{self.key_type} keys can't be in {self.key_order!r} order")


def canonical_key(key: Column, key_type: str) -> Column:
    """A key as text, the same for all spellings of a value, or NULL where it isn't of its type."""
    key = F.regexp_replace(key, r"^\s+|\s+$", "")
    if key_type == "text":
        return key
    if key_type == "integer":
        text = F.regexp_replace(F.regexp_replace(key, "^(-?)0+(?=[0-9])", "$1"), "^-0$", "0")
    else:
        text = F.concat(F.lit("0x"), F.regexp_replace(F.lower(key), "^0x", ""))
    return F.when(key.rlike(KEY_PATTERNS[key_type]), text)


def _with_positions(keys: DataFrame, order: Column, path: str) -> DataFrame:
    """``keys`` with their position from 1 in ``order``.

    Rows are dealt to tasks by ranges of keys and stored with the range's number, so a position is the place within the
    range plus the rows of all ranges before it; no task sees the whole table."""
    write_table(keys.withColumn("_order", order).repartitionByRange("_order").withColumn("_range", F.spark_partition_id()), path)
    placed = keys.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = placed.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_order"))
    return placed.withColumn("_place", place).join(maybe_broadcast(starts), "_range").select(
        *keys.columns, (F.col("_start") + F.col("_place")).alias("position"))


def create_table(rows: DataFrame, table: KeyedTable, out_dir: str) -> DataFrame:
    """Create ``table`` from ``rows`` and return it: table_name, key, source_id and position in key order.

    Of rows whose keys are equal as values, the one with the smallest source id stays.  ``<out_dir>/<name>/rows`` also
    holds the key as a value of its type; ``<out_dir>/<name>/refused`` holds all other rows with the reason: no key, a
    key of another type, or a key that exists."""
    spark, folder = rows.sparkSession, os.path.join(out_dir, table.name)
    given = rows.select(F.col(table.source_id).cast("long").alias("source_id"), F.col(table.column).cast("string").alias("given"))
    typed = given.withColumn("key", canonical_key(F.col("given"), table.key_type))
    valid = typed.where(F.col("key").isNotNull())
    keys = valid.groupBy("key").agg(F.min("source_id").alias("source_id"))
    value = {"integer": F.col("key").cast("decimal(38,0)"), "text": F.col("key")}.get(table.key_type, F.unhex(F.substring("key", 3, 2**31 - 1)))
    ordered = _with_positions(keys, value if table.key_order == "number" else F.col("key"), os.path.join(folder, "ordered"))
    write_table(ordered.select(F.lit(table.name).alias("table_name"), "key", value.alias("value"), "source_id", "position"), os.path.join(folder, "rows"))
    created = spark.read.parquet(os.path.join(folder, "rows"))
    reason = F.when(F.col("given").isNull(), F.lit("no key")).otherwise(F.lit(f"not of type {table.key_type}"))
    repeated = valid.join(created.select("source_id"), "source_id", "left_anti").withColumn("reason", F.lit("key exists"))
    refused = typed.where(F.col("key").isNull()).withColumn("reason", reason).unionByName(repeated)
    write_table(refused.select("source_id", F.col("given").alias("key"), "reason"), os.path.join(folder, "refused"))
    return created.select("table_name", "key", "source_id", "position")


#: Items by number, and the accounts and contracts that administration changes name.
TABLES = (
    KeyedTable("t_items", "kv_entries", "entry_id", "item_id", "integer", "number"),
    KeyedTable("t_addresses", "admin_changes", "change_id", "address", "address", "text"),
)


def table_create_job(spark: SparkSession, folder: str, tables: Iterable[KeyedTable] = TABLES, out_dir: str | None = None) -> DataFrame:
    """Create ``tables`` from the named tables of a folder and return the rows of all."""
    out_dir = out_dir or scratch_path(spark, "created_tables", uuid.uuid4().hex)
    created = [create_table(read_table(spark, folder, table.source), table, out_dir) for table in tables]
    result = created[0]
    for other in created[1:]:
        result = result.unionByName(other)
    return result
