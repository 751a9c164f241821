"""Keyed tables: snapshots with one key column (``name``) and text value columns, changed set-wise.

Every change returns a new DataFrame; reads take a conjunction of field conditions.  Conditions are
``(field, op, literal)`` with op one of eq, ne, gt, ge, lt, le, starts_with, ends_with, contains.  An integer
literal compares numerically with the field read as an integer; text compares as text.  A NULL field (or one
that is not an integer, for a numeric condition) never matches.  Limits are ``(offset, count)``: negative
values become 0 and count is capped at 500, taken in (name, entry_id) order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.sources.snapshots import add_run, read_runs
from blockscope.sources.tables import read_table

KEY_FIELD = "name"
VALUE_FIELDS = ("item_id", "item_name")
MAX_COUNT = 500

Condition = tuple[str, str, object]


def condition_column(field: str, op: str, literal) -> F.Column:
    c = F.col(field)
    if isinstance(literal, bool):
        literal = str(literal).lower()
    if isinstance(literal, int):
        c = c.try_cast("long")
        lit = F.lit(literal).cast("long")
    else:
        lit = F.lit(str(literal))
    ops = {
        "eq": lambda: c == lit, "ne": lambda: c != lit, "gt": lambda: c > lit, "ge": lambda: c >= lit,
        "lt": lambda: c < lit, "le": lambda: c <= lit,
        "starts_with": lambda: c.cast("string").startswith(lit),
        "ends_with": lambda: c.cast("string").endswith(lit),
        "contains": lambda: c.cast("string").contains(lit),
    }
    if op not in ops:
        raise ValueError(f"unknown condition operator {op!r}")
    return ops[op]()


def matches(conditions: Iterable[Condition]) -> F.Column:
    """Conjunction of conditions; NULL comparisons count as no match.  No conditions match every row."""
    expr = F.lit(True)
    for field, op, literal in conditions:
        expr = expr & F.coalesce(condition_column(field, op, literal), F.lit(False))
    return expr


def _limit_bounds(limit: tuple[int, int] | None) -> tuple[int, int] | None:
    if limit is None:
        return None
    offset, count = limit
    return max(int(offset), 0), min(max(int(count), 0), MAX_COUNT)


def _limited(rows: DataFrame, limit: tuple[int, int] | None) -> DataFrame:
    """The ``(offset, count)`` slice in (name, entry_id) order: a top-k of offset + count rows."""
    bounds = _limit_bounds(limit)
    if bounds is None:
        return rows
    offset, count = bounds
    return rows.orderBy(KEY_FIELD, "entry_id").offset(offset).limit(count)


def of_table(entries: DataFrame, table_name: str) -> DataFrame:
    return entries.where(F.col("table_name") == table_name)


def table_describe(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY_FIELD).alias("distinct_keys"))
            .select("table_name", F.lit(KEY_FIELD).alias("key_field"),
                    F.array(*[F.lit(v) for v in VALUE_FIELDS]).alias("value_fields"), "rows", "distinct_keys"))


def table_append_columns(entries: DataFrame, new_columns: Sequence[str] = ("price", "unit")) -> DataFrame:
    """Add value columns set to empty text; a name that exists or repeats fails before anything runs."""
    seen = set(entries.columns)
    for c in new_columns:
        if c in seen:
            raise ValueError(f"column {c!r} already exists")
        seen.add(c)
    return entries.withColumns({c: F.lit("") for c in new_columns})


def table_select(entries: DataFrame, table_name: str = "t_asset",
                 conditions: Sequence[Condition] = (("name", "eq", "fruit"), ("item_id", "ge", 5000)),
                 limit: tuple[int, int] | None = None) -> DataFrame:
    rows = of_table(entries, table_name).where(matches(conditions))
    return _limited(rows, limit)


def table_count(entries: DataFrame, table_name: str = "t_asset",
                conditions: Sequence[Condition] = (("name", "eq", "fruit"), ("item_id", "ge", 5000))) -> DataFrame:
    rows = of_table(entries, table_name).where(matches(conditions))
    return rows.agg(F.count(F.lit(1)).alias("matched")).select(F.lit(table_name).alias("table_name"), "matched")


def table_insert(entries: DataFrame, new_rows: DataFrame, table_name: str = "t_points",
                 unique: bool = True) -> DataFrame:
    """Append (name, item_id, item_name) rows to a table.  Rows without a key are refused; with ``unique``,
    keys already in the table are refused (an anti-join) and equal new keys keep one row."""
    target = of_table(entries, table_name)
    cand = new_rows.select(KEY_FIELD, *VALUE_FIELDS).where(F.col(KEY_FIELD).isNotNull() & (F.col(KEY_FIELD) != ""))
    if unique:
        cand = (cand.groupBy(KEY_FIELD).agg(F.min(F.struct(*VALUE_FIELDS)).alias("_v"))
                .select(KEY_FIELD, "_v.*")
                .join(target.select(KEY_FIELD).distinct(), KEY_FIELD, "left_anti"))
    accepted = cand.select(F.lit(None).cast("long").alias("entry_id"), F.lit(table_name).alias("table_name"),
                           KEY_FIELD, *VALUE_FIELDS, F.lit(None).cast("long").alias("block_number"))
    inserted = accepted.agg(F.count(F.lit(1)).alias("inserted")).withColumn("_one", F.lit(1))
    out = target.select(*accepted.columns).unionByName(accepted).withColumn("_one", F.lit(1))
    return out.join(inserted, "_one").drop("_one")


def table_update(entries: DataFrame, table_name: str = "t_asset",
                 conditions: Sequence[Condition] = (("name", "eq", "fruit"),),
                 values: dict[str, str] | None = None, limit: tuple[int, int] | None = None) -> DataFrame:
    """Set fields on matching rows (within the limit); every row of the table comes back with ``changed``."""
    values = {"item_name": "sold"} if values is None else values
    if KEY_FIELD in values:
        raise ValueError("the key field cannot be updated")
    unknown = set(values) - set(VALUE_FIELDS)
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}")
    t = of_table(entries, table_name)
    hit = matches(conditions)
    if limit is not None:
        chosen = _limited(t.where(hit), limit).select("entry_id", F.lit(True).alias("_chosen"))
        t = t.join(chosen, "entry_id", "left")
        hit = F.coalesce(F.col("_chosen"), F.lit(False))
    t = t.withColumn("changed", hit)
    for field, value in values.items():
        t = t.withColumn(field, F.when(F.col("changed"), F.lit(value)).otherwise(F.col(field)))
    return t.select(*entries.columns, "changed")


def table_remove(entries: DataFrame, table_name: str = "t_asset",
                 conditions: Sequence[Condition] = (("item_name", "eq", "apple"),),
                 limit: tuple[int, int] | None = None) -> DataFrame:
    """Rows that remain after deleting matching rows (within the limit)."""
    t = of_table(entries, table_name)
    if limit is None:
        return t.where(~matches(conditions))
    gone = _limited(t.where(matches(conditions)), limit).select("entry_id")
    return t.join(gone, "entry_id", "left_anti")


def removed_count(before: DataFrame, after: DataFrame) -> int:
    """Rows removed by a change: rows before minus rows after."""
    return before.count() - after.count()


# ---------------------------------------------------------------------------------------------------------
# Key-value tables
# ---------------------------------------------------------------------------------------------------------

def _write_order() -> F.Column:
    return F.struct("block_number", "tx_index", F.col("value").cast("binary"))


def kv_latest(writes: DataFrame) -> DataFrame:
    """Value of each (table, key) after all set operations: last in (block_number, tx_index) order, equal
    positions resolved by the greatest value in byte order.  A partial aggregate, so one hot key costs one
    candidate per task before the shuffle."""
    return (writes.groupBy("table_name", "key")
            .agg(F.max_by(F.struct("value", "block_number", "tx_index"), _write_order()).alias("_w"),
                 F.count(F.lit(1)).alias("writes"))
            .select("table_name", "key", "_w.value", "_w.block_number", "_w.tx_index", "writes"))


def kv_get(latest: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up (table_name, key) rows: found and value (NULL when absent)."""
    hit = latest.select("table_name", "key", "value", F.lit(True).alias("_f"))
    return (lookups.select("table_name", "key").join(hit, ["table_name", "key"], "left")
            .select("table_name", "key", F.coalesce("_f", F.lit(False)).alias("found"), "value"))


def merge_kv_writes(spark: SparkSession, writes: DataFrame, store: str) -> int:
    """Upsert writes into the stored table (last write wins) and return the number of the run.

    Each run stores only the keys it changed, with their deciding (block_number, tx_index) and whether the key is
    new.  Any split into batches, or a batch applied twice, gives the same table."""
    changed = kv_latest(writes).drop("writes")
    old = read_kv_store(spark, store)
    if old is None:
        changed = changed.withColumn("is_new", F.lit(True))
    else:
        before = old.select("table_name", "key", _write_order().alias("_before"))
        changed = (changed.join(before, ["table_name", "key"], "left")
                   .withColumn("is_new", F.col("_before").isNull())
                   .where(F.col("is_new") | (_write_order() > F.col("_before"))).drop("_before"))
    return add_run(spark, store, changed)


def read_kv_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Current rows of the stored table; None before the first run."""
    runs = read_runs(spark, store)
    return None if runs is None else kv_latest(runs).drop("writes")


def _entries(spark, folder): return read_table(spark, folder, "kv_entries")
def table_describe_job(spark, folder): return table_describe(_entries(spark, folder))
def table_append_columns_job(spark, folder): return table_append_columns(_entries(spark, folder))
def table_select_job(spark, folder): return table_select(_entries(spark, folder))
def table_count_job(spark, folder): return table_count(_entries(spark, folder))
def table_update_job(spark, folder): return table_update(_entries(spark, folder))
def table_remove_job(spark, folder): return table_remove(_entries(spark, folder))
def kv_latest_job(spark, folder): return kv_latest(read_table(spark, folder, "kv_writes"))
