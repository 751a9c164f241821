"""Ingest and merge jobs that write tables: typed probe tables, the all-metrics report, and incremental merges
of ledger replies and key-value writes that can be rerun or resumed without changing the result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.plans import probe_metrics as pm
from blockscope.plans.keyed_tables import kv_latest, merge_kv_writes, read_kv_store
from blockscope.session import scratch_path
from blockscope.sources import ledger
from blockscope.sources.probes import PARSED_COLUMNS, probe_value_audit, typed_probe_rows
from blockscope.sources.snapshots import add_run, compact_runs, read_runs, unseen
from blockscope.sources.tables import read_table, write_table


#: Lines of one probe file that are written together.
ROWS_PER_FILE = 2_000_000


def all_probe_rows(tx_probes: DataFrame, block_probes: DataFrame) -> DataFrame:
    return tx_probes.unionByName(block_probes, allowMissingColumns=True)


def ingest_probe_logs(probe_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write typed probe rows partitioned by node and probe, plus per-probe counts of bad values.

    Writing replaces only the (node, probe) partitions present in the input, so a rerun after a stop rewrites
    the same partitions instead of appending duplicates, and other nodes' tables stay.  A partition is written in
    files of up to ``ROWS_PER_FILE`` consecutive lines, so one busy node is no single task's work."""
    typed = typed_probe_rows(probe_rows)
    spread = typed.repartition("node", "probe", F.floor(F.col("seq") / ROWS_PER_FILE))
    write_table(spread, os.path.join(out_dir, "probes"), partition_by=["node", "probe"])
    counts = typed.groupBy("node", "probe").agg(
        *[F.count_if(F.array_contains("bad_fields", c)).alias(c) for c in PARSED_COLUMNS])
    write_table(counts.unpivot(["node", "probe"], PARSED_COLUMNS, "column_name", "bad"),
                os.path.join(out_dir, "bad_values"), partition_by=["node", "probe"])
    stored = probe_rows.sparkSession.read.parquet(os.path.join(out_dir, "probes"))
    return stored.select(*typed.columns)


def node_performance_report(tx_probes: DataFrame, block_probes: DataFrame, out_dir: str) -> DataFrame:
    """Write every dashboard series, distribution and share for all nodes; return (result, rows) per table."""
    spark = tx_probes.sparkSession
    written = []
    for name, df in pm.node_performance_report(tx_probes, block_probes).items():
        path = os.path.join(out_dir, name)
        write_table(df, path)
        written.append((name, path))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("result"), "rows")
             for n, p in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------------------
# Ledger replies merged run by run
# ---------------------------------------------------------------------------------------------------------

#: Key column of each table that replies are merged into.
LEDGER_KEYS = {"receipts": "tx_hash", "blocks": "hash", "transactions": "tx_hash"}


def _latest_fetch(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the latest fetch wins, then the largest reply id."""
    cols = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "reply_id")).alias("_v")).select(key, "_v.*"))


def read_ledger_store(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Current rows of a stored ledger table ('receipts', 'blocks' or 'transactions')."""
    return _latest_fetch(read_runs(spark, os.path.join(store, name)).drop("run"), LEDGER_KEYS[name])


def ledger_incremental_merge(spark: SparkSession, replies: DataFrame, store: str) -> DataFrame:
    """Upsert the replies not merged before into the stored receipts, blocks and transactions; return the receipts.

    ``<store>/applied`` records every merged reply by id and fetch time, however late it arrived.  It is written
    last: a run stopped earlier is repeated by the next one, which changes nothing, as the latest fetch of a hash
    wins in any order.  Each run writes only the winners among its own replies; readers pick the latest of them."""
    applied = os.path.join(store, "applied")
    reply_key = ["reply_id", "fetched_at"]
    done = read_runs(spark, applied)
    new = unseen(replies, done, reply_key)
    if done is None or not new.isEmpty():
        block_rows = ledger.block_fetches(new)
        tables = {
            "receipts": ledger.receipt_fetches(new).select("tx_hash", "block_number", "status", *reply_key),
            "blocks": block_rows.select("hash", "number", "timestamp_ms", "tx_count", *reply_key),
            "transactions": ledger.transaction_occurrences(block_rows).select(
                "tx_hash", "block_number", "tx_index", "from_address", "to_address", *reply_key),
        }
        for name, rows in tables.items():
            add_run(spark, os.path.join(store, name), _latest_fetch(rows, LEDGER_KEYS[name]))
        add_run(spark, applied, new.select(*reply_key))
    return read_ledger_store(spark, store, "receipts").select("tx_hash", "block_number", "status", *reply_key)


# ---------------------------------------------------------------------------------------------------------
# Key-value writes merged run by run
# ---------------------------------------------------------------------------------------------------------

def keyed_table_merge(spark: SparkSession, writes: DataFrame, store: str) -> DataFrame:
    """Apply writes to the stored table in one upsert and return its current rows; the last write in chain order
    wins, so writes may come in any split and more than once.  :func:`merge_report` counts the keys each run
    changed."""
    merge_kv_writes(spark, writes, store)
    return read_kv_store(spark, store)


def merge_report(spark: SparkSession, store: str) -> DataFrame:
    """Keys inserted and updated by each run that changed the stored table."""
    return read_runs(spark, store, as_written=True).groupBy("run").agg(F.count_if("is_new").alias("inserted"),
                                                      F.count_if(~F.col("is_new")).alias("updated"))


# ---------------------------------------------------------------------------------------------------------
# Compaction: reads after it touch one folder, however many runs were merged before
# ---------------------------------------------------------------------------------------------------------

def compact_ledger_store(spark: SparkSession, store: str) -> None:
    """Fold the runs of a store filled by :func:`ledger_incremental_merge` into the current row of each hash."""
    for name, key in LEDGER_KEYS.items():
        compact_runs(spark, os.path.join(store, name), lambda rows, key=key: _latest_fetch(rows, key))
    compact_runs(spark, os.path.join(store, "applied"), DataFrame.distinct)


def compact_kv_store(spark: SparkSession, store: str) -> None:
    """Fold the runs of a store filled by :func:`keyed_table_merge` into the current row of each key."""
    compact_runs(spark, store, lambda rows: kv_latest(rows).drop("writes").withColumn("is_new", F.lit(False)))


def compact_row_stores(spark: SparkSession, roots: list[str]) -> None:
    """Gather the runs of tables whose rows are all kept, such as parsed client lines or the log of chain changes."""
    for root in roots:
        compact_runs(spark, root)


# ---------------------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------------------

def _out(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name, uuid.uuid4().hex)


def ingest_probe_logs_job(spark, folder, out_dir: str | None = None):
    rows = all_probe_rows(pm._tx(spark, folder), pm._blk(spark, folder))
    return ingest_probe_logs(rows, out_dir or _out(spark, "probe_ingest"))


def probe_value_audit_job(spark, folder):
    return probe_value_audit(all_probe_rows(pm._tx(spark, folder), pm._blk(spark, folder)))


def node_performance_report_job(spark, folder, out_dir: str | None = None):
    return node_performance_report(pm._tx(spark, folder), pm._blk(spark, folder),
                                   out_dir or _out(spark, "performance_report"))


def ledger_incremental_merge_job(spark, folder, store: str | None = None):
    return ledger_incremental_merge(spark, read_table(spark, folder, "ledger_replies"),
                                    store or _out(spark, "ledger_store"))


def keyed_table_merge_job(spark, folder, store: str | None = None):
    return keyed_table_merge(spark, read_table(spark, folder, "kv_writes"), store or _out(spark, "kv_store"))
