"""Ledger lookups and chain totals over an export of JSON-RPC replies.

A chain client answers one block, transaction or receipt per network call; here the lookup keys are a
DataFrame and every lookup is one equi-join against the typed tables of :mod:`blockscope.sources.ledger`.
The ``*_job`` functions read the tables of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.functions.columns import (
    bare_hex,
    hex_to_long,
    norm_hex,
    parse_time,
    seconds,
)
from blockscope.functions.status_codes import v2_status_name, v3_status_name
from blockscope.plans import probe_metrics as pm
from blockscope.session import scratch_path
from blockscope.sources import ledger
from blockscope.sources.tables import read_table, write_table

# ---------------------------------------------------------------------------------------------------------
# Typed tables and ingest
# ---------------------------------------------------------------------------------------------------------


def ledger_transactions_with_receipts(replies: DataFrame) -> DataFrame:
    """One row per distinct transaction of the block replies, with its receipt's status, gas and log count."""
    txs = ledger.transactions(replies)
    rc = ledger.receipts(replies, ["status", "gas_used", "logs"]).select("tx_hash", "status", "gas_used",
                                         F.coalesce(F.size("logs"), F.lit(0)).cast("int").alias("log_count"))
    return (txs.join(rc, "tx_hash", "left")
            .select("tx_hash", "block_number", "block_hash", "tx_index", "from_address", "to_address", "input",
                    "status", "gas_used",
                    F.when(F.col("status").isNotNull(), F.col("log_count")).alias("log_count")))


def ingest_ledger_export(replies: DataFrame, out_dir: str) -> DataFrame:
    """Write rejects, blocks, transactions, receipts and logs (topics as a list) under ``out_dir``, and
    return the transaction table joined to its receipts, read back from what was written."""
    out = out_dir.rstrip("/")
    write_table(ledger.rejected_replies(replies), f"{out}/rejects")
    write_table(ledger.blocks(replies).drop("transactions"), f"{out}/blocks")
    write_table(ledger.transactions(replies), f"{out}/transactions")
    rc = ledger.receipts(replies)
    write_table(rc.drop("logs"), f"{out}/receipts")
    write_table(ledger.logs(rc), f"{out}/logs")
    write_table(ledger_transactions_with_receipts(replies), f"{out}/transactions_with_receipts")
    return replies.sparkSession.read.parquet(f"{out}/transactions_with_receipts")


# ---------------------------------------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------------------------------------

def classify_block_ids(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Tag requested block ids: a '0x' + 64-hex hash, a decimal or short-hex number, 'latest' or 'earliest'."""
    t = F.lower(F.trim(F.col(id_col)))
    kind = (F.when(t.rlike(r"^0x[0-9a-f]{64}$"), F.lit("hash"))
            .when(t.rlike(r"^[0-9]+$") | t.rlike(r"^0x[0-9a-f]{1,16}$"), F.lit("number"))
            .when(t == "latest", F.lit("latest")).when(t == "earliest", F.lit("earliest")))
    number = F.when(t.startswith("0x"), hex_to_long(t)).otherwise(t.try_cast("long"))
    return ids.withColumn("_kind", kind).withColumn("_hash", F.when(kind == "hash", t)).withColumn(
        "_number", F.when(kind == "number", number))


def blocks_by_id(block_rows: DataFrame, ids: DataFrame, include_txs: bool = False) -> DataFrame:
    """One row per requested id with the matched block's number, hash, transaction count and, with
    ``include_txs``, its transaction hashes in index order.  Unmatched or malformed ids keep NULLs.

    'latest' and 'earliest' resolve through a one-row aggregate joined on the id kind; hashes and numbers are
    equi-joins, so no id is ever compared with every block."""
    tx_hashes = F.transform(
        F.array_sort(F.transform(F.coalesce("transactions", F.array()),
                                 lambda t: F.struct(hex_to_long(t["transactionIndex"]).alias("i"),
                                                    norm_hex(t["hash"]).alias("h")))),
        lambda s: s["h"])
    b = block_rows.select("number", "hash", "tx_count",
                          (tx_hashes if include_txs else F.lit(None).cast("array<string>")).alias("tx_hashes"))
    ends = b.agg(F.max("number").alias("latest"), F.min("number").alias("earliest"))
    ends = ends.select(F.explode(F.create_map(F.lit("latest"), F.col("latest"), F.lit("earliest"),
                                              F.col("earliest"))).alias("_kind", "_end_number"))
    req = classify_block_ids(ids).join(ends, "_kind", "left")
    req = req.withColumn("_want", F.coalesce("_number", "_end_number"))
    by_hash = req.where(F.col("_kind") == "hash").join(b, F.col("_hash") == b["hash"], "left")
    by_number = req.where(F.col("_kind") != "hash").join(b, F.col("_want") == b["number"], "left")
    unknown = req.where(F.col("_kind").isNull()).select(
        "id", *[F.lit(None).cast(t).alias(c) for c, t in
                (("number", "long"), ("hash", "string"), ("tx_count", "long"), ("tx_hashes", "array<string>"))])
    cols = ["id", "number", "hash", "tx_count", "tx_hashes"]
    return by_hash.select(*cols).unionByName(by_number.select(*cols)).unionByName(unknown.select(*cols))


def latest_block(block_rows: DataFrame) -> DataFrame:
    """The chain head: largest number, ties to the smallest hash (a one-row top-k)."""
    return (block_rows.orderBy(F.col("number").desc_nulls_last(), F.col("hash").asc()).limit(1)
            .select("number", "hash", "timestamp_ms", "tx_count"))


def transactions_by_key(txs: DataFrame, keys: DataFrame) -> DataFrame:
    """Transactions for key rows (key_id, tx_hash, block_hash, block_number, tx_index).

    A key uses its hash if set, else (block hash, index), else (block number, index); each kind is its own
    equi-join, and the three results are concatenated."""
    k = keys.select("key_id", F.when(F.col("tx_hash").isNotNull(), norm_hex("tx_hash")).alias("_h"),
                    F.when(F.col("block_hash").isNotNull(), norm_hex("block_hash")).alias("_bh"),
                    F.col("block_number").cast("long").alias("_bn"), F.col("tx_index").cast("long").alias("_ix"))
    t = txs.select(F.col("tx_hash").alias("hash"), "block_hash", "block_number", "tx_index", "from_address",
                   "to_address", "input")
    cols = ["key_id", "hash", "block_hash", "block_number", "tx_index", "from_address", "to_address", "input"]
    by_hash = k.where(F.col("_h").isNotNull()).join(t, F.col("_h") == t["hash"]).select(*cols)
    by_bh = (k.where(F.col("_h").isNull() & F.col("_bh").isNotNull())
             .join(t, (F.col("_bh") == t["block_hash"]) & (F.col("_ix") == t["tx_index"])).select(*cols))
    by_bn = (k.where(F.col("_h").isNull() & F.col("_bh").isNull())
             .join(t, (F.col("_bn") == t["block_number"]) & (F.col("_ix") == t["tx_index"])).select(*cols))
    return by_hash.unionByName(by_bh).unionByName(by_bn)


def transaction_receipts(txs: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Receipt per transaction (left join on hash); deployments take the created contract address."""
    r = rcpts.select("tx_hash", "status", "gas_used", "contract_address", F.lit(True).alias("_has"))
    deploy = ledger.is_deploy(F.col("to_address"))
    return (txs.join(r, "tx_hash", "left")
            .select("tx_hash", "block_number", "tx_index", "from_address",
                    F.when(deploy, F.col("contract_address")).otherwise(F.col("to_address")).alias("target"),
                    deploy.alias("is_deploy"), F.coalesce("_has", F.lit(False)).alias("has_receipt"),
                    "status", "gas_used"))


def receipt_status(rcpts: DataFrame) -> DataFrame:
    return rcpts.select("tx_hash", "block_number", F.lit(2).alias("version"), F.col("status").alias("code"),
                        v2_status_name("status").alias("status_name"),
                        F.coalesce(F.col("status") == 0, F.lit(False)).alias("success"))


def status_names_by_protocol(rcpts: DataFrame) -> DataFrame:
    """Per status code that occurs, its receipts and what it means under protocol v2 and v3."""
    counts = rcpts.where(F.col("status").isNotNull()).groupBy(F.col("status").alias("code")).agg(F.count(F.lit(1)).alias("receipts"))
    return counts.select("code", "receipts", v2_status_name("code").alias("v2_name"), v3_status_name("code").alias("v3_name"))


def transaction_totals(rcpts: DataFrame) -> DataFrame:
    return rcpts.agg(F.max("block_number").alias("block_number"), F.count(F.lit(1)).alias("tx_total"),
                     F.count_if(F.col("status") != 0).alias("failed_total"))


def pending_transactions(submits: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Submitted hashes with no receipt in the export (an anti-join), with their submission summary."""
    s = submits.select(norm_hex("tx_hash").alias("tx_hash"), "submit_id", "host", "submitted_at")
    pending = s.join(rcpts.select("tx_hash"), "tx_hash", "left_anti")
    return (pending.groupBy("tx_hash")
            .agg(F.count(F.lit(1)).alias("submits"), F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted"),
                 F.min_by("host", F.struct("submitted_at", "submit_id")).alias("host")))


_HASH_0X = r"^0x[0-9a-fA-F]{64}$"
_ADDR_0X = r"^0x[0-9a-fA-F]{40}$"


def _rule_flags(obj: str, raw: str) -> list[tuple[str, Column]]:
    """(rule, broken) pairs for one object kind; ``raw`` is the struct of raw JSON text fields."""
    def bad_hash(c):
        return F.coalesce(~F.col(f"{raw}.{c}").rlike(_HASH_0X), F.lit(True))

    def bad_addr(c, optional=False):
        v = F.col(f"{raw}.{c}")
        return F.when(v.isNull(), F.lit(not optional)).otherwise(~v.rlike(_ADDR_0X))

    height_bad = hex_to_long(f"{raw}.blockNumber").isNull()
    if obj == "transaction":
        required = [F.col(f"{raw}.{c}").isNull() for c in ("hash", "from", "nonce", "gas", "input", "blockNumber")]
        return [("hash_64", bad_hash("hash") | bad_hash("blockHash")),
                ("address_40", bad_addr("from") | bad_addr("to", optional=True)),
                ("height_range", height_bad),
                ("required_fields", F.greatest(*required))]
    return [("hash_64", bad_hash("transactionHash") | bad_hash("blockHash")),
            ("address_40", bad_addr("from") | bad_addr("to", optional=True) | bad_addr("contractAddress")),
            ("height_range", height_bad),
            ("required_fields", F.lit(False))]  # no field is required of a receipt


def identifier_audit(replies: DataFrame) -> DataFrame:
    """Objects checked and objects breaking each identifier rule, for transactions inside block replies and for
    receipts.  Every occurrence counts, objects without a hash too.  One aggregate per object kind counts all rules;
    its single row becomes one row per rule."""
    objects = {"transaction": ledger.transaction_occurrences(ledger.block_fetches(replies, need_hash=False)),
               "receipt": ledger.receipt_fetches(replies, need_hash=False)}
    parts = []
    for kind, rows in objects.items():
        flags = _rule_flags(kind, "_raw")
        counts = rows.agg(F.count(F.lit(1)).alias("checked"), *[F.count_if(bad).alias(rule) for rule, bad in flags])
        rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("bad")) for rule, _ in flags])
        parts.append(counts.select(F.lit(kind).alias("object"), "checked", F.explode(rules).alias("r")))
    return parts[0].unionByName(parts[1]).select("object", "r.rule", "checked", "r.bad")


# ---------------------------------------------------------------------------------------------------------
# Chain activity
# ---------------------------------------------------------------------------------------------------------

def network_summary(tx_probes: DataFrame, block_probes: DataFrame, replies: DataFrame) -> DataFrame:
    """Node labels and count with the chain head height and distinct committed transactions."""
    b = ledger.block_fetches(replies, columns=["number", "transactions"])
    head = ledger.block_fetches(replies, columns=["number"]).agg(F.max("number").alias("latest_height"))
    txs = (b.select(F.explode("transactions").alias("t")).select(F.lower("t.hash").alias("h"))
           .where(F.col("h").isNotNull()).agg(F.count_distinct("h").alias("total_txs")))
    summary = head.withColumn("_one", F.lit(1)).join(txs.withColumn("_one", F.lit(1)), "_one")
    nodes = pm.node_labels(tx_probes, block_probes).withColumn("_one", F.lit(1))
    return nodes.join(summary, "_one", "left").select("node", "label", "node_count", "latest_height", "total_txs")


def hourly_commit_throughput(block_rows: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", F.timestamp_millis("timestamp_ms"))
    return (block_rows.where(F.col("timestamp_ms").isNotNull()).groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("blocks"), F.count_if(F.col("tx_count") == 0).alias("empty_blocks"),
                 F.sum("tx_count").alias("txs"))
            .withColumn("tps", F.col("txs") / F.lit(3600.0))
            .select("hour", "blocks", "empty_blocks", "txs", "tps"))


def sender_activity(txs: DataFrame, rcpts: DataFrame) -> DataFrame:
    tr = transaction_receipts(txs, rcpts)
    return (tr.groupBy("from_address")
            .agg(F.count(F.lit(1)).alias("txs"), F.count_if(F.col("status") != 0).alias("failed"),
                 F.count_if(~F.col("has_receipt")).alias("no_receipt"),
                 F.count_distinct("target").alias("targets"), F.min("block_number").alias("first_block"),
                 F.max("block_number").alias("last_block")))


def distinct_senders_approx(replies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders per day with the exact number of distinct transactions.

    Repeated fetches are removed first, so each task holds one sketch a day, not one for each transaction."""
    occ = ledger.transaction_occurrences(ledger.block_fetches(replies))
    day = F.to_date(F.timestamp_millis("timestamp_ms"))
    sent = occ.where(F.col("timestamp_ms").isNotNull()).select(day.alias("day"), "tx_hash", "from_address").distinct()
    return sent.groupBy("day").agg(F.approx_count_distinct("from_address", rsd).alias("senders"),
                                   F.count("tx_hash").alias("txs"))


def node_height_lag(block_probes: DataFrame, block_rows: DataFrame) -> DataFrame:
    ends = pm.probe_rows(block_probes, "block_commit_duration_end").where(F.col("block_height").isNotNull())
    per_node = ends.groupBy("node").agg(
        F.max("block_height").alias("node_height"),
        F.max_by("measure_time", F.struct("block_height", "line_no")).alias("_t"))
    head = block_rows.agg(F.max("number").alias("head")).withColumn("_one", F.lit(1))
    return (per_node.withColumn("_one", F.lit(1)).join(head, "_one", "left")
            .select("node", "node_height", "head", (F.col("head") - F.col("node_height")).alias("lag"),
                    parse_time("_t").alias("last_commit")))


def probe_ledger_reconciliation(tx_probes: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Each node's logged commit heights for a transaction against the receipt's block number."""
    ends = (pm.probe_rows(tx_probes, "tx_delay_end").where(F.col("tx_hash").isNotNull())
            .select("node", bare_hex("tx_hash").alias("tx_hash"), "block_height"))
    heights = ends.groupBy("node", "tx_hash").agg(F.array_sort(F.collect_set("block_height")).alias("probe_heights"))
    r = rcpts.select(bare_hex("tx_hash").alias("tx_hash"), F.col("block_number").alias("ledger_height"),
                     F.lit(True).alias("_has"))
    status = (F.when(F.col("_has").isNull(), F.lit("missing"))
              .when(F.col("probe_heights") == F.array(F.col("ledger_height")), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return heights.join(r, "tx_hash", "left").select("node", "tx_hash", "probe_heights", "ledger_height",
                                                      status.alias("status"))


def tx_lifecycle_breakdown(submits: DataFrame, tx_probes: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Per transaction over all nodes: submission, first pool entry, first commit, longest queue time, mean
    execution time and receipt status.

    All sources are stacked into one long table keyed by the bare hash and reduced by a single grouped
    aggregate, so the job shuffles once instead of once per source."""
    def part(df, **cols):
        names = ["tx_hash", "is_key", "submitted_at", "pool_t", "commit_t", "queue_s", "exec_s", "block_number",
                 "status"]
        types = {"is_key": "boolean", "submitted_at": "timestamp", "pool_t": "timestamp_ntz",
                 "commit_t": "timestamp_ntz", "queue_s": "double", "exec_s": "double", "block_number": "long",
                 "status": "long", "tx_hash": "string"}
        return df.select(*[(cols[n] if n in cols else F.lit(None)).cast(types[n]).alias(n) for n in names])

    starts = pm.probe_rows(tx_probes, "tx_delay_start")
    ends = pm.probe_rows(tx_probes, "tx_delay_end")
    queue = pm.tx_queue_delay(tx_probes)
    execs = pm.probe_rows(tx_probes, "contract_time")
    stacked = (part(submits, tx_hash=bare_hex("tx_hash"), is_key=F.lit(True), submitted_at=F.col("submitted_at"))
               .unionByName(part(starts.where(F.col("tx_hash").isNotNull()), tx_hash=bare_hex("tx_hash"),
                                 is_key=F.lit(True), pool_t=parse_time("measure_time")))
               .unionByName(part(ends, tx_hash=bare_hex("tx_hash"), commit_t=parse_time("measure_time")))
               .unionByName(part(queue, tx_hash=bare_hex("tx_hash"), queue_s=F.col("delay_s")))
               .unionByName(part(execs, tx_hash=bare_hex("tx_hash"), exec_s=seconds("duration")))
               .unionByName(part(rcpts, tx_hash=bare_hex("tx_hash"), block_number=F.col("block_number"),
                                 status=F.col("status"))))
    return (stacked.where(F.col("tx_hash").isNotNull()).groupBy("tx_hash")
            .agg(F.max("is_key").alias("_key"), F.min("submitted_at").alias("first_submitted"),
                 F.min("pool_t").alias("first_pool"), F.min("commit_t").alias("first_commit"),
                 F.max("queue_s").alias("max_queue_s"), F.avg("exec_s").alias("mean_exec_s"),
                 F.max("block_number").alias("block_number"), F.max("status").alias("status"))
            .where(F.col("_key")).drop("_key"))


# ---------------------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------------------

def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_replies")


def _sent_and_received(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions and receipts with what :func:`transaction_receipts` reads of them."""
    return (ledger.transactions(replies, ["block_number", "tx_index", "from_address", "to_address"]),
            ledger.receipts(replies, ["status", "gas_used", "contract_address"]))


def latest_block_job(spark, folder):
    return latest_block(ledger.blocks(_replies(spark, folder), ["number", "timestamp_ms", "tx_count"]))


def transaction_receipts_job(spark, folder):
    return transaction_receipts(*_sent_and_received(_replies(spark, folder)))


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.receipts(_replies(spark, folder), ["block_number", "status"])


def receipt_status_job(spark, folder): return receipt_status(_outcomes(spark, folder))
def status_names_by_protocol_job(spark, folder): return status_names_by_protocol(_outcomes(spark, folder))
def transaction_totals_job(spark, folder): return transaction_totals(_outcomes(spark, folder))
def identifier_audit_job(spark, folder): return identifier_audit(_replies(spark, folder))


def pending_transactions_job(spark, folder):
    return pending_transactions(read_table(spark, folder, "tx_submits"), _outcomes(spark, folder))


def network_summary_job(spark, folder):
    return network_summary(pm._tx(spark, folder), pm._blk(spark, folder), _replies(spark, folder))


def hourly_commit_throughput_job(spark, folder):
    return hourly_commit_throughput(ledger.blocks(_replies(spark, folder), ["timestamp_ms", "tx_count"]))


def sender_activity_job(spark, folder):
    return sender_activity(*_sent_and_received(_replies(spark, folder)))


def distinct_senders_approx_job(spark, folder): return distinct_senders_approx(_replies(spark, folder))


def node_height_lag_job(spark, folder):
    return node_height_lag(pm._blk(spark, folder), ledger.block_fetches(_replies(spark, folder), columns=["number"]))


def probe_ledger_reconciliation_job(spark, folder):
    return probe_ledger_reconciliation(pm._tx(spark, folder), _outcomes(spark, folder))


def tx_lifecycle_breakdown_job(spark, folder):
    return tx_lifecycle_breakdown(read_table(spark, folder, "tx_submits"), pm._tx(spark, folder), _outcomes(spark, folder))


def ingest_ledger_export_job(spark, folder, out_dir: str | None = None):
    out = out_dir or scratch_path(spark, "ledger_export", uuid.uuid4().hex)
    return ingest_ledger_export(_replies(spark, folder), out)
