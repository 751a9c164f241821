"""Client-side jobs: RPC latency, request/reply matching, deployment records and contract attribution."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.functions.status_codes import v2_status_name
from blockscope.operators.relational import maybe_broadcast
from blockscope.session import scratch_path
from blockscope.sources import client_logs as cl
from blockscope.sources import ledger
from blockscope.sources.snapshots import add_run, read_runs, unseen
from blockscope.sources.tables import read_table


#: Tables that client lines are stored in, with the kinds of line each holds.
LINE_TABLES = {"timing": ["timing"], "frames": ["send", "receive"], "other_lines": ["note", "other"]}


def ingest_client_logs(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Add the parsed lines not stored before to the timing, frame and other-line tables; return all stored lines.

    A line is known by host, file name and line number, so reading a file again, or after a stop, stores it once."""
    parsed = cl.parse_client_lines(lines)
    tables = []
    for name, kinds in LINE_TABLES.items():
        root = os.path.join(store, name)
        rows = parsed.where(F.col("kind").isin(kinds))
        add_run(spark, root, unseen(rows, read_runs(spark, root), ["host", "file_name", "line_no"]))
        tables.append(read_runs(spark, root).select(*parsed.columns))
    return reduce(DataFrame.unionByName, tables)


def rpc_latency(lines: DataFrame) -> DataFrame:
    """Calls, total and mean milliseconds per host, RPC method and outcome, from timing lines of stat logs."""
    t = cl.parse_client_lines(lines.where(F.col("file_name").startswith("stat.log."))).where(F.col("kind") == "timing")
    return (t.groupBy("host", "method", "outcome")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("elapsed_ms").alias("total_ms"))
            .withColumn("mean_ms", F.col("total_ms") / F.col("calls")))


def request_response_pairs(lines: DataFrame, timeout_s: int = 60) -> DataFrame:
    """Each sent frame with its earliest reply of the same host and sequence id at or after the send.

    outcome: 'no_reply' when no reply came within ``timeout_s`` seconds, 'error' when the reply's result is
    not 0x0, else 'ok'.  The equi-join is on (host, seq_id); the time bound is a filter on the pairs."""
    f = cl.parse_client_lines(lines.where(F.col("file_name").startswith("client.log.")))
    sends = f.where((F.col("kind") == "send") & F.col("seq_id").isNotNull()).select(
        "host", "seq_id", "method", F.col("logged_at").alias("sent_at"), F.col("line_no").alias("_sline"))
    replies = f.where((F.col("kind") == "receive") & F.col("seq_id").isNotNull()).select(
        "host", "seq_id", F.col("logged_at").alias("_rt"), F.col("result").alias("_rres"))
    pairs = (sends.join(replies, ["host", "seq_id"], "left")
             .withColumn("_rt", F.when(F.col("_rt") >= F.col("sent_at"), F.col("_rt")))
             .withColumn("_rres", F.when(F.col("_rt").isNotNull(), F.col("_rres"))))
    first = (pairs.groupBy("host", "seq_id", "method", "sent_at", "_sline")
             .agg(F.min_by(F.struct("_rt", "_rres"), F.col("_rt")).alias("_r")))
    in_time = F.col("_r._rt").isNotNull() & (
        F.timestamp_diff("MILLISECOND", F.col("sent_at"), F.col("_r._rt")) <= timeout_s * 1000)
    replied = F.when(in_time, F.col("_r._rt"))
    return first.select(
        "host", "seq_id", "method", "sent_at", replied.alias("replied_at"),
        F.when(in_time, F.timestamp_diff("MILLISECOND", F.col("sent_at"), F.col("_r._rt"))).alias("latency_ms"),
        F.when(in_time, F.col("_r._rres")).alias("result"),
        F.when(~in_time, F.lit("no_reply")).when(F.col("_r._rres") != "0x0", F.lit("error"))
         .otherwise(F.lit("ok")).alias("outcome"))


def latest_deployments(lines: DataFrame) -> DataFrame:
    """Newest recorded address per host, segment and contract name, with its deployment history entry."""
    addrs = cl.recorded_addresses(lines)
    newest = (addrs.groupBy("host", "segment", "contract_name")
              .agg(F.max_by("address", "line_no").alias("address")))
    hist = (cl.deployment_history(lines).groupBy("host", "segment", "address")
            .agg(F.max_by(F.struct("deployed_at", "deploy_block", "deploy_tx"), "line_no").alias("_h")))
    return (newest.join(hist, ["host", "segment", "address"], "left")
            .select("host", "segment", "contract_name", "address", "_h.deployed_at", "_h.deploy_block",
                    "_h.deploy_tx"))


def deployments(lines: DataFrame, abis: DataFrame) -> DataFrame:
    """One entry per address: history lines first, then the largest block, then the smallest host; ABI
    rows with an address fill in addresses without history."""
    hist = cl.deployment_history(lines).select("address", "contract_name", "deployed_at", "deploy_block", "host",
                                               F.lit(0).alias("_pref"))
    from_abi = abis.where(F.col("address").isNotNull()).select(
        F.lower("address").alias("address"), "contract_name", F.lit(None).cast("string").alias("deployed_at"),
        F.lit(None).cast("long").alias("deploy_block"), F.lit(None).cast("string").alias("host"),
        F.lit(1).alias("_pref"))
    both = hist.unionByName(from_abi)
    order = F.struct("_pref", F.coalesce(-F.col("deploy_block"), F.lit(2 ** 62)).alias("_b"),
                     F.coalesce("host", F.lit("￿")).alias("_h"))
    return (both.groupBy("address")
            .agg(F.min_by(F.struct("contract_name", "deployed_at", "deploy_block"), order).alias("_d"))
            .select("address", "_d.*"))


def attribute_contracts(rcpts: DataFrame, deploys: DataFrame) -> DataFrame:
    """Per receipt, the called or created address and its contract name and deployment details."""
    target = F.when(ledger.is_deploy(F.col("to_address")), F.col("contract_address")).otherwise(F.col("to_address"))
    r = rcpts.select("tx_hash", target.alias("target"), "status")
    deploys = maybe_broadcast(deploys)  # few, and a busy contract has very many receipts
    return (r.join(deploys, r["target"] == deploys["address"], "left")
            .select("tx_hash", "target", "contract_name", "deployed_at", "deploy_block", "status"))


def failed_tx_by_reason(attributed: DataFrame) -> DataFrame:
    """Failed receipts per contract and status code, with their share of the contract's receipts.

    The share's denominator is a window over the grouped (contract, code) rows."""
    g = attributed.groupBy("contract_name", F.col("status").alias("code")).agg(F.count(F.lit(1)).alias("failed"))
    total = F.sum("failed").over(Window.partitionBy("contract_name"))
    return (g.withColumn("share", F.col("failed") / total).where(F.col("code") != 0)
            .select("contract_name", "code", v2_status_name("code").alias("status_name"), "failed", "share"))


# ---------------------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "client_text_lines")


def ingest_client_logs_job(spark, folder, store: str | None = None):
    return ingest_client_logs(spark, _lines(spark, folder), store or scratch_path(spark, "client_logs", uuid.uuid4().hex))


def rpc_latency_job(spark, folder): return rpc_latency(_lines(spark, folder))
def request_response_pairs_job(spark, folder): return request_response_pairs(_lines(spark, folder))
def latest_deployments_job(spark, folder): return latest_deployments(_lines(spark, folder))


def _attributed(spark, folder):
    deploys = deployments(_lines(spark, folder), read_table(spark, folder, "contract_abis"))
    rcpts = ledger.receipts(read_table(spark, folder, "ledger_replies"), ["to_address", "contract_address", "status"])
    return attribute_contracts(rcpts, deploys)


def attribute_contracts_job(spark, folder): return _attributed(spark, folder).drop("status")
def failed_tx_by_reason_job(spark, folder): return failed_tx_by_reason(_attributed(spark, folder))
