"""Writing jobs keep what earlier runs wrote, and audits count every object."""

import json
import os
import tempfile
from types import SimpleNamespace

import pytest

from blockscope.plans import ledger_queries as lq
from blockscope.plans.ingest import ingest_probe_logs
from blockscope.session import checkpoint_dir


def test_ingesting_one_node_keeps_the_others(spark):
    out = tempfile.mkdtemp(prefix="t-probes-")

    def ingest(*rows):
        return ingest_probe_logs(spark.createDataFrame(
            rows, "node string, probe string, line_no long, measure_time string, duration string"), out)

    def bad():
        rows = spark.read.parquet(os.path.join(out, "bad_values")).where("bad > 0").collect()
        return {(r.node, r.probe, r.column_name): r.bad for r in rows}

    good = "2026-03-02 10:00:00"
    ingest(("a", "p", 2, "N/A", "1s"), ("a", "p", 3, good, "12ms"), ("b", "p", 2, "N/A", None))
    assert bad() == {("a", "p", "measure_time"): 1, ("a", "p", "duration"): 1, ("b", "p", "measure_time"): 1}
    stored = ingest(("a", "p", 2, good, "1s"), ("a", "p", 3, good, "12ms"))
    assert bad() == {("a", "p", "duration"): 1, ("b", "p", "measure_time"): 1}
    assert sorted((r.node, r.seq) for r in stored.collect()) == [("a", 2), ("a", 3), ("b", 2)]


def reply_rows(spark, *replies):
    rows = [(i, method, None, body if isinstance(body, str) else json.dumps(body)) for i, (method, body) in enumerate(replies)]
    return spark.createDataFrame(rows, "reply_id long, method string, params string, body string").selectExpr(
        "*", "timestamp '2026-03-02 10:00:00' AS fetched_at")


def test_identifier_audit_counts_objects_without_a_hash(spark):
    h, a = "0x" + "Ab" * 32, "0x" + "1" * 40
    tx = {"hash": h, "blockHash": h, "from": a, "nonce": "0x1", "gas": "0x1", "input": "0x", "blockNumber": "0x1"}
    receipt = {"transactionHash": h, "blockHash": h, "from": a, "contractAddress": a, "blockNumber": "0x1"}

    def without(fields, name):
        return {k: v for k, v in fields.items() if k != name}

    replies = reply_rows(
        spark,
        ("getBlockByNumber", {"id": 1, "jsonrpc": "2.0", "result": {"hash": h, "transactions": [tx, without(tx, "hash")]}}),
        ("getBlockByNumber", {"transactions": [without(tx, "nonce")]}),
        ("getTransactionReceipt", {"id": 1, "jsonrpc": "2.0", "result": receipt}),
        ("getTransactionReceipt", without(receipt, "transactionHash")),
        ("getTransactionReceipt", {"id": 1, "jsonrpc": "2.0", "result": None}),
        ("getTransactionReceipt", {"id": 1, "jsonrpc": "2.0", "error": {"code": 1, "message": "made up"}}),
        ("getTransactionReceipt", '{"transactionHash": "0x'))
    got = {(r.object, r.rule): (r.checked, r.bad) for r in lq.identifier_audit(replies).collect()}
    assert got == {
        ("transaction", "hash_64"): (3, 1), ("transaction", "address_40"): (3, 0),
        ("transaction", "height_range"): (3, 0), ("transaction", "required_fields"): (3, 2),
        ("receipt", "hash_64"): (2, 1), ("receipt", "address_40"): (2, 0),
        ("receipt", "height_range"): (2, 0), ("receipt", "required_fields"): (2, 0)}


def test_senders_and_transactions_of_a_day_ignore_repeated_fetches(spark):
    txs = [{"hash": f"0x{i:064x}", "from": f"0x{i % 3:040x}"} for i in range(9)]
    block = ("getBlockByNumber", {"hash": "0x1", "timestamp": hex(1_772_000_000_000), "transactions": txs})
    (row,) = lq.distinct_senders_approx(reply_rows(spark, block, block)).collect()
    assert (row.senders, row.txs) == (3, 9)


def test_cluster_without_shared_checkpoint_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
