"""Return values, deployments, failures and hourly or per-function summaries on hand-made rows."""

import datetime

from blockscope.plans import client_queries as cq
from blockscope.plans import decoding as dec

NUMBER = "0x" + f"{41:064x}"
CALLS = "tx_hash string, contract_name string, function string, output_types array<string>"


def calls(spark):
    return spark.createDataFrame([("t1", "Vault", "get", ["uint256"]), ("t2", "Vault", "get", ["uint256"]), ("t3", "Vault", "get", ["uint256"]),
                                  ("t4", None, None, None), ("t5", "Vault", "stop", [])], CALLS)


def test_outputs_of_successful_calls_only(spark):
    receipts = spark.createDataFrame([("t1", 0, NUMBER), ("t2", 22, NUMBER), ("t3", 0, "0x12"), ("t4", 0, NUMBER), ("t5", 0, None)],
                                     "tx_hash string, status long, output string")
    found = {r.tx_hash: (r.outputs, r.decode_error) for r in dec.decode_outputs(calls(spark), receipts).collect()}
    assert found == {"t1": (["41"], None), "t3": (None, "malformed"), "t5": ([], None)}


def test_gas_and_time_per_function(spark):
    receipts = spark.createDataFrame([("t1", 0, 10), ("t2", 22, 50), ("t3", 0, 20), ("t5", 0, 5)], "tx_hash string, status long, gas_used long")
    found = {(r.function, r.success): (r.calls, r.gas_total, r.gas_mean) for r in dec.contract_gas_by_function(calls(spark), receipts).collect()}
    assert found == {("get", True): (2, 30, 15.0), ("get", False): (1, 50, 50.0), ("stop", True): (1, 5, 5.0)}
    times = spark.createDataFrame([("n1", "t1", 0.5), ("n2", "t1", 1.5), ("n1", "t2", -1.0), ("n1", "t9", 2.0), ("n1", "t3", None)], "node string, tx_hash string, exec_s double")
    found = {r.function: (r.contract_name, r.executions, r.nodes, r.mean_exec_s, r.max_exec_s) for r in dec.contract_exec_by_function(times, calls(spark)).collect()}
    assert found == {"get": ("Vault", 2, 2, 1.0, 1.5), None: (None, 1, 1, 2.0, 2.0)}


def test_events_per_hour_of_block_time(spark):
    events = spark.createDataFrame([("t1", 1, "0xa", "Sent"), ("t1", 1, "0xa", "Sent"), ("t2", 2, "0xa", "Sent"), ("t3", 3, "0xa", None), ("t4", 9, "0xa", "Sent")],
                                   "tx_hash string, block_number long, address string, event string")
    hour = 3_600_000
    blocks = spark.createDataFrame([(1, 5), (2, hour - 1), (3, hour), (4, None)], "number long, timestamp_ms long")
    found = {(r.hour.astimezone(datetime.timezone.utc).hour, r.event): (r.logs, r.txs) for r in dec.event_volume_hourly(events, blocks).collect()}
    assert found == {(0, "Sent"): (3, 2), (1, None): (1, 1)}


def test_failures_per_called_or_created_contract(spark):
    receipts = spark.createDataFrame([("t1", "0xa", None, 0), ("t2", "0xa", None, 22), ("t3", None, "0xa", 0), ("t4", "0xb", None, 12), ("t5", "0xa", None, 22)],
                                     "tx_hash string, to_address string, contract_address string, status long")
    deployed = spark.createDataFrame([("0xa", "Vault", "2026-03-02", 1)], "address string, contract_name string, deployed_at string, deploy_block long")
    named = cq.attribute_contracts(receipts, deployed)
    assert {r.tx_hash: (r.target, r.contract_name, r.deploy_block) for r in named.collect()} == {
        **{tx: ("0xa", "Vault", 1) for tx in ("t1", "t2", "t3", "t5")}, "t4": ("0xb", None, None)}
    assert sorted(map(tuple, cq.failed_tx_by_reason(named.where("contract_name IS NOT NULL")).collect())) == [("Vault", 22, "Revert instruction", 2, 0.5)]
