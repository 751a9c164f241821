"""Missing blocks and receipts of a made-up export."""

import json
import random

import pytest

from blockscope.plans import export_gaps

REPLIES = "reply_id long, method string, params string, fetched_at string, body string"
ERROR = json.dumps({"id": 1, "jsonrpc": "2.0", "error": {"code": -1, "message": "busy"}})


def block(height, *hashes):
    return {"number": hex(height), "hash": f"0xb{height}", "transactions": [{"hash": h} for h in hashes]}


@pytest.mark.parametrize("heights_per_range", [1, 7, 100_000])
def test_runs_of_missing_blocks(spark, monkeypatch, heights_per_range):
    monkeypatch.setattr(export_gaps, "HEIGHTS_PER_RANGE", heights_per_range)
    chance = random.Random(5)
    exported, failed = chance.sample(range(10, 60), 25), [chance.randrange(5, 70) for _ in range(30)]
    rows = [(k, "getBlockByNumber", f'[1, "{hex(h)}", true]', None, json.dumps(block(h))) for k, h in enumerate(exported)]
    rows += [(100 + k, "getBlockByNumber", f'[1, "{hex(h)}", true]', None, ERROR) for k, h in enumerate(failed)]
    rows += [(200, "getBlockByNumber", '[1, "latest", true]', None, ERROR), (201, "getBlockByNumber", None, None, "cut o")]
    expected, run = {}, None
    for height in range(min(exported + failed), max(exported + failed) + 1):
        if height in exported:
            run = None
            continue
        run = height if run is None else run
        expected[run] = (height, height - run + 1, expected.get(run, (0, 0, 0))[2] + failed.count(height))
    found = {r.from_block: (r.to_block, r.missing, r.errors) for r in export_gaps.missing_blocks(spark.createDataFrame(rows, REPLIES)).collect()}
    assert found == expected


def test_missing_receipts(spark):
    rows = [(1, "getBlockByNumber", '[1, "0x4"]', None, json.dumps({"jsonrpc": "2.0", "result": block(4, "0xAA", "0xbb")})), (2, "getBlockByNumber", '[1, "0x5"]', None, json.dumps(block(5, "0xaa"))),
            (3, "getTransactionReceipt", '[1, "0xBB"]', None, json.dumps({"transactionHash": "0xBb"})), (4, "getTransactionReceipt", '[1, "0xaA"]', None, ERROR),
            (5, "getTransactionReceipt", '[1, "0xaa"]', None, ERROR), (6, "getTransactionReceipt", '[1, "0xcc"]', None, "{"), (7, "getTransactionReceipt", '[1, "0xbb"]', None, ERROR)]
    found = {tuple(r) for r in export_gaps.ledger_export_gaps(spark.createDataFrame(rows, REPLIES)).collect()}
    assert found == {("receipt", 4, "0xaa", 4, 1, 2), ("receipt", None, "0xcc", None, 1, 0)}


def test_complete_and_empty_exports_lack_nothing(spark):
    rows = [(1, "getBlockByNumber", '[1, "0x4"]', None, json.dumps(block(4)))]
    assert export_gaps.ledger_export_gaps(spark.createDataFrame(rows, REPLIES)).count() == 0
    assert export_gaps.ledger_export_gaps(spark.createDataFrame([], REPLIES)).count() == 0
