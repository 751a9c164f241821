"""Lookups of blocks, transactions and receipts, and each sender's activity, on hand-made rows."""

from blockscope.plans import ledger_queries as lq

A, B = ("0x" + digit * 64 for digit in "ab")
ZERO = "0x" + "0" * 40
TX = "tx_hash string, block_hash string, block_number long, tx_index long, from_address string, to_address string, input string"


def transactions(spark):
    return spark.createDataFrame([(A, B, 1, 0, "0x1", "0x2", "0x"), (B, B, 1, 1, "0x1", ZERO, "0x60"), ("0xc", A, 2, 0, "0x3", "0x2", "0x")], TX)


def receipts(spark):
    return spark.createDataFrame([(A, 0, 7, None), (B, 12, 9, "0x9")], "tx_hash string, status long, gas_used long, contract_address string")


def test_blocks_by_number_hash_and_place(spark):
    inner = "array<struct<hash: string, transactionIndex: string>>"
    blocks = spark.createDataFrame([(1, A, 2, [("0xF2", "0x1"), ("0xF1", "0x0")]), (2, B, 0, None)], f"number long, hash string, tx_count long, transactions {inner}")
    ids = spark.createDataFrame([("1",), ("0x2",), (B.upper().replace("X", "x"),), ("latest",), ("earliest",), ("7",), ("what",)], "id string")
    found = {r.id: (r.number, r.tx_hashes) for r in lq.blocks_by_id(blocks, ids, include_txs=True).collect()}
    first, second = (1, ["0xf1", "0xf2"]), (2, [])
    assert list(found[i] for i in ("1", "0x2", "latest", "earliest", "7", "what")) == [first, second, second, first, (None, None), (None, None)]
    assert found[B.upper().replace("X", "x")] == second and len(found) == 7


def test_transactions_by_each_kind_of_key(spark):
    keys = [(1, A.upper().replace("X", "x"), None, None, None), (2, None, B, None, 1), (3, None, None, 2, 0), (4, None, None, 2, 5), (5, None, None, None, None)]
    keys = spark.createDataFrame(keys, "key_id long, tx_hash string, block_hash string, block_number long, tx_index long")
    assert {r.key_id: r.hash for r in lq.transactions_by_key(transactions(spark), keys).collect()} == {1: A, 2: B, 3: "0xc"}


def test_receipts_with_created_contracts_and_sender_activity(spark):
    found = {r.tx_hash: (r.target, r.is_deploy, r.has_receipt, r.status, r.gas_used) for r in lq.transaction_receipts(transactions(spark), receipts(spark)).collect()}
    assert found == {A: ("0x2", False, True, 0, 7), B: ("0x9", True, True, 12, 9), "0xc": ("0x2", False, False, None, None)}
    assert sorted(map(tuple, lq.sender_activity(transactions(spark), receipts(spark)).collect())) == [("0x1", 2, 1, 0, 2, 1, 1), ("0x3", 1, 0, 1, 1, 2, 2)]
