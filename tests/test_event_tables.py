"""Typed event tables, subscriptions by argument value, and identifiers of signatures, on hand-made logs."""

import json
import os
from decimal import Decimal

import pytest
from blockscope.plans.decoding import abi_registry, signature_hashes

VAULT, OTHER, UNKNOWN = ("0x" + digit * 40 for digit in "abc")
SENT = "Sent(address,uint256,string,bool)"
LOG = "tx_hash string, log_index int, block_number long, address string, data string, topics array<string>, topic0 string"


def event(name, *inputs, anonymous=False):
    return {"type": "event", "name": name, "anonymous": anonymous,
            "inputs": [{"name": n, "type": t, "indexed": indexed} for n, t, indexed in inputs]}


ABI = [
    event("Sent", ("from", "address", True), ("amount", "uint256", False), ("label", "string", True), ("", "bool", False)),
    event("Note", ("kind", "uint8", True), ("text", "string", False), anonymous=True),
]


def word(value):
    return f"{value:064x}"


def log(tx, address, topics, data, block=5):
    return (tx, 0, block, address, "0x" + data, topics, topics[0] if topics else None)


@pytest.fixture(scope="module")
def abis(spark):
    rows = [(1, "Vault", VAULT.upper().replace("X", "x"), json.dumps(ABI)), (2, "Plain", OTHER, json.dumps(ABI[:1])), (3, "Copy", VAULT, "[]")]
    return spark.createDataFrame(rows, "abi_id long, contract_name string, address string, abi_json string")


def test_identifiers_on_both_kinds_of_chains(spark):
    inputs = [{"name": "", "type": kind} for kind in ("string", "uint256", "address")]
    abi = json.dumps([{"type": "function", "name": "set", "inputs": inputs}] * 2)
    table = spark.createDataFrame([(1, "Assets", None, abi)], "abi_id long, contract_name string, address string, abi_json string")
    assert list(map(tuple, signature_hashes(abi_registry(table)).collect())) == [
        (1, "function", "set(string,uint256,address)", "Assets", "0xce58621e", "0x63ab9a46", False)
    ]
