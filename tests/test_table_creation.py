"""Created tables, status names of both protocols, and quoted CSV values."""

import os
from decimal import Decimal

import pytest

from blockscope.plans.ledger_queries import status_names_by_protocol
from blockscope.plans.table_creation import KeyedTable, create_table
from blockscope.sources.probes import read_probe_csv


def test_integer_keys_in_number_order(spark, tmp_path):
    given = ["10", " 9 ", "-0", "0", "007", "7", None, "", "1.5", "-12", "9" * 38, "9" * 39, "x"]
    rows = spark.createDataFrame(list(enumerate(given)), "id long, key string").repartition(4)
    table = KeyedTable("numbers", "-", "id", "key", "integer", "number")
    created = sorted((r.position, r.key, r.source_id) for r in create_table(rows, table, str(tmp_path)).collect())
    assert created == [(1, "-12", 9), (2, "0", 2), (3, "7", 4), (4, "9", 1), (5, "10", 0), (6, "9" * 38, 10)]
    refused = spark.read.parquet(os.path.join(tmp_path, "numbers", "refused"))
    assert sorted((r.source_id, r.reason) for r in refused.collect()) == [
        (3, "key exists"), (5, "key exists"), (6, "no key"), *[(k, "not of type integer") for k in (7, 8, 11, 12)]]
    values = spark.read.parquet(os.path.join(tmp_path, "numbers", "rows")).where("key = '7'")
    assert values.first()["value"] == Decimal(7)


def test_addresses_are_one_key_in_any_spelling(spark, tmp_path):
    given = ["B" * 40, "0x" + "b" * 40, "0X" + "a" * 40, "a" * 39, "0x"]
    rows = spark.createDataFrame(list(enumerate(given, 5)), "id long, key string")
    created = create_table(rows, KeyedTable("accounts", "-", "id", "key", "address"), str(tmp_path))
    assert sorted((r.position, r.key, r.source_id) for r in created.collect()) == [(1, "0x" + "a" * 40, 7), (2, "0x" + "b" * 40, 5)]
    assert create_table(rows.limit(0), KeyedTable("empty", "-", "id", "key"), str(tmp_path)).count() == 0


def test_only_integers_have_number_order():
    with pytest.raises(ValueError):
        KeyedTable("t", "-", "id", "key", "address", "number")


def test_one_code_has_two_meanings(spark):
    receipts = spark.createDataFrame([(0,), (0,), (22,), (99,), (None,)], "status long")
    assert sorted(map(tuple, status_names_by_protocol(receipts).collect())) == [
        (0, 2, "Success", "OK"), (22, 1, "Revert instruction", "AccountFrozen"), (99, 1, None, "Unknown error code")]


def test_quoted_and_missing_csv_values(spark, tmp_path):
    folder = tmp_path / "node1" / "log_record"
    folder.mkdir(parents=True)
    (folder / "tx_delay_end.csv").write_text(
        'remark,"tx_hash",measure_time,block_height\n"a, ""b"", c",AB,2026-03-02 00:00:01,5\n\n"x",,2026-03-02 00:00:02\n,CD,"2026-03-02 00:00:03",six\n"cut, short')
    (folder / "tx_delay_end.2.csv").write_text("block_height,tx_hash\n7,EF\n")
    rows = read_probe_csv(spark, str(tmp_path), probes=["tx_delay_end"], with_file=True)
    assert sorted((r.file, r.line_no, r.tx_hash, r.measure_time, r.block_height) for r in rows.collect()) == [
        ("tx_delay_end.2.csv", 2, "EF", None, 7),
        ("tx_delay_end.csv", 2, "AB", "2026-03-02 00:00:01", 5),
        ("tx_delay_end.csv", 4, None, "2026-03-02 00:00:02", None),
        ("tx_delay_end.csv", 5, "CD", "2026-03-02 00:00:03", None),
        ("tx_delay_end.csv", 6, None, None, None),
    ]
    assert {r.probe for r in rows.collect()} == {"tx_delay_end"} and {r.node for r in rows.collect()} == {"node1"}
