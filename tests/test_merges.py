"""Stores filled run by run equal one merge of everything, however the input is split, repeated or interrupted."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blockscope.plans import client_queries as cq
from blockscope.plans import ingest
from blockscope.plans import keyed_tables as kt
from blockscope.plans import ledger_queries as lq
from blockscope.plans import registries as reg
from blockscope.sources import ledger, snapshots
from tests.compare import assert_same_rows


def new_store() -> str:
    return tempfile.mkdtemp(prefix="t-merge-")


class Stopped(Exception):
    """Stands for a run that is stopped."""


def stop_at(monkeypatch, module, table: str):
    """Make the module's next write of the named table fail."""
    def add_run(spark, root, rows):
        if os.path.basename(root) == table:
            raise Stopped
        return snapshots.add_run(spark, root, rows)
    monkeypatch.setattr(module, "add_run", add_run)


def test_incomplete_run_is_not_read_and_not_reused(spark):
    root = new_store()
    assert snapshots.read_runs(spark, root) is None
    os.makedirs(os.path.join(root, "run=0"))
    assert snapshots.add_run(spark, root, spark.range(3)) == 1
    assert snapshots.read_runs(spark, root).count() == 3


def test_storage_errors_fail_the_job(spark):
    with pytest.raises(Exception, match="nosuchfs"):
        snapshots.read_runs(spark, "nosuchfs://host/store")


def test_replies_of_one_hour_merged_in_halves_equal_one_merge(spark, sf001):
    replies = spark.read.parquet(os.path.join(sf001, "ledger_replies.parquet"))
    whole = ingest.ledger_incremental_merge(spark, replies, new_store()).collect()
    store = new_store()
    half = ingest.ledger_incremental_merge(spark, replies.where("reply_id % 2 = 0"), store)
    assert half.count() < len(whole)
    assert_same_rows(ingest.ledger_incremental_merge(spark, replies, store), whole)
    assert_same_rows(ingest.ledger_incremental_merge(spark, replies, store), whole)
    assert snapshots.run_numbers(spark, os.path.join(store, "applied")) == [0, 1]
    assert len(whole) == lq.receipt_status(ledger.receipts(replies)).count()
    stored = ingest.read_ledger_store(spark, store, "transactions")
    assert stored.count() == ledger.transactions(replies).count()


@pytest.mark.parametrize("table", ["receipts", "transactions", "applied"])
def test_stopped_ledger_merge_resumes(spark, monkeypatch, table):
    body = '{"id": 1, "jsonrpc": "2.0", "result": {"transactionHash": "0x%s", "blockNumber": "0x1", "status": "0x%d"}}'
    rows = [(1, "AA", 0, "2026-03-02 10:00:00"), (2, "aa", 1, "2026-03-02 10:00:05"), (3, "bb", 0, "2026-03-02 10:00:01")]
    replies = spark.createDataFrame(
        [(i, "getTransactionReceipt", body % (h, s), t) for i, h, s, t in rows],
        "reply_id long, method string, body string, t string").withColumn("fetched_at", F.to_timestamp("t")).drop("t")
    store = new_store()
    ingest.ledger_incremental_merge(spark, replies.where("reply_id = 1"), store)
    with monkeypatch.context() as m:
        stop_at(m, ingest, table)
        with pytest.raises(Stopped):
            ingest.ledger_incremental_merge(spark, replies, store)
    out = ingest.ledger_incremental_merge(spark, replies, store).collect()
    assert sorted((r.tx_hash, r.status, r.reply_id) for r in out) == [("0xaa", 1, 2), ("0xbb", 0, 3)]


def test_key_value_merge_in_any_split_equals_single_merge(spark, sf001):
    writes = spark.read.parquet(os.path.join(sf001, "kv_writes.parquet"))
    expected = kt.kv_latest(writes).drop("writes").collect()
    store = new_store()
    for part in (writes.where("block_number % 3 = 1"), writes.where("block_number % 3 != 1"), writes):
        merged = ingest.keyed_table_merge(spark, part, store)
    assert_same_rows(merged, expected)


def test_key_value_merge_reports_changed_keys(spark):
    def writes(*rows):
        return spark.createDataFrame(rows, "table_name string, key string, value string, block_number long, tx_index long")
    store = new_store()
    ingest.keyed_table_merge(spark, writes(("t", "a", "1", 5, 0), ("t", "b", "1", 5, 1)), store)
    out = ingest.keyed_table_merge(spark, writes(("t", "a", "2", 6, 0), ("t", "b", "0", 4, 0), ("t", "c", None, 6, 1)), store)
    assert sorted((r.key, r.value) for r in out.collect()) == [("a", "2"), ("b", "1"), ("c", None)]
    report = {r.run: (r.inserted, r.updated) for r in ingest.merge_report(spark, store).collect()}
    assert report == {0: (2, 0), 1: (1, 1)}


def test_chain_state_refresh_in_parts_writes_every_state_table(spark, sf001):
    changes = spark.read.parquet(os.path.join(sf001, "admin_changes.parquet"))
    store = new_store()
    reg.refresh_chain_state(spark, changes.where("change_id % 2 = 0"), store)
    for _ in range(2):
        assert_same_rows(reg.refresh_chain_state(spark, changes, store), reg.chain_state(changes).collect())
    for kind, state in reg.STATE_TABLES.items():
        stored = snapshots.read_runs(spark, os.path.join(store, "state", kind), last_only=True)
        assert_same_rows(stored.drop("run"), state(changes).collect())
    assert snapshots.read_runs(spark, os.path.join(store, "changes")).count() == changes.distinct().count()


def test_client_logs_read_twice_are_stored_once(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "client_text_lines.parquet"))
    store = new_store()
    cq.ingest_client_logs(spark, lines.where("line_no % 2 = 0"), store)
    for _ in range(2):
        out = cq.ingest_client_logs(spark, lines, store)
    assert_same_rows(out, cq.cl.parse_client_lines(lines).collect())
    timing = snapshots.read_runs(spark, os.path.join(store, "timing"))
    assert timing.count() == out.where("kind = 'timing'").count() > 0


def test_compacted_stores_hold_the_same_rows(spark):
    writes = spark.createDataFrame(
        [("t", f"k{n % 5}", f"v{n}", n // 3, n % 3) for n in range(30)] + [("u", "k", "", 1, 1)],
        "table_name string, key string, value string, block_number long, tx_index long")
    expected = sorted(map(tuple, ingest.keyed_table_merge(spark, writes, new_store()).collect()))
    store = new_store()
    for number in range(4):
        ingest.keyed_table_merge(spark, writes.where(f"(block_number * 7 + tx_index) % 4 = {number}"), store)
        if number == 2:
            with pytest.raises(Stopped):
                def stop(rows):
                    raise Stopped
                snapshots.compact_runs(spark, store, stop)
            os.makedirs(os.path.join(store, "folded=2-0"))  # what a stop while writing leaves
            ingest.compact_kv_store(spark, store)
            assert snapshots.read_runs(spark, store).count() == 6
    assert sorted(map(tuple, kt.read_kv_store(spark, store).collect())) == expected
    assert snapshots.compact_runs(spark, store) == 3 and snapshots.compact_runs(spark, store) is None
    assert sorted(map(tuple, kt.read_kv_store(spark, store).collect())) == expected
    report = {r.run: (r.inserted, r.updated) for r in ingest.merge_report(spark, store).collect()}
    assert sum(inserted for inserted, _ in report.values()) == 6 and set(report) <= {0, 1, 2, 3}


def test_gathered_rows_are_added_to(spark):
    root = new_store()
    for number in range(3):
        snapshots.add_run(spark, root, spark.range(number, number + 1))
    assert snapshots.compact_runs(spark, root) == 2
    assert snapshots.add_run(spark, root, spark.range(5, 6)) == 3
    assert sorted((r.id, r.run) for r in snapshots.read_runs(spark, root).collect()) == [(0, 2), (1, 2), (2, 2), (5, 3)]
    assert [r.id for r in snapshots.read_runs(spark, root, last_only=True).collect()] == [5]
    assert snapshots.compact_runs(spark, root) == 3
    assert sorted(r.id for r in snapshots.read_runs(spark, root).collect()) == [0, 1, 2, 5]
