"""Agreement of nodes, phases of a block and the effect of settings, on hand-made probe lines."""

import json

import pytest

from blockscope.plans import block_health as bh

PROBES = ("node string, probe string, line_no long, block_height long, measure_time string, end_time string, duration string, block_hash string, "
          "block_txsroot string, block_tx_count long, conflict_count long")


def probes(spark, *lines):
    names = [part.split()[0] for part in PROBES.split(", ")]
    return spark.createDataFrame([tuple(line.get(name) for name in names) for line in lines], PROBES)


def line(node, probe, line_no, height, second=None, **more):
    time = None if second is None else f"2026-03-02 10:00:{second:09.6f}"
    return {"node": node, "probe": probe, "line_no": line_no, "block_height": height, "measure_time": time, **more}


def test_nodes_that_disagree_with_the_ledger(spark):
    end = "block_commit_duration_end"
    rows = probes(
        spark, line("a", end, 1, 7, 1, block_hash="FF"), line("a", end, 2, 7, 3, block_hash="Ab"), line("b", end, 1, 7, 3, block_hash="aB"), line("c", end, 1, 7, 2, block_hash=None),
        line("a", end, 3, 8, 1, block_hash="ab"), line("b", end, 2, 8, block_hash="cd"), line("a", end, 4, 9, block_hash="ab"), line("a", end, 5, None, 1, block_hash="ab"))
    replies = spark.createDataFrame(
        [(1, "getBlockByNumber", None, json.dumps({"jsonrpc": "2.0", "result": {"number": "0x7", "hash": "0xAB"}})), (2, "getBlockByNumber", None, json.dumps({"number": "0x8", "hash": "0xab"}))],
        "reply_id long, method string, fetched_at string, body string")
    found = {r.block_height: (r.nodes, r.hashes, r.spread_s, r.last_node, r.ledger_hash, r.agrees) for r in bh.block_agreement(rows, replies).collect()}
    assert found == {7: (3, 1, 1.0, "a", "0xab", True), 8: (2, 2, 0.0, "a", "0xab", False), 9: (1, 1, None, None, None, None)}


def test_phases_add_up_and_the_last_line_counts(spark):
    rows = []
    for height, first_line in ((1, 1), (2, 11)):
        rows += [line("a", "block_commit_duration_start", first_line, height, 9), line("a", "block_commit_duration_start", first_line + 1, height, 1), line("a", "block_commit_duration_end", first_line, height, 8)]
    rows += [line("a", "block_validation_efficiency", 1, 1, 3, end_time="2026-03-02 10:00:05"), line("a", "consensus_raft_cost", 1, 1, duration="2s"), line("a", "consensus_raft_cost", 1, 2, duration="2s"),
             line("a", "consensus_pbft_cost", 1, 2, duration="12ms"), line("a", "db_state_write_rate", 1, 1, duration="0.5s"), line("a", "block_commit_duration_end", 30, 3, 8)]
    found = {r.block_height: tuple(r)[2:] for r in bh.block_phase_breakdown(probes(spark, *rows)).collect()}
    assert found == {1: (2.0, 2.0, 3.0, 7.0, 2.0, 0.5, "commit"), 2: (None, None, None, 7.0, None, None, None)}


@pytest.mark.parametrize("heights_per_range", [3, 10_000])
def test_periods_of_a_setting(spark, monkeypatch, heights_per_range):
    monkeypatch.setattr(bh, "HEIGHTS_PER_RANGE", heights_per_range)
    rows = []
    for height in range(12):
        for node in "ab":
            rows += [line(node, "block_commit_duration_start", height, height, 0), line(node, "block_commit_duration_end", height, height, height + (node == "b"), block_tx_count=10 * height)]
        rows.append(line("a", "block_tx_conflict_rate", height, height, 0, block_tx_count=10, conflict_count=height % 5))
    changes = spark.createDataFrame(
        [(1, 4, 0, "config", "set", "limit", " 5 "), (2, 4, 1, "config", "set", "limit", "6"), (3, 9, 0, "config", "set", "limit", "6"), (4, 50, 0, "config", "set", "limit", "7"), (5, 0, 0, "config", "set", "gas", None),
         (6, 2, 0, "config", "get", "limit", "1"), (7, 2, 0, "config", "set", None, "1")],
        "change_id long, block_number long, tx_index long, kind string, op string, config_key string, config_value string")
    found = {(r.config_key, r.from_block): tuple(r)[2:] for r in bh.config_change_impact(changes, probes(spark, *rows)).collect()}

    def expected(first, last):
        heights = range(first, min(last, 11) + 1)
        n = len(heights)
        return 2 * n, sum(2 * h + 1 for h in heights) / (2 * n), sum(10 * h for h in heights) / n, sum(h % 5 / 10 for h in heights) / n

    assert found.pop(("limit", 50)) == (None, "7", 0, None, None, None)
    for (key, first), (last, value) in {("limit", 4): (8, "6"), ("limit", 9): (49, "6"), ("gas", 0): (None, None)}.items():
        row = found.pop((key, first))
        assert row[:2] == (last, value)
        assert row[2:] == pytest.approx(expected(first, 99 if last is None else last))
    assert not found
