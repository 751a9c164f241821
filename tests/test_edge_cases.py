"""Small hand-built inputs for the semantics that are easy to get wrong."""

import pytest
from pyspark.sql import Row
from blockscope.operators.relational import cdf
from blockscope.plans import keyed_tables as kt
from blockscope.plans import probe_metrics as pm
from blockscope.plans import registries as reg

TX_COLS = ("node string, probe string, line_no long, measure_time string, tx_hash string, block_height long, "
           "flag string, source long, contract_address string, type string, duration string, block_hash string, "
           "action_type string, message_type string, message_size long, send_id string, receive_id string")
BLOCK_COLS = ("node string, probe string, line_no long, measure_time string, end_time string, block_height long, "
              "block_hash string, block_txsroot string, block_tx_count long, conflict_count long, type string, "
              "duration string")


def tx_rows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(["measure_time", "tx_hash", "block_height", "flag", "source", "contract_address", "type",
                              "duration", "block_hash", "action_type", "message_type", "message_size", "send_id",
                              "receive_id"])
        base.update(r)
        full.append((base.pop("node"), base.pop("probe"), base.pop("line_no"), base["measure_time"], base["tx_hash"],
                     base["block_height"], base["flag"], base["source"], base["contract_address"], base["type"],
                     base["duration"], base["block_hash"], base["action_type"], base["message_type"],
                     base["message_size"], base["send_id"], base["receive_id"]))
    return spark.createDataFrame(full, TX_COLS)


def block_rows(spark, rows):
    keys = ["measure_time", "end_time", "block_height", "block_hash", "block_txsroot", "block_tx_count",
            "conflict_count", "type", "duration"]
    full = []
    for r in rows:
        base = dict.fromkeys(keys)
        base.update(r)
        full.append((base.pop("node"), base.pop("probe"), base.pop("line_no"), *[base[k] for k in keys]))
    return spark.createDataFrame(full, BLOCK_COLS)


def t(sec, frac=""):
    return f"2026-03-02 10:00:{sec:02d}{frac}"


def test_repeated_hashes_multiply(spark):
    h = "AB" * 32
    rows = [dict(node="n", probe="tx_delay_start", line_no=i, measure_time=t(i), tx_hash=h) for i in (1, 2)]
    rows += [dict(node="n", probe="tx_delay_end", line_no=i, measure_time=t(i), tx_hash=h.lower(), block_height=7)
             for i in (10, 11)]
    rows.append(dict(node="n", probe="tx_delay_end", line_no=12, measure_time=t(20), tx_hash=None))
    out = pm.tx_delay(tx_rows(spark, rows)).collect()
    assert len(out) == 4
    assert {r.tx_hash for r in out} == {h.lower()}


def test_last_attempt_only_and_negative_drops_block(spark):
    rows = [dict(node="n", probe="block_commit_duration_start", line_no=1, measure_time=t(1), block_height=5),
            dict(node="n", probe="block_commit_duration_start", line_no=2, measure_time=t(9), block_height=5),
            dict(node="n", probe="block_commit_duration_end", line_no=3, measure_time=t(5), block_height=5,
                 block_hash="AA", block_txsroot="BB", block_tx_count=3)]
    assert pm.block_commit_duration(block_rows(spark, rows)).count() == 0


def _cdf_counts(spark, values, bins):
    df = spark.createDataFrame([("n", float(v)) for v in values], "node string, x double")
    return [(r.bin, r["count"]) for r in cdf(df, "x", bins).orderBy("bin").collect()]


def test_cdf_right_closed_edges(spark):
    assert _cdf_counts(spark, range(7), 3) == [(0, 0), (1, 3), (2, 2), (3, 2)]


def test_cdf_constant_values_widen(spark):
    assert _cdf_counts(spark, [2, 2, 2], 3) == [(0, 0), (1, 0), (2, 3), (3, 0)]


def test_cdf_drops_negative_and_nan(spark):
    df = spark.createDataFrame([("n", -1.0), ("n", float("nan")), ("n", None), ("n", 1.0), ("n", 3.0)],
                               "node string, x double")
    rows = cdf(df, "x", 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 1, 1]
    assert rows[0].upper == 1.0 and rows[-1].cum_pct == 100.0


def test_equal_validation_times_keep_row_with_null_rate(spark):
    rows = [dict(node="n", probe="block_validation_efficiency", line_no=1, measure_time=t(3), end_time=t(3),
                 block_height=1, block_tx_count=4)]
    out = pm.block_validation_efficiency(block_rows(spark, rows)).collect()
    assert len(out) == 1 and out[0].tx_per_s is None and out[0].duration_s == 0.0


def test_ranges_compare_numbers_not_text(spark):
    rows = [dict(node="n", probe="consensus_raft_cost", line_no=1, block_height=1, duration="9.0s"),
            dict(node="n", probe="consensus_raft_cost", line_no=2, block_height=2, duration="10.0s")]
    out = pm.series_value_range(tx_rows(spark, [dict(node="n", probe="x", line_no=1)]),
                                block_rows(spark, rows)).collect()
    (r,) = [r for r in out if r.series == "raft_cost_series"]
    assert (r.min_value, r.max_value) == (9.0, 10.0)


def test_seconds_parsing(spark):
    rows = [dict(node="n", probe="consensus_raft_cost", line_no=i, block_height=i, duration=d)
            for i, d in enumerate(["1.5e-05s", "12ms", "", None, "0.25s"])]
    got = [r.cost_s for r in pm.raft_cost_series(block_rows(spark, rows)).orderBy("line_no").collect()]
    assert got == [0.000015, None, None, None, 0.25]


def test_p2p_latency_strips_whole_timeouts(spark):
    rid = "C" * 128
    rows = [dict(node="n", probe="net_p2p_transmission_latency", line_no=i, send_id="D" * 128, receive_id=rid,
                 duration=d) for i, d in enumerate(["0.25s", "3.25s", "7.25s"])]
    (r,) = pm.p2p_latency(tx_rows(spark, rows)).collect()
    assert r.avg_s == pytest.approx((0.25 + 0.25 + 1.25) / 3)
    assert r.sender == "0xdddddddd..." and r.n == 3


def test_pool_throughput_divides_n(spark):
    rows = [dict(node="n", probe="transaction_pool_input_throughput", line_no=i, measure_time=t(i), source=1)
            for i in range(7)]
    (r,) = pm.txpool_throughput(tx_rows(spark, rows)).collect()
    assert r.tps == pytest.approx(7 / 6)
    (live,) = pm.txpool_recent_tps(tx_rows(spark, rows)).collect()
    assert (live.tail_rows, live.tps) == (5, 1.25)


def test_recent_tps_tail_sizes(spark):
    for n, size in ((0, 0), (1, 0), (499, 200), (500, 500)):
        rows = [dict(node="n", probe="transaction_pool_input_throughput", line_no=i,
                     measure_time=f"2026-03-02 {10 + i // 3600:02d}:{(i // 60) % 60:02d}:{i % 60:02d}")
                for i in range(n)]
        rows.append(dict(node="other", probe="x", line_no=0))
        got = {r.node: r.tail_rows for r in pm.txpool_recent_tps(tx_rows(spark, rows)).collect()}
        assert got["n" if n else "other"] == (size if n else 0)


def test_conflicts_clamped_to_block_size(spark):
    rows = [dict(node="n", probe="block_tx_conflict_rate", line_no=i, measure_time=t(i), block_height=1,
                 conflict_count=c, block_tx_count=10) for i, c in ((1, 3), (2, 12))]
    (r,) = pm.block_conflict_rate(block_rows(spark, rows)).collect()
    assert (r.conflicts, r.rate, r.dag_s) == (10, 1.0, 1.0)


def test_keyed_table_conditions(spark):
    entries = spark.createDataFrame(
        [(1, "t", "fruit", "6000", "apple", 1), (2, "t", "fruit", "abc", "pear", 1), (3, "t", "fruit", None, "kiwi", 1),
         (4, "t", "veg", "7000", None, 1), (5, "u", "fruit", "9000", "apple", 1)],
        "entry_id long, table_name string, name string, item_id string, item_name string, block_number long")
    sel = kt.table_select(entries, "t", [("name", "eq", "fruit"), ("item_id", "ge", 5000)])
    assert [r.entry_id for r in sel.collect()] == [1]
    assert kt.table_remove(entries, "t", [("item_name", "eq", "apple")]).count() == 3
    upd = kt.table_update(entries, "t", [("name", "eq", "fruit")], {"item_name": "sold"}, limit=(-3, 2))
    assert sorted(r.entry_id for r in upd.where("changed").collect()) == [1, 2]
    with pytest.raises(ValueError):
        kt.table_update(entries, "t", [], {"name": "x"})
    with pytest.raises(ValueError):
        kt.table_append_columns(entries, ["price", "item_id"])
    ins = kt.table_insert(entries, spark.createDataFrame([("fruit", "0", "x"), ("new", "1", "a"), ("new", "2", "b"),
                                                         ("", "3", "c")], "name string, item_id string, item_name string"),
                          "t", unique=True)
    assert ins.where("entry_id is null").count() == 1 and ins.first().inserted == 1


def test_kv_last_write_wins_with_ties(spark):
    writes = spark.createDataFrame([("t", "k", "a", 1, 0), ("t", "k", "c", 2, 1), ("t", "k", "b", 2, 1),
                                    ("t", "k", "b", 2, 1), ("t", "j", "", 3, 0)],
                                   "table_name string, key string, value string, block_number long, tx_index long")
    got = {(r.key): (r.value, r.writes) for r in kt.kv_latest(writes).collect()}
    assert got == {"k": ("c", 4), "j": ("", 1)}


def test_name_registry_rules(spark):
    rows = [Row(change_id=i, block_number=b, tx_index=0, tx_hash="0x", kind="cns", op="register", name=n, version=v,
                address=a, table_name=None, node_id=None, config_key=None, config_value=None)
            for i, b, n, v, a in ((1, 1, "A", "1 .0", "0xAA"), (2, 2, "A", "1.0", "0xBB"), (3, 3, "A", "x" * 41, "0xCC"),
                                  (4, 4, "A", "2.0", "0xDD"), (5, 5, None, "1", "0xEE"))]
    schema = ("change_id long, block_number long, tx_index long, tx_hash string, kind string, op string, name string, "
              "version string, address string, table_name string, node_id string, config_key string, "
              "config_value string")
    out = {(r.version): (r.address, r.is_current)
           for r in reg.name_registry(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"1.0": ("0xaa", False), "2.0": ("0xdd", True)}
