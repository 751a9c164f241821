"""Delay by load against a plain loop, and typed readings of text fields at the ends of their ranges."""

import math
import random
from collections import defaultdict

import pytest

from blockscope.plans import load_curve
from blockscope.plans import typed_fields as tf


def test_delay_by_load_equals_a_plain_loop(spark):
    chance = random.Random(3)
    rows = []
    for k in range(400):
        node, tx, second = chance.choice("aab"), chance.choice(["T", "t"]) + str(chance.randrange(250)), chance.random() * 200
        probe = chance.choice(["tx_delay_start", "tx_delay_end"])
        rows.append((node, probe, k, tx, f"2026-03-02 10:{int(second // 60):02d}:{second % 60:09.6f}" if k % 40 else "soon"))
    rows += rows[:100] + [("a", "tx_delay_start", 900, None, "2026-03-02 10:00:00")]
    table = spark.createDataFrame(rows, "node string, probe string, line_no long, tx_hash string, measure_time string")

    times = defaultdict(lambda: ([], []))
    for node, probe, _, tx, text in rows:
        if tx and text != "soon":
            micros = int(text[14:16]) * 60_000_000 + round(float(text[17:]) * 1e6)
            times[node, tx.lower()][probe == "tx_delay_end"].append(micros)
    minutes = defaultdict(list)
    for (node, _), (starts, ends) in times.items():
        if starts:
            entered = min(starts)
            minutes[node, entered // 60_000_000].append(min((e - entered for e in ends if e >= entered), default=None))
    levels = defaultdict(list)
    for (node, _), delays in minutes.items():
        levels[node, 2 ** int(math.log2(len(delays)))].append(delays)
    found = {(r.node, r.level): tuple(r)[2:] for r in load_curve.load_latency_curve(table).collect()}
    assert found.keys() == levels.keys()
    for key, groups in levels.items():
        every = sorted(d for delays in groups for d in delays if d is not None)
        high = next((d / 1e6 for k, d in enumerate(every, 1) if 100 * k >= 95 * len(every)), None)
        assert found[key][:3] == (len(groups), sum(map(len, groups)), len(every))
        assert found[key][3:] == (pytest.approx(sum(every) / len(every) / 1e6), high) if every else (None, None)


@pytest.mark.parametrize("step", [1, 10, 1000])
def test_exact_percentile_for_any_step(spark, step):
    values = [5, 5, 7, 19, 20, 21, 300, 301, 301, 999]
    counts = spark.createDataFrame([("g", v, values.count(v)) for v in set(values)], "g string, v long, n long")
    found = [load_curve.exact_percentile(counts, ["g"], "v", "n", percent, step).first().v for percent in (10, 50, 51, 95, 100)]
    assert found == [5, 20, 21, 999, 999]


def test_typed_text_at_the_ends_of_the_ranges(spark):
    cases = {
        "int64": {str(2**63 - 1): str(2**63 - 1), str(2**63): None, str(-(2**63)): str(-(2**63)), str(-(2**63) - 1): None, " -0 ": "0", "007": "7", "-": None, "": None, "1.0": None, "+1": None, "1 2": None},
        "uint256": {str(2**256 - 1): str(2**256 - 1), str(2**256): None, "-1": None, "-00": "0", "\t12\n": "12"},
        "uint8": {"255": "255", "256": None, "0000000255": "255"},
        "address": {"AB" * 20: "0x" + "ab" * 20, " 0x" + "0" * 40: "0x" + "0" * 40, "ab" * 19: None, "ab" * 21: None, "xy" * 20: None},
        "bytes4": {"abcde": "0x61626364", "é€": "0xc3a9e282", "abc": None, " abc": "0x20616263"},
    }
    for kind, wanted in cases.items():
        rows = spark.createDataFrame([(text,) for text in [*wanted, None]], "t string")
        found = {r.t: r.v for r in rows.select("t", tf.typed_text("t", kind).alias("v")).collect()}
        assert found == {**wanted, None: None}, kind
    with pytest.raises(ValueError, match="float"):
        tf.typed_text("t", "float")


def test_typed_tables_and_rejects(spark, tmp_path):
    rows = spark.createDataFrame([(1, "12", "abcd"), (2, "x", "abc"), (3, None, None)], "id long, n string, s string")
    fields = [tf.Field("goods", "n", "int64"), tf.Field("goods", "n", "uint256"), tf.Field("goods", "s", "bytes4")]
    found = {(r.field, r.type, r.row_id): r.value for r in tf.write_typed_tables({"goods": (rows, "id")}, fields, str(tmp_path)).collect()}
    assert found == {("goods.n", "int64", 1): "12", ("goods.n", "uint256", 1): "12", ("goods.s", "bytes4", 1): "0x61626364",
                     ("goods.n", "int64", 2): None, ("goods.n", "uint256", 2): None, ("goods.s", "bytes4", 2): None}
    typed = {r.id: (r.n_int64, r.n_uint256, r.s_bytes4) for r in spark.read.parquet(f"{tmp_path}/goods").collect()}
    assert typed == {1: (12, "12", b"abcd"), 2: (None, None, None), 3: (None, None, None)}
    assert {(r.type, r.text) for r in spark.read.parquet(f"{tmp_path}/rejects/goods").collect()} == {("int64", "x"), ("uint256", "x"), ("bytes4", "abc")}
