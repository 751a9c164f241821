"""Log filters in batch and as a stream that stops and resumes, pages with totals, and audits of probe values."""

import tempfile

from blockscope.operators.relational import cdf, page
from blockscope.sources.probes import probe_value_audit

FILTER = ("filter_id string, from_block string, to_block string, addresses array<string>, topic0 array<string>, "
          "topic1 array<string>")


EXPECTED = {("closed", 2), ("closed", 3), ("closed", 4), ("vault payee", 0), ("vault payee", 1), ("five", 2), ("five", 4),
            *(("from latest", n) for n in range(5))}


def test_page_tells_the_number_of_all_rows(spark):
    rows = spark.range(12)
    assert [tuple(r) for r in page(rows, ["id"], 3).collect()] == [(10, 12), (11, 12)]
    assert page(rows, ["id"], 4).count() == 0
    assert page(rows, ["id"], None).columns == ["id"]


def test_audit_counts_only_columns_that_the_probe_writes(spark):
    time = "2024-01-01 00:00:00"
    rows = spark.createDataFrame([
        ("n", "tx_delay_start", time, "a" * 64, None), ("n", "tx_delay_start", "soon", None, None),
        ("n", "tx_delay_start", None, "0xa", "x"), ("n", "consensus_raft_cost", None, None, "x"), ("n", "unknown", None, None, "x"),
    ], "node string, probe string, measure_time string, tx_hash string, duration string")
    assert {tuple(r) for r in probe_value_audit(rows).collect()} == {
        ("n", "tx_delay_start", "measure_time", 3, 2), ("n", "tx_delay_start", "tx_hash", 3, 2),
        ("n", "consensus_raft_cost", "duration", 1, 1)}


def test_distribution_of_few_values(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 4.0), ("a", None), ("a", -1.0), ("b", None)], "node string, x double")
    found = cdf(rows, "x", 2).orderBy("bin").collect()
    assert [tuple(r) for r in found] == [("a", 0, 0.0, 0.0, 0, 0.0), ("a", 1, 0.0, 2.0, 2, 200 / 3), ("a", 2, 2.0, 4.0, 1, 100.0)]
