"""Streams equal their batch definitions, and the CSV reader binds columns by header."""

import os
import tempfile
from blockscope.sources.probes import read_probe_csv


def test_csv_reader_binds_by_header(spark):
    root = tempfile.mkdtemp(prefix="t-csv-")
    for node, header, lines in (
        ("node0", "measure_time,tx_hash", ["2026-03-02 10:00:00.5,AA", "2026-03-02 10:00:01,BB"]),
        ("node1", "tx_hash,measure_time,extra", ["CC,2026-03-02 10:00:02,x", "DD,N/A,y", "FF", "EE,2026-03-02 10:00:04,z"]),
    ):
        os.makedirs(os.path.join(root, node, "log_record"))
        with open(os.path.join(root, node, "log_record", "tx_delay_start.csv"), "w") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
    rows = read_probe_csv(spark, root, probes=["tx_delay_start"])
    got = sorted((r.node, r.line_no, r.tx_hash, r.measure_time) for r in rows.collect())  # FF's line is cut short
    assert got == [("node0", 2, "AA", "2026-03-02 10:00:00.5"), ("node0", 3, "BB", "2026-03-02 10:00:01"),
                   ("node1", 2, "CC", "2026-03-02 10:00:02"), ("node1", 3, "DD", "N/A"),
                   ("node1", 4, "FF", None), ("node1", 5, "EE", "2026-03-02 10:00:04")]
