"""Probe logs: node folders of CSV files bound by header name, typed probe tables and value audits.

On disk each node writes ``<root>/<node>/log_record/<probe>.csv`` with a header line, or several such files,
``<probe>.<anything>.csv``.  Files may order their columns differently, so columns are bound by the header of their
own file, never by position.  The result has the same shape as the ``node_tx_probes`` / ``node_block_probes`` tables:
node, probe, line_no (file order, header = line 1) and the probe columns as text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.functions.columns import (
    ADDRESS_PATTERN,
    HASH_PATTERN,
    NODE_ID_PATTERN,
    SECONDS_PATTERN,
    parse_time,
    prefix_hex,
    seconds,
)

# Columns each probe writes (others are NULL), as the node's probe CSV files carry them.
PROBE_COLUMNS = {
    "tx_delay_start": ["measure_time", "tx_hash"],
    "tx_delay_end": ["measure_time", "tx_hash", "block_height"],
    "tx_queue_delay": ["measure_time", "tx_hash", "flag"],
    "transaction_pool_input_throughput": ["measure_time", "source"],
    "contract_time": ["measure_time", "tx_hash", "contract_address", "type", "duration"],
    "db_state_read_rate": ["measure_time", "block_hash", "type", "duration"],
    "peer_message_throughput": ["measure_time", "action_type", "message_type", "message_size"],
    "net_p2p_transmission_latency": ["measure_time", "send_id", "receive_id", "duration"],
    "block_commit_duration_start": ["measure_time", "block_height"],
    "block_commit_duration_end": ["measure_time", "block_height", "block_hash", "block_txsroot", "block_tx_count"],
    "tx_in_block_tps": ["measure_time", "block_height", "block_txsroot", "block_tx_count"],
    "block_tx_conflict_rate": ["measure_time", "block_height", "conflict_count", "block_tx_count"],
    "block_validation_efficiency": ["measure_time", "end_time", "block_height", "block_tx_count"],
    "db_state_write_rate": ["block_height", "block_hash", "duration"],
    "consensus_pbft_cost": ["block_height", "type", "duration"],
    "consensus_raft_cost": ["block_height", "duration"],
}

TEXT_COLUMNS = ["measure_time", "end_time", "tx_hash", "flag", "contract_address", "type", "duration", "block_hash",
                "block_txsroot", "action_type", "message_type", "send_id", "receive_id"]
LONG_COLUMNS = ["block_height", "block_tx_count", "conflict_count", "source", "message_size"]

# Names some probe files use for a column, mapped to the common name.
HEADER_ALIASES = {"in/outFlag": "flag", "start_time": "measure_time", "write_duration": "duration",
                  "read_duration": "duration", "pbft_cost": "duration", "raft_cost": "duration",
                  "exec_time": "duration"}


# One value after a comma: in quotes, where two quotes mean one and a line cut short may end, or plain up to the next comma.
_CSV_VALUE = r',(?:"([^"]*+(?:""[^"]*+)*+)(?:"|$)|([^,]*+))'


def csv_values(line: Column) -> Column:
    """The values of one CSV line as an array of text, without their quotes."""
    line = F.concat(F.lit(","), line)
    quoted = F.regexp_extract_all(line, F.lit(_CSV_VALUE), F.lit(1))
    plain = F.regexp_extract_all(line, F.lit(_CSV_VALUE), F.lit(2))
    return F.zip_with(quoted, plain, lambda q, v: F.when(q == "", v).otherwise(F.replace(q, F.lit('""'), F.lit('"'))))


def read_probe_csv(spark: SparkSession, root: str, probes: Iterable[str] | None = None,
                   nodes: Iterable[str] | None = None, with_file: bool = False) -> DataFrame:
    """Read the chosen probes of the chosen nodes (default: all) into probe rows.

    Values may be quoted; columns that aren't known are ignored, and missing or empty values are NULL.  Blank lines give
    no row but count in line_no.  ``with_file`` adds the file's name, which tells several files of a probe apart.

    One text scan with file metadata; a small aggregate per (file, split) gives each split's line count and
    first line (the header of split 0); offsets from a window over those few rows give exact line numbers.  Each file's
    header is read once, into the place of every column among its values."""
    node_glob = "{" + ",".join(nodes) + "}" if nodes else "*"
    probe_glob = "{" + ",".join(probes or PROBE_COLUMNS) + "}"
    raw = (spark.read.text(f"{root.rstrip('/')}/{node_glob}/log_record/{probe_glob}{{.csv,.*.csv}}")
           .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("_line")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"),
                                                 F.min_by("_line", "_mid").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    header = F.max(F.when(F.col("_block") == 0, F.col("_first"))).over(Window.partitionBy("_path"))

    def common_name(h):
        expr = F.trim(h)
        for alias, common in HEADER_ALIASES.items():
            expr = F.when(F.trim(h) == alias, F.lit(common)).otherwise(expr)
        return expr

    wanted = TEXT_COLUMNS + LONG_COLUMNS
    splits = (splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .withColumn("_names", F.transform(csv_values(header), common_name))
              .withColumn("_at", F.struct(*[(F.array_position("_names", c) - 1).cast("int").alias(c) for c in wanted])))
    lines = (raw.join(splits.select("_path", "_block", "_offset", "_mid0", "_at"), ["_path", "_block"])
             .withColumn("line_no", F.col("_offset") + F.col("_mid") - F.col("_mid0") + 1)
             .where((F.col("line_no") > 1) & (F.col("_line") != "")))
    bound = lines.withColumn("_values", csv_values(F.col("_line")))
    parts = F.split(F.col("_path"), "/")

    def field(name: str) -> Column:
        v = F.get("_values", F.col(f"_at.{name}"))  # NULL where the column is missing or the line is cut short
        return F.when(v != "", v)

    return bound.select(
        F.element_at(parts, -3).alias("node"),
        F.split(F.element_at(parts, -1), r"\.")[0].alias("probe"),
        "line_no",
        *[field(c).alias(c) for c in TEXT_COLUMNS],
        *[field(c).try_cast("long").alias(c) for c in LONG_COLUMNS],
        *([F.element_at(parts, -1).alias("file")] if with_file else []))


#: Text columns whose values are parsed and can fail to.
PARSED_COLUMNS = ["measure_time", "end_time", "duration"]


def typed_probe_rows(probe_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed probe rows: the columns ``keep``, parsed times, seconds, '0x' hex, ``seq`` = file order and the names of
    written values that failed to parse (``bad_fields``, in column order)."""
    cols = set(probe_rows.columns)

    def c(name, cast=None):
        if name in cols:
            return F.col(name)
        return F.lit(None).cast(cast or "string").alias(name)

    checks = [("measure_time", parse_time(c("measure_time"))), ("end_time", parse_time(c("end_time"))),
              ("duration", seconds(c("duration")))]
    bad = F.filter(F.array(*[F.when(c(n).isNotNull() & parsed.isNull(), F.lit(n)) for n, parsed in checks]),
                   lambda x: x.isNotNull())
    return probe_rows.select(
        *keep, "node", "probe", F.col("line_no").alias("seq"),
        parse_time(c("measure_time")).alias("measure_time"), parse_time(c("end_time")).alias("end_time"),
        prefix_hex(c("tx_hash")).alias("tx_hash"), c("block_height", "long").alias("block_height"),
        prefix_hex(c("block_hash")).alias("block_hash"), prefix_hex(c("block_txsroot")).alias("block_txsroot"),
        c("block_tx_count", "long").alias("block_tx_count"), c("conflict_count", "long").alias("conflict_count"),
        c("flag"), c("source", "long").alias("source"), prefix_hex(c("contract_address")).alias("contract_address"),
        c("type"), seconds(c("duration")).alias("secs"), c("action_type"), c("message_type"),
        c("message_size", "long").alias("message_size"), prefix_hex(c("send_id")).alias("send_id"),
        prefix_hex(c("receive_id")).alias("receive_id"), bad.alias("bad_fields"))


_AUDIT_RULES = {
    "measure_time": "time", "end_time": "time", "duration": "seconds", "tx_hash": HASH_PATTERN,
    "block_hash": HASH_PATTERN, "block_txsroot": HASH_PATTERN, "contract_address": ADDRESS_PATTERN,
    "send_id": NODE_ID_PATTERN, "receive_id": NODE_ID_PATTERN,
}


def _bad_value(column: str, rule: str) -> F.Column:
    v = F.col(column)
    if rule == "time":
        ok = parse_time(v).isNotNull()
    elif rule == "seconds":
        ok = v.rlike(SECONDS_PATTERN)
    else:
        ok = v.rlike(rule)
    return ~F.coalesce(ok, F.lit(False))


def probe_value_audit(probe_rows: DataFrame) -> DataFrame:
    """Per node, probe and checked column, rows of that probe and values failing their form (NULL, empty or
    malformed).  One aggregate counts all columns; its few rows are then turned into one row per column."""
    def bad_count(column: str) -> F.Column:
        writers = [probe for probe, written in PROBE_COLUMNS.items() if column in written]
        return F.count_if(F.when(F.col("probe").isin(writers), _bad_value(column, _AUDIT_RULES[column])))

    columns = [c for c in _AUDIT_RULES if c in probe_rows.columns]
    counts = probe_rows.groupBy("node", "probe").agg(F.count(F.lit(1)).alias("rows"),
                                                     *[bad_count(c).alias(c) for c in columns])
    per_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad")) for c in columns]))
    return (counts.select("node", "probe", "rows", per_column.alias("c")).where(F.col("c.bad") > 0)
            .select("node", "probe", "c.column_name", "rows", "c.bad"))
