"""Client text files: RPC timing logs, channel frame logs and contract notes, parsed into typed lines.

Input rows are (host, file_name, line_no, line); :func:`read_text_files` builds them from a folder tree of
``<root>/<host>/<file>`` text files.  A file segment collected twice repeats lines, so every parser first keeps
one row per (host, file_name, line_no).  Parsing is regular expressions and JSON path lookups on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# '<date> <time>,<ms>' line prefix, then the level word.
PREFIX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) (\w+)"
# Timing lines: '<prefix> - <n>ms,commonrequest:<method>:<outcome>'.
TIMING = PREFIX + r" - (\d+(?:\.\d+)?)ms,commonrequest:([^:]*):(.*)$"
SEND_MARK = "send pack len:"
RECEIVE_MARK = "pack from node"
NOTE_FILE = "contract.ini"


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of ``<root>/<host>/<file_name>`` files as (host, file_name, line_no, line).

    Line numbers come from the split each line was read in: one small aggregate counts lines per
    (file, split), a window over those few rows turns counts into offsets, and a join adds them back."""
    raw = (spark.read.text(f"{root.rstrip('/')}/*/*")
           .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("line")))
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    parts = F.split(F.col("_path"), "/")
    return (raw.join(splits, ["_path", "_block"])
            .select(F.element_at(parts, -2).alias("host"), F.element_at(parts, -1).alias("file_name"),
                    (F.col("_offset") + F.col("_mid") - F.col("_mid0") + 1).alias("line_no"), "line"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["host", "file_name", "line_no"])


def _prefix_time() -> F.Column:
    date = F.regexp_extract("line", PREFIX, 1)
    ms = F.regexp_extract("line", PREFIX, 2)
    return F.when(date != "", F.concat(date, F.lit("."), ms).try_cast("timestamp_ntz"))


def parse_client_lines(lines: DataFrame) -> DataFrame:
    """Typed client lines: kind ('timing', 'send', 'receive', 'note', 'other'), time, level, and the fields of
    timing and frame lines."""
    d = distinct_lines(lines)
    is_timing = F.col("line").rlike(TIMING)
    is_send = F.col("line").contains(SEND_MARK)
    is_recv = F.col("line").contains(RECEIVE_MARK)
    kind = (F.when(is_timing, F.lit("timing")).when(is_send, F.lit("send")).when(is_recv, F.lit("receive"))
            .when(F.col("file_name") == NOTE_FILE, F.lit("note")).otherwise(F.lit("other")))
    frame = is_send | is_recv
    data_json = F.regexp_extract("line", r"data:b'(.*)'\s*$", 1)
    data_json = F.regexp_replace(data_json, r"\\n$", "")
    level = F.regexp_extract("line", PREFIX, 3)
    return d.select(
        "host", "file_name", "line_no", kind.alias("kind"), _prefix_time().alias("logged_at"),
        F.when(level != "", level).alias("level"),
        F.when(is_timing, F.regexp_extract("line", TIMING, 5))
         .when(frame & ~is_timing, F.get_json_object(data_json, "$.method")).alias("method"),
        F.when(is_timing, F.regexp_extract("line", TIMING, 6)).alias("outcome"),
        F.when(is_timing, F.regexp_extract("line", TIMING, 4).try_cast("double")).alias("elapsed_ms"),
        F.when(frame & ~is_timing, F.nullif(F.regexp_extract("line", r"seq:b'([^']*)'", 1), F.lit(""))).alias("seq_id"),
        F.when(frame & ~is_timing, F.nullif(F.regexp_extract("line", r"result:([^,]*)", 1), F.lit(""))).alias("result"))


# ---------------------------------------------------------------------------------------------------------
# Contract notes
# ---------------------------------------------------------------------------------------------------------

_SECTION = r"^\s*\[(address|history)\.([^\]]*)\]\s*$"
_ADDRESS_LINE = r"^\s*([^=\s][^=]*?)\s*=\s*(0x[0-9a-fA-F]+)\s*$"
_HISTORY_NEW = r"^\s*(0x[0-9a-fA-F]+)\s*=\s*([^|]*)\|([^|]*)\|([^|]*)\|\s*(0x[0-9a-fA-F]+)\s*$"
_HISTORY_OLD = r"^\s*(0x[0-9a-fA-F]+)\s*=\s*\"\s*([^:\"]+):(.*),\s*block:\s*(\d+)\s*,\s*tx:\s*(0x[0-9a-fA-F]+)\s*\"\s*$"


def note_lines(lines: DataFrame) -> DataFrame:
    """Contract-note lines with the section they fall in (kind 'address' or 'history', and segment).

    The running 'last section header' window runs over note files only, which hold a client's deployment
    records and stay small."""
    notes = distinct_lines(lines.where(F.col("file_name") == NOTE_FILE))
    header_kind = F.regexp_extract("line", _SECTION, 1)
    header_seg = F.regexp_extract("line", _SECTION, 2)
    notes = notes.withColumn("_hdr", F.when(header_kind != "", F.struct(header_kind.alias("k"), header_seg.alias("s"))))
    w = (Window.partitionBy("host", "file_name").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (notes.withColumn("_sec", F.last("_hdr", ignorenulls=True).over(w))
            .where(F.col("_hdr").isNull() & F.col("_sec").isNotNull())
            .select("host", "line_no", "line", F.col("_sec.k").alias("section"), F.col("_sec.s").alias("segment")))


def deployment_history(lines: DataFrame) -> DataFrame:
    """History entries: address, contract name, deploy time text, block and transaction, in either format."""
    h = note_lines(lines).where(F.col("section") == "history")

    def pick(i):
        new = F.regexp_extract("line", _HISTORY_NEW, i)
        old = F.regexp_extract("line", _HISTORY_OLD, i)
        return F.trim(F.when(F.col("line").rlike(_HISTORY_NEW), new).otherwise(old))

    ok = F.col("line").rlike(_HISTORY_NEW) | F.col("line").rlike(_HISTORY_OLD)
    return (h.where(ok).select(
        "host", "segment", "line_no", F.lower(pick(1)).alias("address"), pick(2).alias("contract_name"),
        pick(3).alias("deployed_at"), pick(4).try_cast("long").alias("deploy_block"), F.lower(pick(5)).alias("deploy_tx")))


def recorded_addresses(lines: DataFrame) -> DataFrame:
    a = note_lines(lines).where((F.col("section") == "address") & F.col("line").rlike(_ADDRESS_LINE))
    return a.select("host", "segment", "line_no", F.regexp_extract("line", _ADDRESS_LINE, 1).alias("contract_name"),
                    F.lower(F.regexp_extract("line", _ADDRESS_LINE, 2)).alias("address"))
