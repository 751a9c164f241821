"""Contract decoding: the ABI registry, decoded calls, return values and events, typed event tables and
registered log filters.

The registry comes from the ABI table, whose size does not grow with the ledger; it is built once (Python
per ABI document, on executors) and joined to the facts as a checked broadcast.  Payload decoding runs in an
Arrow-batched pandas UDF over the rows that matched a known function or event; everything around it (joins,
selector extraction, filters, aggregates) is Spark SQL.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions import abi_codec
from blockscope.functions.columns import hex_to_long
from blockscope.functions.keccak import keccak256_hex
from blockscope.operators.relational import maybe_broadcast
from blockscope.plans import probe_metrics as pm
from blockscope.session import scratch_path
from blockscope.sources import ledger
from blockscope.sources.tables import read_table, write_table

ENTRY_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("anonymous", T.BooleanType()),
    T.StructField("input_types", T.ArrayType(T.StringType())),
    T.StructField("input_names", T.ArrayType(T.StringType())),
    T.StructField("indexed", T.ArrayType(T.BooleanType())),
    T.StructField("output_types", T.ArrayType(T.StringType())),
]))

DECODED = T.StructType([T.StructField("values", T.ArrayType(T.StringType())),
                        T.StructField("error", T.StringType())])


def _entries_json(abi_json: str | None) -> str | None:
    """Function and event entries of one ABI document, with canonical signature and Keccak-256 hash."""
    if abi_json is None:
        return None
    try:
        doc = json.loads(abi_json)
    except ValueError:
        return None
    out = []
    for e in doc if isinstance(doc, list) else []:
        if not isinstance(e, dict) or e.get("type") not in ("function", "event"):
            continue
        inputs = e.get("inputs") or []
        sig = abi_codec.signature(e.get("name", ""), inputs)
        out.append({
            "kind": e["type"], "name": e.get("name"), "signature": sig, "hash": "0x" + keccak256_hex(sig),
            "anonymous": bool(e.get("anonymous", False)) if e["type"] == "event" else None,
            "input_types": [abi_codec.canonical_type(p) for p in inputs],
            "input_names": [p.get("name", "") for p in inputs],
            "indexed": [bool(p.get("indexed", False)) for p in inputs],
            "output_types": [abi_codec.canonical_type(p) for p in e.get("outputs") or []],
        })
    return json.dumps(out)


@F.pandas_udf(T.StringType())
def _abi_entries_udf(docs: pd.Series) -> pd.Series:
    return docs.map(_entries_json)


@F.pandas_udf(DECODED)
def decode_udf(types: pd.Series, payload: pd.Series) -> pd.DataFrame:
    """Decode hex payloads against per-row canonical type lists (Arrow batches, no per-row JVM round trip)."""
    values, errors = [], []
    for t, p in zip(types, payload):
        v, err = abi_codec.decode_hex(None if t is None else list(t), p)
        values.append(v)
        errors.append(err)
    return pd.DataFrame({"values": values, "error": errors})


def abi_registry(abis: DataFrame) -> DataFrame:
    """One row per function or event of every ABI: signature, selector (functions) or topic (events), and
    whether another entry of the same ABI has a different signature with the same selector."""
    entries = (abis.select("abi_id", "contract_name", F.lower("address").alias("address"),
                           F.explode(F.from_json(_abi_entries_udf("abi_json"), ENTRY_SCHEMA)).alias("e"))
               .select("abi_id", "contract_name", "address", "e.*"))
    selector = F.when(F.col("kind") == "function", F.substring("hash", 1, 10))
    topic = F.when(F.col("kind") == "event", F.col("hash"))
    reg = entries.withColumn("selector", selector).withColumn("topic", topic)
    same = Window.partitionBy("abi_id", F.substring("hash", 1, 10))
    reg = reg.withColumn("collision", F.size(F.collect_set("signature").over(same)) > 1)
    return reg.select("abi_id", "contract_name", "address", "kind", "name", "signature", "selector", "topic",
                      "anonymous", "collision", "input_types", "input_names", "indexed", "output_types")


def abi_registry_view(registry: DataFrame) -> DataFrame:
    """The registry as reported: one row per (abi_id, kind, signature)."""
    return registry.select("abi_id", "contract_name", "kind", "name", "signature", "selector", "topic",
                           "anonymous", "collision")


@F.pandas_udf(T.StringType())
def _sm3_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: "0x" + hashlib.new("sm3", text.encode()).hexdigest())


def signature_hashes(registry: DataFrame) -> DataFrame:
    """Identifier of each function (4 bytes) and event (32 bytes) on Keccak-256 chains and on SM3 chains, and whether
    another signature of the same ABI and kind has the same SM3 identifier.  An entry repeated in an ABI counts once."""
    entries = registry.groupBy("abi_id", "kind", "signature").agg(
        F.min("contract_name").alias("contract_name"), F.min(F.coalesce("selector", "topic")).alias("keccak_id"))
    size = F.when(F.col("kind") == "function", 10).otherwise(66)
    entries = entries.withColumn("_sm3", _sm3_udf("signature")).withColumn("sm3_id", F.substring("_sm3", F.lit(1), size))
    same = Window.partitionBy("abi_id", "kind", "sm3_id")
    return entries.select("abi_id", "kind", "signature", "contract_name", "keccak_id", "sm3_id",
                          (F.count("*").over(same) > 1).alias("sm3_collision"))


def _contracts(registry: DataFrame) -> DataFrame:
    """Deployed address -> (abi_id, contract_name); ABI copies without an address are not attached."""
    return registry.where(F.col("address").isNotNull()).select("address", "abi_id", "contract_name").distinct()


def decode_calls(txs: DataFrame, registry: DataFrame) -> DataFrame:
    """Function name, signature and decoded arguments of every contract call (transactions with a 'to')."""
    calls = txs.where(F.col("to_address").isNotNull()).select("tx_hash", "to_address", "input")
    contracts = maybe_broadcast(_contracts(registry))
    funcs = maybe_broadcast(
        registry.where(F.col("kind") == "function")
        .groupBy("abi_id", "selector").agg(F.min_by(F.struct("name", "signature", "input_types", "output_types"),
                                                    "signature").alias("f"))
        .select("abi_id", "selector", "f.*"))
    sel = F.when(F.length("input") >= 10, F.substring("input", 1, 10))
    joined = (calls.join(contracts, calls["to_address"] == contracts["address"], "left").drop("address")
              .withColumn("selector", sel)
              .join(funcs, ["abi_id", "selector"], "left"))
    dec = decode_udf(F.col("input_types"), F.when(F.col("name").isNotNull(), F.expr("substring(input, 11)")))
    return (joined.withColumn("_d", dec)
            .select("tx_hash", "to_address", "contract_name", F.col("name").alias("function"), "signature",
                    F.col("_d.values").alias("args"), F.col("_d.error").alias("decode_error"), "output_types"))


def decode_outputs(calls: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Decoded return values of calls with a known function whose receipt succeeded (status 0)."""
    ok = rcpts.where(F.col("status") == 0).select("tx_hash", "output")
    rows = calls.where(F.col("function").isNotNull()).select("tx_hash", "contract_name", "function",
                                                             "output_types").join(ok, "tx_hash", "inner")
    dec = decode_udf(F.col("output_types"), F.coalesce(F.col("output"), F.lit("0x")))
    return rows.withColumn("_d", dec).select("tx_hash", "contract_name", "function",
                                             F.col("_d.values").alias("outputs"),
                                             F.col("_d.error").alias("decode_error"))


def decode_events(log_rows: DataFrame, registry: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Event name, signature and non-indexed arguments of every receipt log; unknown logs pass through."""
    contracts = maybe_broadcast(_contracts(registry))
    events = maybe_broadcast(
        registry.where((F.col("kind") == "event") & ~F.col("anonymous"))
        .select("abi_id", F.col("topic").alias("topic0"), "name", "signature", "input_types", "indexed"))
    joined = (log_rows.join(contracts, "address", "left")
              .join(events, ["abi_id", "topic0"], "left"))
    data_types = F.filter(F.arrays_zip("input_types", "indexed"), lambda p: ~p["indexed"])
    dec = decode_udf(F.transform(data_types, lambda p: p["input_types"]),
                     F.when(F.col("name").isNotNull(), F.coalesce(F.col("data"), F.lit("0x"))))
    return (joined.withColumn("_d", dec)
            .select(*keep, "tx_hash", "log_index", "block_number", "address", "topic0", F.col("name").alias("event"),
                    "signature", F.col("_d.values").alias("args"), F.col("_d.error").alias("decode_error"),
                    "contract_name"))


def event_table(log_rows: DataFrame, registry: DataFrame, contract_name: str = "AssetVault",
                event: str = "Transferred") -> DataFrame:
    """Typed table of one event of a contract, named by its name or, where it is overloaded, its full signature.

    Columns follow the ABI: addresses become ``<name>_address``, integers ``<name>`` as decimal(38,0) (NULL beyond 38
    digits) with their 64-digit word as ``<name>_hex``, booleans boolean, all else text.  Indexed values come from the
    topics; those of more than one word are there only as their hash.  Malformed data or missing topics give NULL
    values and decode_error 'malformed'.  Only the event's one ABI entry comes to the driver."""
    named = (F.col("name") == event) | (F.col("signature") == event)
    entry = (registry.where((F.col("contract_name") == contract_name) & (F.col("kind") == "event") & named
                            & ~F.col("anonymous")).orderBy("signature", "abi_id").first())
    if entry is None:
        raise ValueError(f"{contract_name} has no event {event}")
    inputs = list(zip(entry["input_names"], entry["input_types"], entry["indexed"], strict=True))
    in_topics = ["bytes32" if t == "address" or not abi_codec.is_word(t) else t for _, t, indexed in inputs if indexed]
    in_data = [t for _, t, indexed in inputs if not indexed]
    offsets = abi_codec.head_offsets(in_data)

    addresses = _contracts(registry).where(F.col("contract_name") == contract_name).select("address").distinct()
    topic_words = F.transform(F.slice("topics", 2, len(in_topics)) if in_topics else F.array().cast("array<string>"),
                              lambda t: F.regexp_replace(t, "^0x", ""))
    rows = (log_rows.where(F.col("topics")[0] == entry["topic"]).join(maybe_broadcast(addresses), "address")
            .withColumn("_words", topic_words)
            .withColumn("_t", decode_udf(F.array(*map(F.lit, in_topics)).cast("array<string>"), F.concat_ws("", "_words")))
            .withColumn("_d", decode_udf(F.array(*map(F.lit, in_data)).cast("array<string>"),
                                         F.coalesce(F.col("data"), F.lit("0x")))))
    bad = F.col("_d.error").isNotNull() | F.col("_t.error").isNotNull()
    columns = {c: F.col(c) for c in ("tx_hash", "log_index", "block_number")}

    def add(name: str, value: F.Column) -> None:
        taken = {c.lower() for c in columns} | {"decode_error"}
        columns[name if name.lower() not in taken else f"{name}_{len(columns)}"] = value

    topics_used = data_used = 0
    for number, (name, kind, indexed) in enumerate(inputs):
        name = name or f"arg{number}"
        if indexed:
            value, word = F.get("_t.values", topics_used), F.get("_words", topics_used)
            topics_used += 1
        else:
            value = F.get("_d.values", data_used)
            word = F.substring(F.regexp_replace("data", "^0x", ""), 2 * offsets[data_used] + 1, 64)
            data_used += 1
        value = F.when(~bad, value)
        if kind == "address":
            add(f"{name}_address", F.concat(F.lit("0x"), F.right(value, F.lit(40))))
        elif abi_codec.is_word(kind) and kind.startswith(("uint", "int")):
            add(name, value.try_cast("decimal(38,0)"))
            add(f"{name}_hex", F.when(word.rlike("^[0-9a-f]{64}$"), word))
        else:
            add(name, value.cast("boolean") if kind == "bool" else value)
    return rows.select(*[value.alias(name) for name, value in columns.items()],
                       F.when(bad, F.lit("malformed")).alias("decode_error"))


def resolve_block_bound(text_col, latest_col):
    """Filter bound text to a block number: '0x' hex, 'earliest' is 0, 'latest' the given column."""
    t = F.lower(F.trim(text_col))
    return (F.when(t == "latest", latest_col).when(t == "earliest", F.lit(0).cast("long"))
            .otherwise(hex_to_long(t)))


def match_filters(log_rows: DataFrame, filters: DataFrame, live_from: int | None = None) -> DataFrame:
    """Logs each registered filter matches by block range, address list and topic positions.

    'latest' is the highest block number among the logs.  In a live subscription, which passes the highest block at its
    start as ``live_from``, 'latest' starts there as a lower bound and leaves the range open as an upper one.

    A filter is looked up by its first topics, else by its addresses; only filters that name neither meet every log."""
    def lower(name: str) -> F.Column:
        return F.transform(name, lambda a: F.lower(a))

    def keys(mark: str, values: F.Column) -> F.Column:
        return F.transform(F.array_distinct(values), lambda v: F.concat(F.lit(mark), v))

    f = filters.select("filter_id", "from_block", F.lower(F.trim("to_block")).alias("to_block"),
                       lower("addresses").alias("_addrs"), lower("topic0").alias("_t0"), lower("topic1").alias("_t1"))
    if live_from is None:
        head = log_rows.agg(F.max("block_number").alias("_head")).withColumn("_one", F.lit(1))
        f = f.withColumn("_one", F.lit(1)).join(head, "_one").withColumn("_last", F.col("_head"))
    else:
        f = f.withColumn("_head", F.lit(live_from).cast("long")).withColumn("_last", F.lit(2**63 - 1))
    key = (F.when(F.col("_t0").isNotNull(), keys("topic ", F.col("_t0")))
           .when(F.size("_addrs") > 0, keys("address ", F.col("_addrs"))).otherwise(F.array(F.lit("any"))))
    f = f.select("filter_id", "_addrs", "_t1", resolve_block_bound(F.col("from_block"), F.col("_head")).alias("_lo"),
                 resolve_block_bound(F.col("to_block"), F.col("_last")).alias("_hi"), F.explode(key).alias("_key"))
    log_keys = F.array(F.concat(F.lit("topic "), F.get("topics", 0)), F.concat(F.lit("address "), "address"), F.lit("any"))
    topic1_ok = F.col("_t1").isNull() | F.array_contains("_t1", F.get("topics", 1))
    return (log_rows.withColumn("_key", F.explode(log_keys)).join(maybe_broadcast(f), "_key")
            .where(F.col("block_number").between(F.col("_lo"), F.col("_hi")) & topic1_ok
                   & ((F.size("_addrs") == 0) | F.array_contains("_addrs", F.col("address"))))
            .select("filter_id", *log_rows.columns))


def filter_logs(log_rows: DataFrame, filters: DataFrame) -> DataFrame:
    """Per registered filter, the logs it matches (see :func:`match_filters`)."""
    return match_filters(log_rows, filters).select(
        "filter_id", "tx_hash", "log_index", "block_number", "address")


# ---------------------------------------------------------------------------------------------------------
# Summaries over decoded tables
# ---------------------------------------------------------------------------------------------------------

def decode_summary(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Per (contract, kind, entry name): rows decoded with that entry and how many were malformed."""
    c = calls.where(F.col("function").isNotNull()).select("contract_name", F.lit("function").alias("kind"),
                                                          F.col("function").alias("name"), "decode_error")
    e = events.where(F.col("event").isNotNull()).select("contract_name", F.lit("event").alias("kind"),
                                                        F.col("event").alias("name"), "decode_error")
    return (c.unionByName(e).groupBy("contract_name", "kind", "name")
            .agg(F.count(F.lit(1)).alias("decoded"), F.count_if(F.col("decode_error") == "malformed").alias("malformed")))


def decode_ledger_contracts(replies: DataFrame, abis: DataFrame, out_dir: str) -> DataFrame:
    """Write the registry, decoded calls, decoded events and one typed table per event; return their summary.

    Later tables are built from those already written.  A typed table's folder is
    ``event_tables/<contract>/<event>-<first digits of its topic>``, as events may share a name."""
    spark = replies.sparkSession

    def written(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, os.path.join(out_dir, name))
        return spark.read.parquet(os.path.join(out_dir, name))

    registry = written("registry", abi_registry(abis))
    calls = written("calls", decode_calls(ledger.transactions(replies), registry))
    events = written("events", decode_events(ledger.logs(ledger.receipts(replies)), registry, keep=("topics", "data")))
    declared = registry.where((F.col("kind") == "event") & ~F.col("anonymous") & F.col("address").isNotNull())
    for e in declared.select("contract_name", "name", "signature", "topic").distinct().collect():
        table = event_table(events.where(F.col("topic0") == e["topic"]), registry, e["contract_name"], e["signature"])
        write_table(table, os.path.join(out_dir, "event_tables", e["contract_name"], f"{e['name']}-{e['topic'][2:10]}"))
    return decode_summary(calls, events)


def contract_gas_by_function(calls: DataFrame, rcpts: DataFrame) -> DataFrame:
    r = rcpts.select("tx_hash", (F.col("status") == 0).alias("success"), "gas_used")
    return (calls.join(r, "tx_hash", "inner").groupBy("contract_name", "function", "success")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("gas_used").alias("gas_total"))
            .withColumn("gas_mean", F.col("gas_total") / F.col("calls")))


def event_volume_hourly(events: DataFrame, block_rows: DataFrame) -> DataFrame:
    times = block_rows.select(F.col("number").alias("block_number"), "timestamp_ms").groupBy("block_number").agg(
        F.max("timestamp_ms").alias("timestamp_ms"))
    hour = F.date_trunc("hour", F.timestamp_millis("timestamp_ms"))
    return (events.join(times, "block_number", "inner").where(F.col("timestamp_ms").isNotNull())
            .groupBy(hour.alias("hour"), "address", "event")
            .agg(F.count(F.lit(1)).alias("logs"), F.count_distinct("tx_hash").alias("txs")))


def contract_exec_by_function(contract_times: DataFrame, calls: DataFrame) -> DataFrame:
    """Execution time per contract function: node execution probes joined to decoded calls by hash."""
    execs = contract_times.where(F.col("exec_s").isNotNull() & (F.col("exec_s") >= 0) & ~F.isnan("exec_s"))
    c = calls.select("tx_hash", F.when(F.col("function").isNotNull(), F.col("contract_name")).alias("contract_name"),
                     "function")
    return (execs.join(c, "tx_hash", "left").groupBy("contract_name", "function")
            .agg(F.count(F.lit(1)).alias("executions"), F.count_distinct("node").alias("nodes"),
                 F.avg("exec_s").alias("mean_exec_s"), F.max("exec_s").alias("max_exec_s")))


# ---------------------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------------------

def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return abi_registry(read_table(spark, folder, "contract_abis"))


def _calls(spark, folder):
    txs = ledger.transactions(read_table(spark, folder, "ledger_replies"), ["to_address", "input"])
    return decode_calls(txs, _registry(spark, folder))


def _logs(spark, folder):
    return ledger.logs(ledger.receipts(read_table(spark, folder, "ledger_replies"), ["block_number", "logs"]))


def abi_registry_job(spark, folder): return abi_registry_view(_registry(spark, folder))
def signature_hashes_job(spark, folder): return signature_hashes(_registry(spark, folder))
def decode_calls_job(spark, folder): return _calls(spark, folder).drop("output_types")


def decode_outputs_job(spark, folder):
    rcpts = ledger.receipts(read_table(spark, folder, "ledger_replies"), ["status", "output"])
    return decode_outputs(_calls(spark, folder), rcpts)


def decode_events_job(spark, folder): return decode_events(_logs(spark, folder), _registry(spark, folder)).drop(
    "contract_name")


def event_table_job(spark, folder): return event_table(_logs(spark, folder), _registry(spark, folder))


def filter_logs_job(spark, folder):
    return filter_logs(_logs(spark, folder), read_table(spark, folder, "event_filters"))


def decode_ledger_contracts_job(spark, folder, out_dir: str | None = None):
    return decode_ledger_contracts(read_table(spark, folder, "ledger_replies"), read_table(spark, folder, "contract_abis"),
                                   out_dir or scratch_path(spark, "decoded_contracts", uuid.uuid4().hex))


def contract_gas_by_function_job(spark, folder):
    rcpts = ledger.receipts(read_table(spark, folder, "ledger_replies"), ["status", "gas_used"])
    return contract_gas_by_function(_calls(spark, folder), rcpts)


def event_volume_hourly_job(spark, folder):
    return event_volume_hourly(decode_events(_logs(spark, folder), _registry(spark, folder)),
                               ledger.blocks(read_table(spark, folder, "ledger_replies"), ["number", "timestamp_ms"]))


def contract_exec_by_function_job(spark, folder):
    return contract_exec_by_function(pm.contract_time_series(pm._tx(spark, folder)), _calls(spark, folder))
