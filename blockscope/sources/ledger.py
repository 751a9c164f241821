"""Ledger exports: raw JSON-RPC replies turned into typed block, transaction, receipt and log tables.

A reply body is an envelope ``{"id", "jsonrpc", "result"}``, the bare result object, or an error envelope
``{"id", "jsonrpc", "error": {code, message, data}}``.  Every schema is declared, so the JSON is parsed once
per row by Spark's JSON reader with no inference pass.  Numbers are '0x' hex quantities; hashes and addresses
are normalised to lower case with '0x'.  Repeated fetches of one item collapse by hash with a partial
aggregate, which also absorbs a block fetched far more often than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.columns import ZERO_ADDRESS, hex_to_long, norm_hex

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("jsonrpc", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("error", T.StructType([
        T.StructField("code", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("data", T.StringType()),
    ])),
])

TRANSACTION_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "hash", "blockHash", "blockNumber", "transactionIndex", "from", "to", "gas", "gasPrice", "nonce", "value",
    "input")])

BLOCK_SCHEMA = T.StructType([
    *[T.StructField(n, T.StringType()) for n in ("number", "hash", "timestamp", "transactionsRoot", "sealer")],
    T.StructField("transactions", T.ArrayType(TRANSACTION_SCHEMA)),
])

LOG_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
])

RECEIPT_SCHEMA = T.StructType([
    *[T.StructField(n, T.StringType()) for n in (
        "transactionHash", "transactionIndex", "blockHash", "blockNumber", "from", "to", "contractAddress",
        "gasUsed", "status", "output", "logsBloom", "input")],
    T.StructField("logs", T.ArrayType(LOG_SCHEMA)),
])

BLOCK_METHOD = "getBlockByNumber"
RECEIPT_METHOD = "getTransactionReceipt"


def classify_replies(replies: DataFrame) -> DataFrame:
    """Split every reply into ``kind`` 'result', 'error' or 'unparseable', with the result object's JSON text.

    Adds ``result_json`` (the result object, enveloped or bare), ``error_code`` and ``error_message``."""
    keys = F.json_object_keys("body")
    env = F.from_json("body", ENVELOPE_SCHEMA)
    r = replies.withColumn("_keys", keys).withColumn("_env", env)

    def has(key: str):
        return F.array_contains(F.col("_keys"), key)

    result_text = F.when(has("result"), F.col("_env.result")).otherwise(F.col("body"))
    kind = (F.when(F.col("_keys").isNull(), F.lit("unparseable"))
            .when(has("error"), F.lit("error"))
            .when(F.trim(result_text).startswith("{"), F.lit("result"))
            .otherwise(F.lit("unparseable")))
    return (r.withColumn("kind", kind)
            .withColumn("result_json", F.when(F.col("kind") == "result", result_text))
            .withColumn("error_code", F.col("_env.error.code"))
            .withColumn("error_message", F.col("_env.error.message"))
            .drop("_keys", "_env"))


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Error replies and unparseable bodies, with the error code and message when there is one."""
    return (classify_replies(replies).where(F.col("kind") != "result")
            .select("reply_id", "method", "params", "fetched_at", F.col("kind").alias("reason"), "error_code",
                    "error_message"))


def _results(replies: DataFrame, method: str, schema: T.StructType, key: str | None) -> DataFrame:
    """Result objects of one method: the envelope's 'result', or the body itself when it is neither an
    envelope nor an error.  Results without the ``key`` field are dropped, which also drops bodies that are not
    result objects; without a key, every result object counts."""
    env = F.from_json("body", ENVELOPE_SCHEMA)
    r = replies.where(F.col("method") == method).withColumn("_env", env)
    bare = F.when(F.col("_env.jsonrpc").isNull(), F.col("body"))
    text = F.when(F.col("_env.error").isNull(), F.coalesce(F.col("_env.result"), bare))
    rows = r if key else r.where(F.json_object_keys(text).isNotNull())
    parsed = rows.select("reply_id", "fetched_at", F.from_json(text, schema).alias("r"))
    return parsed.where(F.col(f"r.{key}").isNotNull()) if key else parsed


def _fetches(replies: DataFrame, method: str, schema: T.StructType, values: dict, columns: list[str] | None,
             key: str | None) -> DataFrame:
    """One typed row per successful reply.  ``values`` gives each column's JSON field and expression; only the fields
    that the asked-for ``columns`` need are parsed."""
    wanted = list(values) if columns is None else columns
    fields = {values[c][0] for c in wanted} | {key}
    if "*" not in fields:
        schema = T.StructType([f for f in schema if f.name in fields])
    return _results(replies, method, schema, key).select(*[values[c][1].alias(c) for c in wanted])


def _newest(fetches: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: that of the latest reply."""
    cols = [c for c in fetches.columns if c != key]
    return fetches.groupBy(key).agg(F.max_by(F.struct(*cols), "reply_id").alias("_v")).select(key, "_v.*")


def block_fetches(replies: DataFrame, need_hash: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Every successful block reply as a typed row (repeated fetches kept), with all or the given columns."""
    return _fetches(replies, BLOCK_METHOD, BLOCK_SCHEMA, {
        "reply_id": (None, F.col("reply_id")),
        "fetched_at": (None, F.col("fetched_at")),
        "number": ("number", hex_to_long("r.number")),
        "hash": ("hash", norm_hex("r.hash")),
        "timestamp_ms": ("timestamp", hex_to_long("r.timestamp")),
        "transactions_root": ("transactionsRoot", norm_hex("r.transactionsRoot")),
        "sealer": ("sealer", F.col("r.sealer")),
        "tx_count": ("transactions", F.coalesce(F.size("r.transactions"), F.lit(0)).cast("long")),
        "transactions": ("transactions", F.col("r.transactions")),
    }, columns, "hash" if need_hash else None)


def blocks(replies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct blocks, one per hash ignoring case (the latest fetch wins).  Naming the ``columns`` needed beside the
    hash keeps all else, above all the transactions, out of the shuffle."""
    return _newest(block_fetches(replies, columns=columns and ["hash", "reply_id", *columns]), "hash")


def _typed_transaction(tx: str = "tx") -> list:
    to = F.col(f"{tx}.to")
    return [
        norm_hex(f"{tx}.hash").alias("tx_hash"),
        norm_hex(f"{tx}.blockHash").alias("block_hash"),
        hex_to_long(f"{tx}.blockNumber").alias("block_number"),
        hex_to_long(f"{tx}.transactionIndex").alias("tx_index"),
        norm_hex(f"{tx}.from").alias("from_address"),
        F.when(to.isNotNull(), norm_hex(to)).alias("to_address"),
        hex_to_long(f"{tx}.gas").alias("gas"),
        hex_to_long(f"{tx}.gasPrice").alias("gas_price"),
        F.lower(f"{tx}.nonce").alias("nonce"),
        F.lower(f"{tx}.value").alias("value"),
        F.lower(f"{tx}.input").alias("input"),
    ]


def transaction_occurrences(block_rows: DataFrame) -> DataFrame:
    """Every transaction object inside the given block rows (repeats kept), typed, with the block time."""
    exploded = block_rows.select("reply_id", "fetched_at", "timestamp_ms", F.explode("transactions").alias("tx"))
    return exploded.select("reply_id", "fetched_at", "timestamp_ms", *_typed_transaction("tx"), F.col("tx").alias("_raw"))


def transactions(replies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct transactions of successful block replies, one per hash ignoring case, with all or the given columns
    beside the hash."""
    found = block_fetches(replies, columns=["hash", "reply_id", "fetched_at", "timestamp_ms", "transactions"])
    occ = transaction_occurrences(found).drop("_raw", "fetched_at").where(F.col("tx_hash").isNotNull())
    return _newest(occ.select("tx_hash", "reply_id", *columns) if columns else occ, "tx_hash").drop("reply_id")


def receipt_fetches(replies: DataFrame, need_hash: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Every successful receipt reply as a typed row (repeated fetches kept), with all or the given columns."""
    def optional(field: str) -> F.Column:
        return F.when(F.col(field).isNotNull(), norm_hex(field))

    return _fetches(replies, RECEIPT_METHOD, RECEIPT_SCHEMA, {
        "reply_id": (None, F.col("reply_id")),
        "fetched_at": (None, F.col("fetched_at")),
        "tx_hash": ("transactionHash", norm_hex("r.transactionHash")),
        "tx_index": ("transactionIndex", hex_to_long("r.transactionIndex")),
        "block_hash": ("blockHash", norm_hex("r.blockHash")),
        "block_number": ("blockNumber", hex_to_long("r.blockNumber")),
        "from_address": ("from", norm_hex("r.from")),
        "to_address": ("to", optional("r.to")),
        "contract_address": ("contractAddress", optional("r.contractAddress")),
        "gas_used": ("gasUsed", hex_to_long("r.gasUsed")),
        "status": ("status", hex_to_long("r.status")),
        "output": ("output", F.lower("r.output")),
        "input": ("input", F.lower("r.input")),
        "logs": ("logs", F.col("r.logs")),
        "_raw": ("*", F.col("r")),
    }, columns, "transactionHash" if need_hash else None)


def receipts(replies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct receipts, one per transaction hash ignoring case (the latest fetch wins), with all or the given columns
    beside the hash."""
    fetches = receipt_fetches(replies, columns=columns and ["tx_hash", "reply_id", *columns])
    return _newest(fetches.drop("_raw"), "tx_hash")


def logs(receipt_rows: DataFrame) -> DataFrame:
    """One row per receipt log: (tx_hash, log_index from 0), emitting address, data and lower-case topics."""
    exploded = receipt_rows.select("tx_hash", "block_number", F.posexplode("logs").alias("log_index", "log"))
    return typed_logs(exploded)


def typed_logs(exploded: DataFrame) -> DataFrame:
    """Typed log rows from (tx_hash, block_number, log_index, log struct) rows."""
    topics = F.transform(F.coalesce(F.col("log.topics"), F.array().cast("array<string>")), lambda t: norm_hex(t))
    return exploded.select(
        "tx_hash", F.col("log_index").cast("int").alias("log_index"), "block_number",
        norm_hex("log.address").alias("address"), F.lower("log.data").alias("data"),
        topics.alias("topics"), F.get(topics, 0).alias("topic0"))


def is_deploy(to_col) -> F.Column:
    """A deployment has no 'to', a NULL 'to' or the all-zero address."""
    return to_col.isNull() | (to_col == F.lit(ZERO_ADDRESS)) | (to_col == F.lit("0x"))
