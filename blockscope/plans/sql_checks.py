"""Reference SQL (DuckDB dialect) for the ledger, client-log, registry and keyed-table jobs, over views named
as the tables.  Each constant states what the matching job returns; the tests run both and compare."""

from __future__ import annotations


def _hex(c: str) -> str:
    """Hex quantity text to a signed 64-bit integer (NULL when not hex or too wide)."""
    return f"try_cast('0x' || regexp_replace(lower(trim({c})), '^0x', '') AS BIGINT)"


def _h(c: str) -> str:
    return f"('0x' || regexp_replace(lower(trim({c})), '^0x', ''))"


def _results(method: str) -> str:
    """Successful result objects of one RPC method (enveloped or bare), as JSON ``x`` with ``reply_id``."""
    return f"""
SELECT reply_id, CASE WHEN list_contains(json_keys(j), 'result') THEN j->'$.result' ELSE j END AS x
FROM (SELECT reply_id, body::JSON AS j FROM ledger_replies
      WHERE method = '{method}' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT') r
WHERE NOT list_contains(json_keys(j), 'error')
"""


_RECEIPTS = f"""
SELECT h AS tx_hash, arg_max(bn, reply_id) AS block_number, arg_max(st, reply_id) AS status
FROM (SELECT reply_id, {_h("x->>'$.transactionHash'")} AS h, {_hex("x->>'$.blockNumber'")} AS bn,
             {_hex("x->>'$.status'")} AS st
      FROM ({_results('getTransactionReceipt')}) q
      WHERE json_type(x) = 'OBJECT' AND x->>'$.transactionHash' IS NOT NULL) t
GROUP BY h
"""

_BLOCKS = f"""
SELECT h AS hash, arg_max(n, reply_id) AS number, arg_max(ts, reply_id) AS timestamp_ms,
       arg_max(c, reply_id) AS tx_count
FROM (SELECT reply_id, {_h("x->>'$.hash'")} AS h, {_hex("x->>'$.number'")} AS n, {_hex("x->>'$.timestamp'")} AS ts,
             coalesce(json_array_length(x->'$.transactions'), 0) AS c
      FROM ({_results('getBlockByNumber')}) q
      WHERE json_type(x) = 'OBJECT' AND x->>'$.hash' IS NOT NULL) t
GROUP BY h
"""

RECEIPT_STATUS_SQL = f"""
SELECT tx_hash, block_number, 2 AS version, status AS code,
       CASE status WHEN 0 THEN 'Success' WHEN 10 THEN 'Bad instruction'
                   WHEN 12 THEN 'Out-of-gas during EVM execution' WHEN 19 THEN 'No call permission'
                   WHEN 21 THEN 'Precompiled error' WHEN 22 THEN 'Revert instruction'
                   WHEN 26 THEN 'Call address error' WHEN 10000 THEN 'Transaction already known' END AS status_name,
       coalesce(status = 0, false) AS success
FROM ({_RECEIPTS}) r
"""

TRANSACTION_TOTALS_SQL = f"""
SELECT max(block_number) AS block_number, count(*) AS tx_total, count(*) FILTER (WHERE status <> 0) AS failed_total
FROM ({_RECEIPTS}) r
"""

LATEST_BLOCK_SQL = f"""
SELECT number, hash, timestamp_ms, tx_count FROM ({_BLOCKS}) b ORDER BY number DESC NULLS LAST, hash LIMIT 1
"""

HOURLY_COMMIT_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', make_timestamp(timestamp_ms * 1000)) AS hour, count(*) AS blocks,
       count(*) FILTER (WHERE tx_count = 0) AS empty_blocks, sum(tx_count) AS txs, sum(tx_count) / 3600.0 AS tps
FROM ({_BLOCKS}) b WHERE timestamp_ms IS NOT NULL GROUP BY 1
"""

PENDING_TRANSACTIONS_SQL = f"""
SELECT {_h('tx_hash')} AS tx_hash, count(*) AS submits, min(submitted_at) AS first_submitted,
       max(submitted_at) AS last_submitted, arg_min(host, (submitted_at, submit_id)) AS host
FROM tx_submits WHERE {_h('tx_hash')} NOT IN (SELECT tx_hash FROM ({_RECEIPTS}) r)
GROUP BY 1
"""

_CHAIN_ORDER = "(block_number, tx_index, change_id)"

CURRENT_PERMISSIONS_SQL = f"""
SELECT table_name, address, c.block_number AS granted_block, c.change_id
FROM (SELECT table_name, lower(address) AS address,
             arg_max({{'op': op, 'block_number': block_number, 'change_id': change_id}}, {_CHAIN_ORDER}) AS c
      FROM admin_changes
      WHERE kind = 'permission' AND op IN ('grant', 'revoke') AND table_name IS NOT NULL AND address IS NOT NULL
      GROUP BY table_name, lower(address)) t
WHERE c.op = 'grant'
"""

CURRENT_MEMBERSHIP_SQL = f"""
SELECT node_id, CASE c.op WHEN 'add_sealer' THEN 'sealer' ELSE 'observer' END AS role, c.block_number AS since_block
FROM (SELECT lower(node_id) AS node_id, arg_max({{'op': op, 'block_number': block_number}}, {_CHAIN_ORDER}) AS c
      FROM admin_changes
      WHERE kind = 'membership' AND node_id IS NOT NULL AND op IN ('add_sealer', 'add_observer', 'remove')
      GROUP BY lower(node_id)) t
WHERE c.op <> 'remove'
"""

CURRENT_CONFIG_SQL = f"""
SELECT config_key, regexp_replace(c.v, '^\\s+|\\s+$', '', 'g') AS value,
       try_cast(regexp_replace(c.v, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS value_long, c.block_number
FROM (SELECT config_key, arg_max({{'v': config_value, 'block_number': block_number}}, {_CHAIN_ORDER}) AS c
      FROM admin_changes WHERE kind = 'config' AND op = 'set' AND config_key IS NOT NULL GROUP BY config_key) t
"""

KV_LATEST_SQL = """
SELECT table_name, key, w.value, w.block_number, w.tx_index, writes
FROM (SELECT table_name, key,
             arg_max({'value': value, 'block_number': block_number, 'tx_index': tx_index},
                     (block_number, tx_index, value::BLOB)) AS w, count(*) AS writes
      FROM kv_writes GROUP BY table_name, key) t
"""

TABLE_DESCRIBE_SQL = """
SELECT table_name, 'name' AS key_field, ['item_id', 'item_name'] AS value_fields, count(*) AS rows,
       count(DISTINCT name) AS distinct_keys
FROM kv_entries GROUP BY table_name
"""

TABLE_SELECT_SQL = """
SELECT entry_id, table_name, name, item_id, item_name, block_number FROM kv_entries
WHERE table_name = 't_asset' AND name = 'fruit' AND try_cast(item_id AS BIGINT) >= 5000
"""

TABLE_COUNT_SQL = """
SELECT 't_asset' AS table_name, count(*) AS matched FROM kv_entries
WHERE table_name = 't_asset' AND name = 'fruit' AND try_cast(item_id AS BIGINT) >= 5000
"""

TABLE_REMOVE_SQL = """
SELECT entry_id, table_name, name, item_id, item_name, block_number FROM kv_entries
WHERE table_name = 't_asset' AND NOT coalesce(item_name = 'apple', false)
"""

RPC_LATENCY_SQL = r"""
WITH l AS (SELECT DISTINCT ON (host, file_name, line_no) host, file_name, line_no, line FROM client_text_lines
           WHERE file_name LIKE 'stat.log.%'),
t AS (SELECT host,
             regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \w+ - (\d+(?:\.\d+)?)ms,commonrequest:([^:]*):(.*)$', 1) AS n,
             regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \w+ - (\d+(?:\.\d+)?)ms,commonrequest:([^:]*):(.*)$', 2) AS method,
             regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \w+ - (\d+(?:\.\d+)?)ms,commonrequest:([^:]*):(.*)$', 3) AS outcome
      FROM l WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \w+ - (\d+(?:\.\d+)?)ms,commonrequest:([^:]*):(.*)$'))
SELECT host, method, outcome, count(*) AS calls, sum(n::DOUBLE) AS total_ms, sum(n::DOUBLE) / count(*) AS mean_ms
FROM t GROUP BY ALL
"""
