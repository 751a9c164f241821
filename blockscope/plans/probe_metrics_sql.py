"""Reference SQL (DuckDB dialect) for the probe metrics, over views named as the tables.

Each constant states in plain SQL what the matching function of :mod:`blockscope.plans.probe_metrics`
returns; the tests run both and compare.  Time text is parsed with the same pattern guard as the Spark code,
and delays are differences of integer microseconds.
"""

from __future__ import annotations

_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _t(c: str) -> str:
    """SQL for a parsed probe time (NULL for any other text)."""
    return f"(CASE WHEN regexp_matches({c}, '{_TIME_RE}') THEN try_cast({c} AS TIMESTAMP) END)"


def _secs(c: str) -> str:
    return f"try_cast(regexp_replace({c}, 's$', '') AS DOUBLE)"


def _diff(a: str, b: str) -> str:
    """Seconds from a to b."""
    return f"((epoch_us({b}) - epoch_us({a})) / 1000000.0)"


def _short(c: str) -> str:
    return f"('0x' || substr(lower({c}), 1, 8) || '...')"


def cdf_sql(values: str, bins: int) -> str:
    """Equal-width right-closed CDF over a CTE body ``values`` yielding (node, x)."""
    return f"""
WITH v AS (SELECT node, CAST(x AS DOUBLE) AS x FROM ({values}) q
           WHERE x IS NOT NULL AND NOT isnan(CAST(x AS DOUBLE)) AND x >= 0),
st AS (SELECT node, min(x) AS lo0, max(x) AS hi0, count(*) AS total FROM v GROUP BY node),
st2 AS (SELECT *,
          CASE WHEN lo0 = hi0 THEN CASE WHEN lo0 = 0 THEN -0.001 ELSE lo0 - 0.001 * abs(lo0) END ELSE lo0 END AS lo,
          CASE WHEN lo0 = hi0 THEN CASE WHEN hi0 = 0 THEN 0.001 ELSE hi0 + 0.001 * abs(hi0) END ELSE hi0 END AS hi
        FROM st),
st3 AS (SELECT *, (hi - lo) / {bins} AS w FROM st2),
b AS (SELECT v.node, 1 + len(list_filter(range(1, {bins}), lambda i: st3.lo + i * st3.w < v.x)) AS bin
      FROM v JOIN st3 ON v.node = st3.node),
c AS (SELECT node, bin, count(*) AS cnt FROM b GROUP BY node, bin),
g AS (SELECT st3.node, CAST(r.bin AS INTEGER) AS bin, st3.lo, st3.w, st3.total
      FROM st3 CROSS JOIN range(1, {bins} + 1) r(bin)),
f AS (SELECT g.node, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
             coalesce(c.cnt, 0) AS count, g.total
      FROM g LEFT JOIN c ON g.node = c.node AND g.bin = c.bin)
SELECT node, 0 AS bin, 0.0::DOUBLE AS lower, lo0 AS upper, 0 AS count, 0.0::DOUBLE AS cum_pct FROM st
UNION ALL
SELECT node, bin, lower, upper, count,
       100.0::DOUBLE * sum(count) OVER (PARTITION BY node ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / total AS cum_pct
FROM f
"""


def _share_sql(table: str, probe: str, category: str) -> str:
    return f"""
WITH c AS (SELECT node, {category}, count(*) AS count FROM {table}
           WHERE probe = '{probe}' AND {category} IS NOT NULL GROUP BY ALL)
SELECT node, {category}, count, 100.0::DOUBLE * count / sum(count) OVER (PARTITION BY node) AS pct FROM c
"""


_TX_DELAY_BODY = f"""
SELECT s.node, s.h AS tx_hash, e.block_height, s.st AS start_time, e.et AS end_time,
       {_diff('s.st', 'e.et')} AS delay_s
FROM (SELECT node, lower(tx_hash) AS h, {_t('measure_time')} AS st FROM node_tx_probes
      WHERE probe = 'tx_delay_start') s
JOIN (SELECT node, lower(tx_hash) AS h, block_height, {_t('measure_time')} AS et FROM node_tx_probes
      WHERE probe = 'tx_delay_end') e
  ON s.node = e.node AND s.h = e.h
WHERE s.st IS NOT NULL AND e.et IS NOT NULL AND epoch_us(e.et) >= epoch_us(s.st)
"""

_TX_QUEUE_BODY = f"""
SELECT i.node, i.h AS tx_hash, i.t AS start_time, o.t AS end_time, {_diff('i.t', 'o.t')} AS delay_s
FROM (SELECT node, lower(tx_hash) AS h, {_t('measure_time')} AS t FROM node_tx_probes
      WHERE probe = 'tx_queue_delay' AND flag = 'in') i
JOIN (SELECT node, lower(tx_hash) AS h, {_t('measure_time')} AS t FROM node_tx_probes
      WHERE probe = 'tx_queue_delay' AND flag = 'out') o
  ON i.node = o.node AND i.h = o.h
WHERE i.t IS NOT NULL AND o.t IS NOT NULL AND epoch_us(o.t) >= epoch_us(i.t)
"""

_LAST_PAIR_BODY = f"""
SELECT s.node, s.block_height, {_t('s.mt')} AS st, {_t('e.mt')} AS et, e.bh, e.br, e.bc
FROM (SELECT node, block_height, arg_max_null(measure_time, line_no) AS mt FROM node_block_probes
      WHERE probe = 'block_commit_duration_start' AND block_height IS NOT NULL GROUP BY node, block_height) s
JOIN (SELECT node, block_height, arg_max_null(measure_time, line_no) AS mt,
             arg_max_null(block_hash, line_no) AS bh, arg_max_null(block_txsroot, line_no) AS br,
             arg_max_null(block_tx_count, line_no) AS bc
      FROM node_block_probes WHERE probe = 'block_commit_duration_end' AND block_height IS NOT NULL
      GROUP BY node, block_height) e
  ON s.node = e.node AND s.block_height = e.block_height
"""

_BLOCK_COMMIT_BODY = f"""
SELECT node, block_height, '0x' || lower(bh) AS block_hash, '0x' || lower(br) AS block_txsroot,
       bc AS block_tx_count, {_diff('st', 'et')} AS duration_s
FROM ({_LAST_PAIR_BODY}) p
WHERE st IS NOT NULL AND et IS NOT NULL AND epoch_us(et) >= epoch_us(st)
"""

TX_DELAY_SQL = _TX_DELAY_BODY
TX_QUEUE_DELAY_SQL = _TX_QUEUE_BODY
TX_DELAY_CDF_SQL = cdf_sql(f"SELECT node, delay_s AS x FROM ({_TX_DELAY_BODY}) d", 10)
TX_QUEUE_DELAY_CDF_SQL = cdf_sql(f"SELECT node, delay_s AS x FROM ({_TX_QUEUE_BODY}) d", 10)

TX_DELAY_HOURLY_SQL = f"""
SELECT node, date_trunc('hour', start_time) AS hour, count(*) AS pairs, avg(delay_s) AS mean_delay_s,
       max(delay_s) AS max_delay_s
FROM ({_TX_DELAY_BODY}) d GROUP BY ALL
"""

TX_OVERVIEW_SQL = f"""
SELECT i.node, i.h AS tx_hash, {_short('i.h')} AS short_hash, i.t AS pool_in, o.t AS pool_out, e.block_height
FROM (SELECT node, lower(tx_hash) AS h, line_no, {_t('measure_time')} AS t FROM node_tx_probes
      WHERE probe = 'tx_queue_delay' AND flag = 'in') i
JOIN (SELECT node, lower(tx_hash) AS h, {_t('measure_time')} AS t FROM node_tx_probes
      WHERE probe = 'tx_queue_delay' AND flag = 'out') o ON i.node = o.node AND i.h = o.h
JOIN (SELECT node, lower(tx_hash) AS h, block_height FROM node_tx_probes WHERE probe = 'tx_delay_end') e
  ON i.node = e.node AND i.h = e.h
WHERE i.t IS NOT NULL AND o.t IS NOT NULL AND e.block_height IS NOT NULL
ORDER BY i.node, i.t, i.line_no
"""

TXPOOL_THROUGHPUT_SQL = f"""
WITH a AS (SELECT node, {_t('arg_min_null(measure_time, line_no)')} AS start_time,
                  {_t('arg_max_null(measure_time, line_no)')} AS end_time, count(*) AS tx_count
           FROM node_tx_probes WHERE probe = 'transaction_pool_input_throughput' GROUP BY node)
SELECT node, start_time, end_time, {_diff('start_time', 'end_time')} AS duration_s, tx_count,
       CASE WHEN epoch_us(end_time) <> epoch_us(start_time)
            THEN tx_count / {_diff('start_time', 'end_time')} END AS tps
FROM a
"""

TXPOOL_SOURCE_SHARE_SQL = """
WITH c AS (SELECT node, CASE WHEN source = 1 THEN 'local' WHEN source = 2 THEN 'rpc' ELSE CAST(source AS VARCHAR) END
                  AS source, count(*) AS count
           FROM node_tx_probes WHERE probe = 'transaction_pool_input_throughput' AND source IS NOT NULL GROUP BY ALL)
SELECT node, source, count, 100.0::DOUBLE * count / sum(count) OVER (PARTITION BY node) AS pct FROM c
"""

TXPOOL_RECENT_TPS_SQL = f"""
WITH p AS (SELECT node, {_t('measure_time')} AS t,
                  row_number() OVER (PARTITION BY node ORDER BY line_no DESC) AS rn,
                  count(*) OVER (PARTITION BY node) AS n
           FROM node_tx_probes WHERE probe = 'transaction_pool_input_throughput'),
s AS (SELECT DISTINCT node, CASE WHEN n >= 500 THEN 500 WHEN n >= 200 THEN 200 WHEN n >= 100 THEN 100
                                 WHEN n >= 50 THEN 50 WHEN n >= 10 THEN 10 WHEN n >= 5 THEN 5
                                 WHEN n >= 2 THEN 2 ELSE 0 END AS tail_rows FROM p),
sp AS (SELECT p.node, s.tail_rows, max(CASE WHEN rn = 1 THEN t END) AS last_t,
              max(CASE WHEN rn = s.tail_rows THEN t END) AS first_t
       FROM p JOIN s ON p.node = s.node GROUP BY p.node, s.tail_rows),
nodes AS (SELECT DISTINCT node FROM node_tx_probes)
SELECT nodes.node, coalesce(sp.tail_rows, 0) AS tail_rows,
       CASE WHEN sp.tail_rows >= 2 AND epoch_us(last_t) > epoch_us(first_t)
            THEN round(sp.tail_rows / {_diff('first_t', 'last_t')}, 2) ELSE 0.0 END AS tps
FROM nodes LEFT JOIN sp ON nodes.node = sp.node
"""

CONTRACT_TIME_SERIES_SQL = f"""
SELECT node, line_no, {_t('measure_time')} AS start_time, '0x' || lower(tx_hash) AS tx_hash,
       '0x' || lower(contract_address) AS contract_address, {_secs('duration')} AS exec_s
FROM node_tx_probes WHERE probe = 'contract_time'
"""
CONTRACT_TYPE_SHARE_SQL = _share_sql("node_tx_probes", "contract_time", "type")
CONTRACT_TIME_CDF_SQL = cdf_sql(f"SELECT node, exec_s AS x FROM ({CONTRACT_TIME_SERIES_SQL}) d", 5)

DB_READ_SERIES_SQL = f"""
SELECT node, line_no, {_t('measure_time')} AS measure_time, '0x' || lower(block_hash) AS block_hash, type,
       {_secs('duration')} AS read_s
FROM node_tx_probes WHERE probe = 'db_state_read_rate'
"""
DB_READ_SHARE_SQL = _share_sql("node_tx_probes", "db_state_read_rate", "type")
DB_READ_CDF_SQL = cdf_sql(f"SELECT node, read_s AS x FROM ({DB_READ_SERIES_SQL}) d", 3)

PEER_MESSAGE_SERIES_SQL = f"""
SELECT node, line_no, action_type, message_type, {_t('measure_time')} AS measure_time, message_size
FROM node_tx_probes
WHERE probe = 'peer_message_throughput' AND action_type IN ('Received', 'Sent') AND message_type IN ('P2P', 'Channel')
"""

P2P_LATENCY_SQL = f"""
WITH r AS (SELECT node, line_no, send_id, lower(receive_id) AS receive_id, {_secs('duration')} AS d
           FROM node_tx_probes WHERE probe = 'net_p2p_transmission_latency'),
a AS (SELECT node, receive_id, count(*) AS n,
             avg(CASE WHEN d % 3.0 < 0 THEN (d % 3.0 + 3.0) % 3.0 ELSE d % 3.0 END) AS avg_s,
             arg_min_null(send_id, line_no) AS first_sender
      FROM r WHERE d IS NOT NULL AND receive_id IS NOT NULL GROUP BY node, receive_id)
SELECT node, receive_id, {_short('first_sender')} AS sender, {_short('receive_id')} AS receiver, n, avg_s FROM a
"""

BLOCK_COMMIT_DURATION_SQL = _BLOCK_COMMIT_BODY

BLOCK_TPS_SQL = f"""
WITH pk AS (SELECT node, lower(block_txsroot) AS r, block_height, block_tx_count, {_t('measure_time')} AS t
            FROM node_block_probes WHERE probe = 'tx_in_block_tps'),
cm AS (SELECT node, lower(block_txsroot) AS r, {_t('measure_time')} AS t
       FROM node_block_probes WHERE probe = 'block_commit_duration_end')
SELECT pk.node, pk.block_height, pk.block_tx_count, {_diff('pk.t', 'cm.t')} AS duration_s,
       CASE WHEN epoch_us(cm.t) <> epoch_us(pk.t) THEN pk.block_tx_count / {_diff('pk.t', 'cm.t')} END AS tps
FROM pk JOIN cm ON pk.node = cm.node AND pk.r = cm.r
WHERE pk.t IS NOT NULL AND cm.t IS NOT NULL AND epoch_us(cm.t) >= epoch_us(pk.t)
"""

BLOCK_CONFLICT_RATE_SQL = f"""
WITH g AS (SELECT node, block_height, min({_t('measure_time')}) AS t0, max({_t('measure_time')}) AS t1,
                  max(block_tx_count) AS block_tx_count, max(conflict_count) AS c
           FROM node_block_probes WHERE probe = 'block_tx_conflict_rate' GROUP BY node, block_height)
SELECT node, block_height, {_diff('t0', 't1')} AS dag_s, block_tx_count, least(c, block_tx_count) AS conflicts,
       CASE WHEN block_tx_count <> 0 THEN least(c, block_tx_count) / block_tx_count::DOUBLE END AS rate
FROM g
"""

BLOCK_VALIDATION_EFFICIENCY_SQL = f"""
WITH v AS (SELECT node, block_height, block_tx_count, {_t('measure_time')} AS s, {_t('end_time')} AS e
           FROM node_block_probes WHERE probe = 'block_validation_efficiency')
SELECT node, block_height, block_tx_count, {_diff('s', 'e')} AS duration_s,
       CASE WHEN epoch_us(e) <> epoch_us(s) THEN block_tx_count / {_diff('s', 'e')} END AS tx_per_s
FROM v WHERE s IS NOT NULL AND e IS NOT NULL AND epoch_us(e) >= epoch_us(s)
"""

BLOCK_OVERVIEW_SQL = f"""
WITH p AS ({_LAST_PAIR_BODY}),
v AS (SELECT node, block_height, block_tx_count, line_no, {_t('measure_time')} AS vs, {_t('end_time')} AS ve
      FROM node_block_probes WHERE probe = 'block_validation_efficiency')
SELECT p.node, p.block_height, {_short('p.bh')} AS short_hash, v.block_tx_count, p.st AS packed,
       v.vs AS validation_start, v.ve AS validation_end, p.et AS committed
FROM p JOIN v ON p.node = v.node AND p.block_height = v.block_height
WHERE p.bh IS NOT NULL AND v.block_tx_count IS NOT NULL AND p.st IS NOT NULL AND v.vs IS NOT NULL
  AND v.ve IS NOT NULL AND p.et IS NOT NULL
ORDER BY p.node, p.block_height, v.line_no
"""

DB_WRITE_SERIES_SQL = f"""
SELECT node, line_no, block_height, '0x' || lower(block_hash) AS block_hash, {_secs('duration')} AS write_s
FROM node_block_probes WHERE probe = 'db_state_write_rate'
"""

DB_WRITE_MEAN_SQL = f"""
SELECT node, count(write_s) AS n, avg(write_s) AS mean_write_s, min(write_s) AS min_write_s,
       max(write_s) AS max_write_s
FROM ({DB_WRITE_SERIES_SQL}) w GROUP BY node
"""

PBFT_COST_SERIES_SQL = f"""
SELECT node, line_no, block_height, type, {_secs('duration')} AS cost_s
FROM node_block_probes WHERE probe = 'consensus_pbft_cost'
"""
PBFT_TYPE_SHARE_SQL = _share_sql("node_block_probes", "consensus_pbft_cost", "type")

RAFT_COST_SERIES_SQL = f"""
SELECT node, line_no, block_height, {_secs('duration')} AS cost_s
FROM node_block_probes WHERE probe = 'consensus_raft_cost'
"""

SLOW_BLOCKS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY duration_s DESC, block_height, node) AS INTEGER) AS rank, node,
       block_height, block_tx_count, duration_s
FROM ({_BLOCK_COMMIT_BODY}) b
ORDER BY duration_s DESC, block_height, node LIMIT 20
"""

VALUE_CDF_SQL = cdf_sql("SELECT node, block_tx_count AS x FROM node_block_probes "
                        "WHERE probe = 'block_commit_duration_end'", 10)

SERIES_VALUE_RANGE_SQL = f"""
WITH v AS (
  SELECT node, 'db_write_series' AS series, write_s AS v FROM ({DB_WRITE_SERIES_SQL}) a
  UNION ALL SELECT node, 'db_read_series', read_s FROM ({DB_READ_SERIES_SQL}) b
  UNION ALL SELECT node, 'pbft_cost_series', cost_s FROM ({PBFT_COST_SERIES_SQL}) c
  UNION ALL SELECT node, 'raft_cost_series', cost_s FROM ({RAFT_COST_SERIES_SQL}) d
  UNION ALL SELECT node, 'contract_time_series', exec_s FROM ({CONTRACT_TIME_SERIES_SQL}) e
  UNION ALL SELECT node, 'tx_delay', delay_s FROM ({_TX_DELAY_BODY}) f
  UNION ALL SELECT node, 'tx_queue_delay', delay_s FROM ({_TX_QUEUE_BODY}) g
  UNION ALL SELECT node, 'peer_message_series', CAST(message_size AS DOUBLE) FROM ({PEER_MESSAGE_SERIES_SQL}) h
  UNION ALL SELECT node, 'block_commit_duration', duration_s FROM ({_BLOCK_COMMIT_BODY}) i)
SELECT node, series, count(v) AS n, min(v) AS min_value, max(v) AS max_value FROM v
WHERE v IS NOT NULL GROUP BY node, series
"""

NODE_LATENCY_RANKING_SQL = f"""
WITH nodes AS (SELECT node FROM node_tx_probes UNION SELECT node FROM node_block_probes),
d AS (SELECT node, count(*) AS tx_pairs, avg(delay_s) AS m FROM ({_TX_DELAY_BODY}) x GROUP BY node),
q AS (SELECT node, avg(delay_s) AS m FROM ({_TX_QUEUE_BODY}) y GROUP BY node),
c AS (SELECT node, count(*) AS blocks, avg(duration_s) AS m FROM ({_BLOCK_COMMIT_BODY}) z GROUP BY node)
SELECT nodes.node, coalesce(d.tx_pairs, 0) AS tx_pairs, d.m AS mean_tx_delay_s, q.m AS mean_queue_delay_s,
       coalesce(c.blocks, 0) AS blocks, c.m AS mean_commit_s,
       CASE WHEN d.m IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY d.m DESC NULLS LAST) AS INTEGER) END AS rank
FROM nodes LEFT JOIN d ON nodes.node = d.node LEFT JOIN q ON nodes.node = q.node LEFT JOIN c ON nodes.node = c.node
"""
