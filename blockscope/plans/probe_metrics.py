"""Dashboard metrics over node probe logs, for every node at once.

Inputs are probe rows: one row per data line of a probe CSV, with ``node``, ``probe``, ``line_no`` (file
position, the meaning of "first" and "last") and the probe's columns as text.  ``node_tx_probes`` holds the
transaction-level probes and ``node_block_probes`` the block-level ones; :mod:`blockscope.sources.probes`
builds the same shape from CSV folders.

Every function here is ``DataFrame -> DataFrame``; the ``*_job`` functions load the tables from a folder.
Each metric keeps ``node`` in every join, group and window key.  Joins pair intervals on their full keys
(never on shortened ids), keep-last is a partial aggregate, and the only windows run over aggregated rows or
under a per-node row limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.functions.columns import (
    parse_time,
    prefix_hex,
    safe_rate,
    seconds,
    seconds_between,
    short_id,
    source_label,
    strip_retries,
)
from blockscope.operators.relational import (
    adaptive_tail_size,
    category_share,
    cdf,
    keep_last,
    page,
)
from blockscope.sources.tables import read_table

TX_PROBES = "node_tx_probes"
BLOCK_PROBES = "node_block_probes"


def probe_rows(probes: DataFrame, name: str) -> DataFrame:
    """Rows of one probe log; the filter reaches the Parquet scan."""
    return probes.where(F.col("probe") == name)


# ---------------------------------------------------------------------------------------------------------
# Transaction delays
# ---------------------------------------------------------------------------------------------------------

def tx_delay(tx_probes: DataFrame) -> DataFrame:
    """Pool entry to commit per node and transaction.

    Every 'tx_delay_start' line pairs with every 'tx_delay_end' line of the same node and hash (case
    ignored; NULL hashes never match), so repeated lines multiply.  Pairs need both times and a delay >= 0.
    Unparseable times are dropped before the shuffle, which the pairing rule allows."""
    starts = (probe_rows(tx_probes, "tx_delay_start")
              .select("node", F.lower("tx_hash").alias("tx_hash"), parse_time("measure_time").alias("start_time"))
              .where(F.col("tx_hash").isNotNull() & F.col("start_time").isNotNull()))
    ends = (probe_rows(tx_probes, "tx_delay_end")
            .select("node", F.lower("tx_hash").alias("tx_hash"), "block_height",
                    parse_time("measure_time").alias("end_time"))
            .where(F.col("tx_hash").isNotNull() & F.col("end_time").isNotNull()))
    return (starts.join(ends, ["node", "tx_hash"], "inner")
            .withColumn("delay_s", seconds_between("start_time", "end_time"))
            .where(F.col("delay_s") >= 0)
            .select("node", "tx_hash", "block_height", "start_time", "end_time", "delay_s"))


def tx_queue_delay(tx_probes: DataFrame) -> DataFrame:
    """Queue entry ('in') to exit ('out') per node and transaction; every in pairs with every out."""
    queue = probe_rows(tx_probes, "tx_queue_delay").select(
        "node", "flag", F.lower("tx_hash").alias("tx_hash"), parse_time("measure_time").alias("t"))
    queue = queue.where(F.col("tx_hash").isNotNull() & F.col("t").isNotNull())
    ins = queue.where(F.col("flag") == "in").select("node", "tx_hash", F.col("t").alias("start_time"))
    outs = queue.where(F.col("flag") == "out").select("node", "tx_hash", F.col("t").alias("end_time"))
    return (ins.join(outs, ["node", "tx_hash"], "inner")
            .withColumn("delay_s", seconds_between("start_time", "end_time"))
            .where(F.col("delay_s") >= 0)
            .select("node", "tx_hash", "start_time", "end_time", "delay_s"))


def tx_delay_cdf(tx_probes: DataFrame, bins: int = 10) -> DataFrame:
    return cdf(tx_delay(tx_probes), "delay_s", bins)


def tx_queue_delay_cdf(tx_probes: DataFrame, bins: int = 10) -> DataFrame:
    return cdf(tx_queue_delay(tx_probes), "delay_s", bins)


def tx_delay_hourly(tx_probes: DataFrame) -> DataFrame:
    """Pairs, mean and maximum delay per node and hour of pool entry."""
    return (tx_delay(tx_probes)
            .withColumn("hour", F.date_trunc("hour", "start_time").cast("timestamp_ntz"))
            .groupBy("node", "hour")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("delay_s").alias("mean_delay_s"),
                 F.max("delay_s").alias("max_delay_s")))


def tx_delay_quantiles_approx(tx_probes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per node (rank error well under 1%).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches after the shuffle, so a node
    with a third of all pairs costs no more memory than any other."""
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (tx_delay(tx_probes).groupBy("node")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("node", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def tx_overview(tx_probes: DataFrame, page_no: int | None = None, per_page: int = 5) -> DataFrame:
    """Short hash, pool entry and exit, and commit height per queue pair and commit line, sorted by entry.

    Negative spans and repeated lines are kept; rows with any NULL output are dropped.  Shortening happens
    after the joins, which use the full hash."""
    queue = probe_rows(tx_probes, "tx_queue_delay").select(
        "node", "flag", "line_no", F.lower("tx_hash").alias("tx_hash"), parse_time("measure_time").alias("t"))
    queue = queue.where(F.col("tx_hash").isNotNull() & F.col("t").isNotNull())
    ins = queue.where(F.col("flag") == "in").select("node", "tx_hash", F.col("line_no").alias("_in_line"),
                                                    F.col("t").alias("pool_in"))
    outs = queue.where(F.col("flag") == "out").select("node", "tx_hash", F.col("t").alias("pool_out"))
    ends = (probe_rows(tx_probes, "tx_delay_end")
            .select("node", F.lower("tx_hash").alias("tx_hash"), "block_height")
            .where(F.col("tx_hash").isNotNull() & F.col("block_height").isNotNull()))
    rows = (ins.join(outs, ["node", "tx_hash"]).join(ends, ["node", "tx_hash"])
            .withColumn("short_hash", short_id("tx_hash")))
    out = page(rows, ["node", "pool_in", "_in_line", "pool_out", "block_height"], page_no, per_page)
    total = [] if page_no is None else ["total_rows"]
    return out.select("node", "tx_hash", "short_hash", "pool_in", "pool_out", "block_height", *total)


# ---------------------------------------------------------------------------------------------------------
# Transaction pool
# ---------------------------------------------------------------------------------------------------------

def _pool(tx_probes: DataFrame) -> DataFrame:
    return probe_rows(tx_probes, "transaction_pool_input_throughput")


def txpool_throughput(tx_probes: DataFrame) -> DataFrame:
    """Rows entering the pool per second over the whole log: n / (time of last line - time of first line)."""
    pool = _pool(tx_probes).select("node", "line_no", parse_time("measure_time").alias("t"))
    return (pool.groupBy("node")
            .agg(F.min_by("t", "line_no").alias("start_time"), F.max_by("t", "line_no").alias("end_time"),
                 F.count(F.lit(1)).alias("tx_count"))
            .withColumn("duration_s", seconds_between("start_time", "end_time"))
            .withColumn("tps", safe_rate("tx_count", "duration_s"))
            .select("node", "start_time", "end_time", "duration_s", "tx_count", "tps"))


def txpool_source_share(tx_probes: DataFrame) -> DataFrame:
    shares = category_share(_pool(tx_probes), source_label("source"), name="source")
    return shares.select("node", "source", "count", "pct")


def txpool_recent_tps(tx_probes: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Live pool TPS per node over the adaptive tail (the last N lines, N from 500 down to 2).

    ``row_number() <= 500`` per node is planned with a partial per-node limit before the shuffle, so each
    task sends at most 500 rows per node however large the node's log is.  ``nodes`` (column ``node``)
    lists the nodes to report; by default every node of the table.  Nodes without rows report 0."""
    pool = _pool(tx_probes).select("node", "line_no", parse_time("measure_time").alias("t"))
    last_first = Window.partitionBy("node").orderBy(F.col("line_no").desc())
    tail = pool.withColumn("_rn", F.row_number().over(last_first)).where(F.col("_rn") <= 500)
    sizes = pool.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).withColumn("tail_rows",
                                                                              adaptive_tail_size("_n"))
    spans = (tail.join(sizes, "node").where(F.col("_rn") <= F.col("tail_rows"))
             .groupBy("node", "tail_rows")
             .agg(F.max(F.when(F.col("_rn") == 1, F.col("t"))).alias("_last"),
                  F.max(F.when(F.col("_rn") == F.col("tail_rows"), F.col("t"))).alias("_first"))
             .withColumn("_span", seconds_between("_first", "_last")))
    if nodes is None:
        nodes = tx_probes.select("node").distinct()
    tps = F.when((F.col("tail_rows") >= 2) & (F.col("_span") > 0),
                 F.round(F.col("tail_rows") / F.col("_span"), 2)).otherwise(F.lit(0.0))
    return (nodes.select("node").distinct().join(spans, "node", "left")
            .select("node", F.coalesce("tail_rows", F.lit(0)).cast("long").alias("tail_rows"),
                    F.coalesce(tps, F.lit(0.0)).alias("tps")))


# ---------------------------------------------------------------------------------------------------------
# Contracts, state database, network
# ---------------------------------------------------------------------------------------------------------

def contract_time_series(tx_probes: DataFrame) -> DataFrame:
    return probe_rows(tx_probes, "contract_time").select(
        "node", "line_no", parse_time("measure_time").alias("start_time"), prefix_hex("tx_hash").alias("tx_hash"),
        prefix_hex("contract_address").alias("contract_address"), seconds("duration").alias("exec_s"))


def contract_type_share(tx_probes: DataFrame) -> DataFrame:
    return category_share(probe_rows(tx_probes, "contract_time"), "type", name="type").select(
        "node", "type", "count", "pct")


def contract_time_cdf(tx_probes: DataFrame, bins: int = 5) -> DataFrame:
    return cdf(contract_time_series(tx_probes), "exec_s", bins)


def db_read_series(tx_probes: DataFrame) -> DataFrame:
    return probe_rows(tx_probes, "db_state_read_rate").select(
        "node", "line_no", parse_time("measure_time").alias("measure_time"),
        prefix_hex("block_hash").alias("block_hash"), "type", seconds("duration").alias("read_s"))


def db_read_share(tx_probes: DataFrame) -> DataFrame:
    return category_share(probe_rows(tx_probes, "db_state_read_rate"), "type", name="type").select(
        "node", "type", "count", "pct")


def db_read_cdf(tx_probes: DataFrame, bins: int = 3) -> DataFrame:
    return cdf(db_read_series(tx_probes), "read_s", bins)


def peer_message_series(tx_probes: DataFrame) -> DataFrame:
    """Received and Sent sizes of P2P and Channel messages; each size keeps its own time.  No sums."""
    return (probe_rows(tx_probes, "peer_message_throughput")
            .where(F.col("action_type").isin("Received", "Sent") & F.col("message_type").isin("P2P", "Channel"))
            .select("node", "line_no", "action_type", "message_type",
                    parse_time("measure_time").alias("measure_time"), "message_size"))


def p2p_latency(tx_probes: DataFrame, timeout: float = 3.0) -> DataFrame:
    """Mean P2P latency per node and receiving peer after removing whole retransmission timeouts.

    The mean covers every sender of the peer; ``sender`` names the sender of the peer's first line."""
    rows = (probe_rows(tx_probes, "net_p2p_transmission_latency")
            .select("node", "line_no", "send_id", F.lower("receive_id").alias("receive_id"),
                    seconds("duration").alias("_d"))
            .where(F.col("_d").isNotNull() & F.col("receive_id").isNotNull()))
    return (rows.groupBy("node", "receive_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(strip_retries("_d", timeout)).alias("avg_s"),
                 F.min_by("send_id", "line_no").alias("_first_sender"))
            .select("node", "receive_id", short_id("_first_sender").alias("sender"),
                    short_id("receive_id").alias("receiver"), "n", "avg_s"))


# ---------------------------------------------------------------------------------------------------------
# Blocks
# ---------------------------------------------------------------------------------------------------------

def _last_commit_pair(block_probes: DataFrame) -> DataFrame:
    """Last start and last end line per node and height (file order), paired; times parsed after keep-last,
    so an unparseable last attempt drops the height rather than falling back to an earlier one."""
    starts = keep_last(probe_rows(block_probes, "block_commit_duration_start"), ["node", "block_height"],
                       "line_no", ["measure_time"]).withColumnRenamed("measure_time", "_start_text")
    ends = keep_last(probe_rows(block_probes, "block_commit_duration_end"), ["node", "block_height"],
                     "line_no", ["measure_time", "block_hash", "block_txsroot", "block_tx_count"]
                     ).withColumnRenamed("measure_time", "_end_text")
    return (starts.join(ends, ["node", "block_height"], "inner")
            .withColumn("start_time", parse_time("_start_text"))
            .withColumn("end_time", parse_time("_end_text")))


def block_commit_duration(block_probes: DataFrame) -> DataFrame:
    pairs = _last_commit_pair(block_probes).withColumn("duration_s", seconds_between("start_time", "end_time"))
    return pairs.where(F.col("duration_s") >= 0).select(
        "node", "block_height", prefix_hex("block_hash").alias("block_hash"),
        prefix_hex("block_txsroot").alias("block_txsroot"), "block_tx_count", "duration_s")


def block_tps(block_probes: DataFrame) -> DataFrame:
    """Transactions per second from packing to commit, paired on the transactions root.

    No deduplication: equal roots (empty blocks share one) multiply, as the metric is defined.  Adaptive
    execution splits a hot root's partition across tasks."""
    packed = (probe_rows(block_probes, "tx_in_block_tps")
              .select("node", F.lower("block_txsroot").alias("_root"), "block_height", "block_tx_count",
                      parse_time("measure_time").alias("_packed"))
              .where(F.col("_root").isNotNull() & F.col("_packed").isNotNull()))
    commits = (probe_rows(block_probes, "block_commit_duration_end")
               .select("node", F.lower("block_txsroot").alias("_root"), parse_time("measure_time").alias("_done"))
               .where(F.col("_root").isNotNull() & F.col("_done").isNotNull()))
    return (packed.join(commits, ["node", "_root"], "inner")
            .withColumn("duration_s", seconds_between("_packed", "_done"))
            .where(F.col("duration_s") >= 0)
            .withColumn("tps", safe_rate("block_tx_count", "duration_s"))
            .select("node", "block_height", "block_tx_count", "duration_s", "tps"))


def block_conflict_rate(block_probes: DataFrame) -> DataFrame:
    """Per node and height: conflict analysis span, transactions, conflicts (clamped) and their share."""
    rows = probe_rows(block_probes, "block_tx_conflict_rate").withColumn("_t", parse_time("measure_time"))
    return (rows.groupBy("node", "block_height")
            .agg(F.min("_t").alias("_t0"), F.max("_t").alias("_t1"), F.max("block_tx_count").alias("block_tx_count"),
                 F.max("conflict_count").alias("_c"))
            .withColumn("dag_s", seconds_between("_t0", "_t1"))
            .withColumn("conflicts", F.least("_c", "block_tx_count"))
            .withColumn("rate", safe_rate("conflicts", "block_tx_count"))
            .select("node", "block_height", "dag_s", "block_tx_count", "conflicts", "rate"))


def block_validation_efficiency(block_probes: DataFrame) -> DataFrame:
    rows = (probe_rows(block_probes, "block_validation_efficiency")
            .withColumn("duration_s", seconds_between(parse_time("measure_time"), parse_time("end_time")))
            .where(F.col("duration_s") >= 0))
    return rows.select("node", "block_height", "block_tx_count", "duration_s",
                       safe_rate("block_tx_count", "duration_s").alias("tx_per_s"))


def block_overview(block_probes: DataFrame, page_no: int | None = None, per_page: int = 5) -> DataFrame:
    """Height, short hash, count, packed, validation start and end, and commit time per validation line."""
    pairs = _last_commit_pair(block_probes).select("node", "block_height", "block_hash",
                                                   F.col("start_time").alias("packed"),
                                                   F.col("end_time").alias("committed"))
    validation = probe_rows(block_probes, "block_validation_efficiency").select(
        "node", "block_height", "block_tx_count", F.col("line_no").alias("_vline"),
        parse_time("measure_time").alias("validation_start"), parse_time("end_time").alias("validation_end"))
    cols = ["node", "block_height", "short_hash", "block_tx_count", "packed", "validation_start",
            "validation_end", "committed"]
    rows = (pairs.join(validation, ["node", "block_height"], "inner")
            .withColumn("short_hash", short_id("block_hash"))
            .na.drop("any", subset=cols))
    total = [] if page_no is None else ["total_rows"]
    return page(rows, ["node", "block_height", "_vline"], page_no, per_page).select(*cols, *total)


def db_write_series(block_probes: DataFrame) -> DataFrame:
    return probe_rows(block_probes, "db_state_write_rate").select(
        "node", "line_no", "block_height", prefix_hex("block_hash").alias("block_hash"),
        seconds("duration").alias("write_s"))


def db_write_mean(block_probes: DataFrame) -> DataFrame:
    return (db_write_series(block_probes).groupBy("node")
            .agg(F.count("write_s").alias("n"), F.avg("write_s").alias("mean_write_s"),
                 F.min("write_s").alias("min_write_s"), F.max("write_s").alias("max_write_s")))


def pbft_cost_series(block_probes: DataFrame) -> DataFrame:
    return probe_rows(block_probes, "consensus_pbft_cost").select(
        "node", "line_no", "block_height", "type", seconds("duration").alias("cost_s"))


def pbft_type_share(block_probes: DataFrame) -> DataFrame:
    return category_share(probe_rows(block_probes, "consensus_pbft_cost"), "type", name="type").select(
        "node", "type", "count", "pct")


def raft_cost_series(block_probes: DataFrame) -> DataFrame:
    return probe_rows(block_probes, "consensus_raft_cost").select(
        "node", "line_no", "block_height", seconds("duration").alias("cost_s"))


def slow_blocks_top_k(block_probes: DataFrame, k: int = 20) -> DataFrame:
    """The k slowest block commits over all nodes (a top-k sort: each task keeps only its best k)."""
    top = (block_commit_duration(block_probes)
           .orderBy(F.col("duration_s").desc(), F.col("block_height").asc(), F.col("node").asc()).limit(k))
    order = Window.orderBy(F.col("duration_s").desc(), F.col("block_height").asc(), F.col("node").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "node", "block_height",
                      "block_tx_count", "duration_s")


def value_cdf(df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ("node",)) -> DataFrame:
    """Cumulative distribution of any numeric series column (see :func:`blockscope.operators.relational.cdf`)."""
    return cdf(df, value, bins, by)


def block_tx_count_cdf(block_probes: DataFrame, bins: int = 10) -> DataFrame:
    """Default series of :func:`value_cdf`: transactions per committed block, from the commit-end log."""
    return cdf(probe_rows(block_probes, "block_commit_duration_end"), "block_tx_count", bins)


# ---------------------------------------------------------------------------------------------------------
# Cross-metric summaries
# ---------------------------------------------------------------------------------------------------------

def series_value_range(tx_probes: DataFrame, block_probes: DataFrame) -> DataFrame:
    """Per node and metric series, the numeric minimum and maximum shown beside every chart."""
    parts = [
        ("db_write_series", db_write_series(block_probes), "write_s"),
        ("db_read_series", db_read_series(tx_probes), "read_s"),
        ("pbft_cost_series", pbft_cost_series(block_probes), "cost_s"),
        ("raft_cost_series", raft_cost_series(block_probes), "cost_s"),
        ("contract_time_series", contract_time_series(tx_probes), "exec_s"),
        ("tx_delay", tx_delay(tx_probes), "delay_s"),
        ("tx_queue_delay", tx_queue_delay(tx_probes), "delay_s"),
        ("peer_message_series", peer_message_series(tx_probes), "message_size"),
        ("block_commit_duration", block_commit_duration(block_probes), "duration_s"),
    ]
    values = None
    for name, df, column in parts:
        part = df.select("node", F.lit(name).alias("series"), F.col(column).cast("double").alias("v"))
        values = part if values is None else values.unionByName(part)
    return (values.where(F.col("v").isNotNull()).groupBy("node", "series")
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("min_value"), F.max("v").alias("max_value")))


def node_latency_ranking(tx_probes: DataFrame, block_probes: DataFrame) -> DataFrame:
    """Nodes ranked by mean pool-to-commit delay, with mean queue delay and mean commit duration.

    The dense rank runs over one row per node."""
    nodes = tx_probes.select("node").union(block_probes.select("node")).distinct()
    delay = tx_delay(tx_probes).groupBy("node").agg(F.count(F.lit(1)).alias("tx_pairs"),
                                                    F.avg("delay_s").alias("mean_tx_delay_s"))
    queue = tx_queue_delay(tx_probes).groupBy("node").agg(F.avg("delay_s").alias("mean_queue_delay_s"))
    commit = block_commit_duration(block_probes).groupBy("node").agg(F.count(F.lit(1)).alias("blocks"),
                                                                     F.avg("duration_s").alias("mean_commit_s"))
    joined = nodes.join(delay, "node", "left").join(queue, "node", "left").join(commit, "node", "left")
    rank = F.when(F.col("mean_tx_delay_s").isNotNull(),
                  F.dense_rank().over(Window.orderBy(F.col("mean_tx_delay_s").desc_nulls_last())))
    return joined.select("node", F.coalesce("tx_pairs", F.lit(0)).alias("tx_pairs"), "mean_tx_delay_s",
                         "mean_queue_delay_s", F.coalesce("blocks", F.lit(0)).alias("blocks"), "mean_commit_s",
                         rank.cast("int").alias("rank"))


def node_labels(tx_probes: DataFrame, block_probes: DataFrame) -> DataFrame:
    """Distinct nodes of both probe tables with labels 'node0', 'node1', ... in ascending node order.

    The numbering window runs over the distinct node list only."""
    nodes = tx_probes.select("node").union(block_probes.select("node")).distinct().where(F.col("node").isNotNull())
    pos = F.row_number().over(Window.orderBy("node")) - 1
    return nodes.select("node", F.concat(F.lit("node"), pos.cast("string")).alias("label"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("node_count"))


def node_performance_report(tx_probes: DataFrame, block_probes: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard series, distribution and share for all nodes, by result name."""
    return {
        "peer_message_series": peer_message_series(tx_probes),
        "p2p_latency": p2p_latency(tx_probes),
        "db_write_series": db_write_series(block_probes),
        "db_write_mean": db_write_mean(block_probes),
        "db_read_series": db_read_series(tx_probes),
        "db_read_share": db_read_share(tx_probes),
        "db_read_cdf": db_read_cdf(tx_probes),
        "pbft_cost_series": pbft_cost_series(block_probes),
        "pbft_type_share": pbft_type_share(block_probes),
        "raft_cost_series": raft_cost_series(block_probes),
        "contract_time_series": contract_time_series(tx_probes),
        "contract_type_share": contract_type_share(tx_probes),
        "contract_time_cdf": contract_time_cdf(tx_probes),
        "tx_delay": tx_delay(tx_probes),
        "tx_delay_cdf": tx_delay_cdf(tx_probes),
        "tx_queue_delay": tx_queue_delay(tx_probes),
        "tx_queue_delay_cdf": tx_queue_delay_cdf(tx_probes),
        "txpool_throughput": txpool_throughput(tx_probes),
        "txpool_source_share": txpool_source_share(tx_probes),
        "txpool_recent_tps": txpool_recent_tps(tx_probes),
        "block_commit_duration": block_commit_duration(block_probes),
        "block_tps": block_tps(block_probes),
        "block_conflict_rate": block_conflict_rate(block_probes),
        "block_validation_efficiency": block_validation_efficiency(block_probes),
        "series_value_range": series_value_range(tx_probes, block_probes),
    }


# ---------------------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------------------

def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TX_PROBES)


def _blk(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BLOCK_PROBES)


def tx_delay_job(spark, folder): return tx_delay(_tx(spark, folder))
def tx_delay_cdf_job(spark, folder): return tx_delay_cdf(_tx(spark, folder))
def tx_queue_delay_job(spark, folder): return tx_queue_delay(_tx(spark, folder))
def tx_queue_delay_cdf_job(spark, folder): return tx_queue_delay_cdf(_tx(spark, folder))
def tx_delay_hourly_job(spark, folder): return tx_delay_hourly(_tx(spark, folder))
def tx_delay_quantiles_approx_job(spark, folder): return tx_delay_quantiles_approx(_tx(spark, folder))
def tx_overview_job(spark, folder): return tx_overview(_tx(spark, folder))
def txpool_throughput_job(spark, folder): return txpool_throughput(_tx(spark, folder))
def txpool_source_share_job(spark, folder): return txpool_source_share(_tx(spark, folder))
def txpool_recent_tps_job(spark, folder): return txpool_recent_tps(_tx(spark, folder))
def contract_time_series_job(spark, folder): return contract_time_series(_tx(spark, folder))
def contract_type_share_job(spark, folder): return contract_type_share(_tx(spark, folder))
def contract_time_cdf_job(spark, folder): return contract_time_cdf(_tx(spark, folder))
def db_read_series_job(spark, folder): return db_read_series(_tx(spark, folder))
def db_read_share_job(spark, folder): return db_read_share(_tx(spark, folder))
def db_read_cdf_job(spark, folder): return db_read_cdf(_tx(spark, folder))
def peer_message_series_job(spark, folder): return peer_message_series(_tx(spark, folder))
def p2p_latency_job(spark, folder): return p2p_latency(_tx(spark, folder))
def block_commit_duration_job(spark, folder): return block_commit_duration(_blk(spark, folder))
def block_tps_job(spark, folder): return block_tps(_blk(spark, folder))
def block_conflict_rate_job(spark, folder): return block_conflict_rate(_blk(spark, folder))
def block_validation_efficiency_job(spark, folder): return block_validation_efficiency(_blk(spark, folder))
def block_overview_job(spark, folder): return block_overview(_blk(spark, folder))
def db_write_series_job(spark, folder): return db_write_series(_blk(spark, folder))
def db_write_mean_job(spark, folder): return db_write_mean(_blk(spark, folder))
def pbft_cost_series_job(spark, folder): return pbft_cost_series(_blk(spark, folder))
def pbft_type_share_job(spark, folder): return pbft_type_share(_blk(spark, folder))
def raft_cost_series_job(spark, folder): return raft_cost_series(_blk(spark, folder))
def slow_blocks_top_k_job(spark, folder): return slow_blocks_top_k(_blk(spark, folder))
def value_cdf_job(spark, folder): return block_tx_count_cdf(_blk(spark, folder))
def series_value_range_job(spark, folder): return series_value_range(_tx(spark, folder), _blk(spark, folder))
def node_latency_ranking_job(spark, folder): return node_latency_ranking(_tx(spark, folder), _blk(spark, folder))
