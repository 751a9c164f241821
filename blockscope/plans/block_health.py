"""Blocks compared over all nodes: whether the nodes agree, where a block's time goes, and what a changed setting did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.functions.columns import norm_hex, parse_time, seconds, seconds_between
from blockscope.operators.relational import keep_last
from blockscope.plans.probe_metrics import BLOCK_PROBES, block_commit_duration, block_conflict_rate, probe_rows
from blockscope.plans.registries import config_settings
from blockscope.sources import ledger
from blockscope.sources.tables import read_table

#: Block heights per range when periods of blocks are matched with heights.
HEIGHTS_PER_RANGE = 10_000


def block_agreement(block_probes: DataFrame, replies: DataFrame) -> DataFrame:
    """Per height, how many nodes committed a block, when the first and last did, and whether all have the ledger's block.

    Each node's last commit line of a height counts.  ``agrees`` is NULL where the ledger's block isn't exported or no node
    logged a hash."""
    commits = keep_last(probe_rows(block_probes, "block_commit_duration_end"), ["node", "block_height"], "line_no", ["measure_time", "block_hash"])
    commits = commits.select("node", "block_height", norm_hex("block_hash").alias("hash"), parse_time("measure_time").alias("t"))
    age = F.timestamp_diff("MICROSECOND", "t", F.lit("1970-01-01").cast("timestamp_ntz"))
    latest = F.min(F.when(F.col("t").isNotNull(), F.struct(age.alias("age"), "node")))
    heights = commits.groupBy("block_height").agg(
        F.count("*").alias("nodes"), F.count_distinct("hash").alias("hashes"), F.min("t").alias("first_commit"), F.max("t").alias("last_commit"),
        latest.alias("latest"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    exported = ledger.block_fetches(replies, columns=["number", "hash"]).groupBy(F.col("number").alias("block_height")).agg(F.min("hash").alias("ledger_hash"))
    return heights.join(exported, "block_height", "left").select(
        "block_height", "nodes", "hashes", "first_commit", "last_commit", seconds_between("first_commit", "last_commit").alias("spread_s"),
        F.col("latest.node").alias("last_node"), "ledger_hash", ((F.col("low") == F.col("ledger_hash")) & (F.col("high") == F.col("ledger_hash"))).alias("agrees"))


def block_phase_breakdown(block_probes: DataFrame) -> DataFrame:
    """Per node and committed height, seconds of waiting, validation and commit, and of consensus and database writes.

    The last line of each probe counts.  All probes are read in one pass and reduced in one aggregate.  The first three add up
    to ``total_s``; a negative part shows clocks or lines out of order."""
    probes = {"start": "block_commit_duration_start", "end": "block_commit_duration_end", "validation": "block_validation_efficiency",
              "pbft": "consensus_pbft_cost", "raft": "consensus_raft_cost", "write": "db_state_write_rate"}
    line = F.struct("measure_time", "end_time", "duration")
    rows = block_probes.where(F.col("probe").isin(*probes.values()) & F.col("block_height").isNotNull())
    last = rows.groupBy("node", "block_height").agg(*[F.max_by(line, F.when(F.col("probe") == probe, F.col("line_no"))).alias(name) for name, probe in probes.items()])
    both = last.where("start IS NOT NULL AND end IS NOT NULL").select(
        "node", "block_height", parse_time("start.measure_time").alias("t0"), parse_time("validation.measure_time").alias("t1"),
        parse_time("validation.end_time").alias("t2"), parse_time("end.measure_time").alias("t3"),
        F.when(F.col("pbft").isNotNull(), seconds("pbft.duration")).otherwise(seconds("raft.duration")).alias("consensus_s"), seconds("write.duration").alias("write_s"))
    parts = both.withColumns({"wait_s": seconds_between("t0", "t1"), "validation_s": seconds_between("t1", "t2"), "commit_s": seconds_between("t2", "t3")})
    largest = F.greatest("wait_s", "validation_s", "commit_s")
    slowest = F.when(F.col("wait_s") == largest, "wait").when(F.col("validation_s") == largest, "validation").otherwise("commit")
    complete = (F.col("wait_s") + F.col("validation_s") + F.col("commit_s")).isNotNull()
    return parts.select("node", "block_height", "wait_s", "validation_s", "commit_s", seconds_between("t0", "t3").alias("total_s"), "consensus_s", "write_s",
                        F.when(complete, slowest).alias("slowest"))


def _ranges(first: Column, last: Column) -> Column:
    """The ranges of heights that a period of blocks touches."""
    low, high = F.floor(first / HEIGHTS_PER_RANGE), F.floor(last / HEIGHTS_PER_RANGE)
    return F.when(low <= high, F.sequence(low, high))


def config_change_impact(changes: DataFrame, block_probes: DataFrame) -> DataFrame:
    """Per setting and the period in which it had a value: commits over all nodes, and their mean time, size and conflict rate.

    Nodes are summed up per height first.  Periods then meet heights of the same range of blocks, so that neither is
    compared with all of the other."""
    following = F.lead("block_number").over(Window.partitionBy("config_key").orderBy("block_number"))
    periods = config_settings(changes).select("config_key", F.col("block_number").alias("from_block"), (following - 1).alias("to_block"), "value")

    def summed(rows: DataFrame, **columns: str) -> DataFrame:
        sums = [part for name, column in columns.items() for part in (F.sum(column).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n"))]
        return rows.where("block_height IS NOT NULL").groupBy("block_height").agg(F.count("*").alias("rows"), *sums)

    commits = summed(block_commit_duration(block_probes), time="duration_s", size="block_tx_count").withColumnRenamed("rows", "commits")
    heights = commits.join(summed(block_conflict_rate(block_probes), conflict="rate").drop("rows"), "block_height", "full")
    heights = heights.withColumn("range", F.floor(F.col("block_height") / HEIGHTS_PER_RANGE))
    head = block_probes.agg(F.max("block_height").alias("head"))
    touched = periods.join(F.broadcast(head)).withColumn("range", F.explode(_ranges(F.col("from_block"), F.least(F.coalesce("to_block", "head"), "head"))))
    inside = touched.join(heights, "range").where((F.col("block_height") >= F.col("from_block")) & (F.col("to_block").isNull() | (F.col("block_height") <= F.col("to_block"))))
    measures = ("time", "size", "conflict")
    totals = inside.groupBy("config_key", "from_block").agg(F.sum("commits").alias("commits"), *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(m) for m in measures])
    return periods.join(totals, ["config_key", "from_block"], "left").select(
        "config_key", "from_block", "to_block", "value", F.coalesce("commits", F.lit(0)).cast("long").alias("commits"), F.col("time").alias("mean_commit_s"),
        F.col("size").cast("double").alias("mean_tx_count"), F.col("conflict").alias("mean_conflict_rate"))


def block_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    return block_agreement(read_table(spark, folder, BLOCK_PROBES), read_table(spark, folder, "ledger_replies"))


def block_phase_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return block_phase_breakdown(read_table(spark, folder, BLOCK_PROBES))


def config_change_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return config_change_impact(read_table(spark, folder, "admin_changes"), read_table(spark, folder, BLOCK_PROBES))
