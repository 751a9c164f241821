"""How transaction delay grows with load on each node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.functions.columns import micros_between, parse_time
from blockscope.plans.probe_metrics import TX_PROBES, probe_rows
from blockscope.sources.tables import read_table


def first_commits(tx_probes: DataFrame) -> DataFrame:
    """One row per node and transaction that entered the pool: when it first did, and microseconds until its first commit
    from then on (NULL if there is none)."""
    def times(probe: str, name: str) -> DataFrame:
        rows = probe_rows(tx_probes, probe).select("node", F.lower("tx_hash").alias("tx_hash"), parse_time("measure_time").alias(name))
        return rows.where(F.col("tx_hash").isNotNull() & F.col(name).isNotNull())

    entries = times("tx_delay_start", "entered").groupBy("node", "tx_hash").agg(F.min("entered").alias("entered"))
    after = F.when(F.col("committed") >= F.col("entered"), micros_between("entered", "committed"))
    return entries.join(times("tx_delay_end", "committed"), ["node", "tx_hash"], "left").groupBy("node", "tx_hash", "entered").agg(F.min(after).alias("delay_us"))


def exact_percentile(counts: DataFrame, by: list[str], value: str, count: str, percent: int, step: int) -> DataFrame:
    """Per group, the smallest ``value`` (an integer) that at least ``percent`` % of all values don't exceed.

    ``counts`` has one row per group and value with how often it occurs.  Whole steps of ``step`` values are counted first,
    and only the values of the step that holds the result are put in order, so no task ever sorts a busy group."""
    stepped = counts.withColumn("step", F.floor(F.col(value) / step))
    steps = stepped.groupBy(*by, "step").agg(F.sum(count).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*by).orderBy("step"))
    ranked = steps.select(*by, "step", upto.alias("upto"), (upto - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy(*by)).alias("total"))
    held = ranked.where((100 * F.col("upto") >= percent * F.col("total")) & (100 * F.col("before") < percent * F.col("total")))
    rank = F.col("before") + F.sum(count).over(Window.partitionBy(*by).orderBy(value))
    inside = stepped.join(held, [*by, "step"]).withColumn("rank", rank)
    return inside.where(100 * F.col("rank") >= percent * F.col("total")).groupBy(*by).agg(F.min(value).alias(value))


def load_latency_curve(tx_probes: DataFrame) -> DataFrame:
    """Per node and level of load, the number of minutes and transactions, and the mean and 95th percentile of their delay.

    The load of a minute is the number of transactions that enter the node in it; its level is the largest power of 2 not
    above that.  Repeated lines count once."""
    txs = first_commits(tx_probes).withColumn("minute", F.date_trunc("minute", "entered"))
    delays = txs.groupBy("node", "minute", "delay_us").agg(F.count("*").alias("n"))
    loads = delays.groupBy("node", "minute").agg(F.sum("n").alias("load"))
    loads = loads.withColumn("level", F.expr("shiftleft(1L, length(bin(load)) - 1)"))
    minutes = loads.groupBy("node", "level").agg(F.count("*").alias("minutes"), F.sum("load").alias("txs"))
    placed = delays.where("delay_us IS NOT NULL").join(loads, ["node", "minute"]).groupBy("node", "level", "delay_us").agg(F.sum("n").alias("n"))
    total = F.sum(F.col("delay_us").cast("decimal(20,0)") * F.col("n"))
    means = placed.groupBy("node", "level").agg(F.sum("n").alias("committed"), (total.cast("double") / F.sum("n") / 1e6).alias("mean_delay_s"))
    high = exact_percentile(placed, ["node", "level"], "delay_us", "n", 95, step=10_000)
    return minutes.join(means, ["node", "level"], "left").join(high, ["node", "level"], "left").select(
        "node", "level", "minutes", "txs", F.coalesce("committed", F.lit(0)).cast("long").alias("committed"), "mean_delay_s", (F.col("delay_us") / 1e6).alias("p95_delay_s"))


def load_latency_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_latency_curve(read_table(spark, folder, TX_PROBES))
