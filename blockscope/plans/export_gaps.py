"""What a ledger export still lacks: runs of missing blocks, and receipts that were never fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.functions.columns import hex_to_long, norm_hex
from blockscope.sources import ledger
from blockscope.sources.tables import read_table

#: Block heights that one task puts in order.
HEIGHTS_PER_RANGE = 100_000


def _requests(replies: DataFrame, method: str) -> DataFrame:
    """What each request of a method asked for (its second parameter), and whether the reply is an error."""
    asked = F.get_json_object("params", "$[1]")
    return ledger.classify_replies(replies.where(F.col("method") == method)).select(asked.alias("asked"), (F.col("kind") == "error").cast("long").alias("errors"))


def missing_blocks(replies: DataFrame) -> DataFrame:
    """The longest runs of heights without a block, between the lowest and highest height exported or requested.

    Each height looks for the exported one before it, first within its range of heights and then in the ranges before.
    Only one row per range goes through a common window."""
    none = F.lit(0).cast("long")
    exported = ledger.block_fetches(replies, columns=["number"]).select(F.col("number").alias("height"), F.lit(True).alias("there"), none.alias("errors"))
    requested = _requests(replies, ledger.BLOCK_METHOD).select(hex_to_long("asked").alias("height"), F.lit(False).alias("there"), "errors")
    heights = exported.unionByName(requested).where("height IS NOT NULL").groupBy("height").agg(F.max("there").alias("there"), F.sum("errors").alias("errors"))
    bounds = heights.agg(F.min("height").alias("low"), F.max("height").alias("high")).where("low IS NOT NULL")
    fences = bounds.select(F.explode(F.array(F.col("low") - 1, F.col("high") + 1)).alias("height"), F.lit(True).alias("there"), none.alias("errors"))
    placed = heights.unionByName(fences).withColumn("range", F.floor(F.col("height") / HEIGHTS_PER_RANGE)).withColumn("block", F.when(F.col("there"), F.col("height")))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("range").agg(F.max("block").alias("last")).select("range", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("range").orderBy("height").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.withColumn("own", F.max("block").over(within)).join(ranges, "range").withColumn("before", F.coalesce("own", "carried"))
    runs = before.where("before IS NOT NULL").groupBy("before").agg(F.max("block").alias("after"), F.sum(F.when(~F.col("there"), F.col("errors"))).alias("errors"))
    return runs.where("after > before + 1").select(
        F.lit("blocks").alias("kind"), (F.col("before") + 1).alias("from_block"), F.lit(None).cast("string").alias("tx_hash"), (F.col("after") - 1).alias("to_block"),
        (F.col("after") - F.col("before") - 1).alias("missing"), F.coalesce("errors", none).alias("errors"))


def missing_receipts(replies: DataFrame) -> DataFrame:
    """Transactions of exported blocks, or asked for by hash, without a receipt."""
    none, no_block = F.lit(0).cast("long"), F.lit(None).cast("long")
    listed = ledger.block_fetches(replies, columns=["number", "transactions"]).select("number", F.explode("transactions.hash").alias("hash"))
    listed = listed.select(norm_hex("hash").alias("tx_hash"), F.col("number").alias("block"), F.lit(False).alias("there"), none.alias("errors"))
    asked = _requests(replies, ledger.RECEIPT_METHOD).select(norm_hex("asked").alias("tx_hash"), no_block.alias("block"), F.lit(False).alias("there"), "errors")
    found = ledger.receipt_fetches(replies, columns=["tx_hash"]).select("tx_hash", no_block.alias("block"), F.lit(True).alias("there"), none.alias("errors"))
    known = listed.unionByName(asked).unionByName(found).where("tx_hash IS NOT NULL").groupBy("tx_hash")
    lacking = known.agg(F.min("block").alias("block"), F.max("there").alias("there"), F.sum("errors").alias("errors")).where(~F.col("there"))
    return lacking.select(F.lit("receipt").alias("kind"), F.col("block").alias("from_block"), "tx_hash", F.col("block").alias("to_block"), F.lit(1).cast("long").alias("missing"), "errors")


def ledger_export_gaps(replies: DataFrame) -> DataFrame:
    """Runs of missing blocks and single missing receipts to fetch again, with the error replies so far.

    A complete export gives no rows."""
    return missing_blocks(replies).unionByName(missing_receipts(replies))


def ledger_export_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_export_gaps(read_table(spark, folder, "ledger_replies"))
