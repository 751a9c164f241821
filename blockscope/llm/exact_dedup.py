"""Exact deduplication with a heavy-hitter split, in DataFrame operations only.

Texts are equal when they are identical without white space.  A Misra-Gries pass (``freqItems``) names the digests
that may hold more than ``support`` of all rows, at most ``1 / support`` of them.  Their groups are counted exactly
with map-side partial aggregates, and the winners, a table of that bounded size, are broadcast, so rows of frequent
texts are decided where they lie.  All other digests are shuffled as usual; none of them can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.common import ROW_KEY, documents, stored, with_row_keys, without_rows

#: Space and the control characters 9 to 13, which do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
SUPPORT = 0.001

EXACT_DEDUP_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents),
k AS (
  SELECT doc_id, text_sha256,
         first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size,
         row_number() OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST) = 1 AS kept
  FROM d)
SELECT doc_id, keep_id, group_size, kept, text_sha256 FROM k
"""


def _best() -> Column:
    """Orders the rows of a group: the longest original text wins, then the smallest doc_id (a null id last), then the
    smallest row key, so that one single row wins."""
    return F.struct("n_chars", F.bitwise_not("doc_id").alias("order"), F.bitwise_not(ROW_KEY).alias("row_order"))


def _decisions(docs: DataFrame, row_key: Column, support: float = SUPPORT) -> DataFrame:
    """The columns of exact_duplicates and ROW_KEY, which is ``row_key`` of each row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            row_key.alias(ROW_KEY),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.char_length(text).alias("n_chars"),
            F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
        ).withColumn("short", F.xxhash64("digest")),
        "text-digests",
    )
    found = rows.stat.freqItems(["short"], support).first()
    frequent = F.col("short").isin(list(found[0] or []) if found else [])
    winners = rows.where(frequent).groupBy("digest").agg(F.count("*").alias("group_size"), F.max(_best()).alias("best"))
    hot = rows.where(frequent).join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = rows.where(~frequent).withColumns({"group_size": F.count("*").over(group), "best": F.max(_best()).over(group)})
    return hot.unionByName(rest).select(
        ROW_KEY, "doc_id", F.bitwise_not("best.order").alias("keep_id"), "group_size",
        (F.col(ROW_KEY) == F.bitwise_not("best.row_order")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the id of the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  A null text counts as empty, and all texts without
    words are equal.  Exactly one row of each text is kept, also where rows repeat a doc_id or have none.  Other
    columns are ignored; an empty table gives an empty result.
    """
    return _decisions(docs, F.monotonically_increasing_id(), support).drop(ROW_KEY)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns, whatever the doc_ids."""
    rows = with_row_keys(docs)
    return without_rows(rows, _decisions(rows, F.col(ROW_KEY)).where(~F.col("kept")))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder."""
    return exact_duplicates(documents(spark, folder))
