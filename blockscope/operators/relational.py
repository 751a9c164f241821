"""Generic operators over DataFrames.

They never collect fact rows to the driver.  Grouped results are built with partial (map-side) aggregation,
and windows only ever run over already-aggregated rows or under a per-group row limit, so a group holding a
third of all rows is reduced on every executor before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.columns import col

#: Largest planner estimate of a dimension table that is hinted for broadcast; beyond it Spark chooses the join.
BROADCAST_BYTES = 64 << 20
#: Most groups whose bounds :func:`cdf` takes to the driver; with more, the bounds are joined by a shuffle.
BOUNDED_GROUPS = 10_000


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the values of ``cols`` on the row with the largest ``order_col`` (file order, not time).

    Written as ``max_by`` in a grouped aggregate rather than a window: each task keeps one candidate per key
    before the shuffle.  Rows with a NULL key are left out, as a join on that key would never match them."""
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return (keyed.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_last"))
            .select(*keys, "_last.*"))


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast where the planner's size estimate, which starts from the sizes of the files read, is small;
    otherwise leave the strategy to Spark.  Runs no job.

    Used for dimension tables (ABI registries, filters, deployments) whose size does not grow with the facts."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= max_bytes else df


def category_share(df: DataFrame, category: str | Column, by: Sequence[str] = ("node",),
                   name: str = "category") -> DataFrame:
    """Count and percentage of rows per category within each group; NULL categories are not counted.

    The window runs over one row per (group, category), never over raw rows."""
    by = list(by)
    counted = (df.select(*by, col(category).alias(name)).where(F.col(name).isNotNull())
               .groupBy(*by, name).agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy(*by)) if by else F.sum("count").over(Window.partitionBy())
    return counted.withColumn("pct", F.lit(100.0) * F.col("count") / total)


def cdf(df: DataFrame, value: str | Column, bins: int, by: Sequence[str] = ("node",)) -> DataFrame:
    """Cumulative distribution in ``bins`` equal-width, right-closed bins, with an origin row.

    Values kept: non-NULL, not NaN, >= 0.  Per group lo = min and hi = max; equal bounds widen by 0.1% each
    way (0.001 at zero).  ``edge(i) = lo + i * ((hi - lo) / bins)``; a value goes to bin 1 plus the number of
    inner edges strictly below it, so the maximum always lands in the last bin.  Output: bin 0 (lower 0,
    upper = unwidened minimum, count 0, cum_pct 0), then bins 1..``bins`` with their bounds, count (empty
    bins kept) and cumulative percentage.  Groups without values give no rows.

    Plan: one partial aggregate for the bounds, run at once and broadcast back to the values (joined by a shuffle only
    beyond :data:`BOUNDED_GROUPS` groups), so a busy group's values are never sent to one task;
    a partial aggregate of the bin counts folded into one ``bins``-entry map per group, and array functions
    for the bin rows and running sums, so no window or sort runs over the bins.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    by = list(by)
    x = col(value).cast("double")
    values = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x") & (F.col("_x") >= 0))

    lo0, hi0 = F.col("_lo0"), F.col("_hi0")
    stats = (values.groupBy(*by)
             .agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"), F.count(F.lit(1)).alias("_total"))
             .withColumn("_lo", F.when(lo0 == hi0, F.when(lo0 == 0, F.lit(-0.001))
                                       .otherwise(lo0 - F.lit(0.001) * F.abs(lo0))).otherwise(lo0))
             .withColumn("_hi", F.when(lo0 == hi0, F.when(hi0 == 0, F.lit(0.001))
                                       .otherwise(hi0 + F.lit(0.001) * F.abs(hi0))).otherwise(hi0))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    bounds = stats.limit(BOUNDED_GROUPS + 1).toArrow()
    if bounds.num_rows <= BOUNDED_GROUPS:
        stats = F.broadcast(df.sparkSession.createDataFrame(bounds, stats.schema))

    if bins == 1:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.lit(1) + F.aggregate(
            F.sequence(F.lit(1), F.lit(bins - 1)), F.lit(0),
            lambda acc, i: acc + F.when(F.col("_lo") + i * F.col("_w") < F.col("_x"), 1).otherwise(0))
    per_group = (values.join(stats, by, "inner")
                 .withColumn("bin", bin_expr)
                 .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("_c"))
                 .groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("bin", "_c"))).alias("_m")))

    def count_of(i):
        return F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0).cast("long"))

    b = F.col("bin")
    running = F.aggregate(F.sequence(F.lit(1), F.greatest(b, F.lit(1))), F.lit(0).cast("long"),
                          lambda acc, i: acc + count_of(i))
    rows = (stats.join(per_group, by, "left")
            .select(*by, "_lo", "_w", "_lo0", "_total", "_m",
                    F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("bin")))
    cols = by + ["bin", "lower", "upper", "count", "cum_pct"]
    return rows.select(
        *by, b.cast("int").alias("bin"),
        F.when(b == 0, F.lit(0.0)).otherwise(F.col("_lo") + (b - 1) * F.col("_w")).alias("lower"),
        F.when(b == 0, F.col("_lo0")).otherwise(F.col("_lo") + b * F.col("_w")).alias("upper"),
        F.when(b == 0, F.lit(0).cast("long")).otherwise(count_of(b)).alias("count"),
        F.when(b == 0, F.lit(0.0)).otherwise(F.lit(100.0) * running / F.col("_total")).alias("cum_pct")).select(*cols)


def adaptive_tail_size(n: str | Column) -> Column:
    """The live-TPS window: the largest of 500, 200, 100, 50, 10, 5, 2 not above the row count, else 0."""
    n = col(n)
    expr = F.lit(0)
    for size in (2, 5, 10, 50, 100, 200, 500):
        expr = F.when(n >= size, F.lit(size)).otherwise(expr)
    return expr.cast("long")


def page(df: DataFrame, order: Sequence[str | Column], page_no: int | None, per_page: int = 5) -> DataFrame:
    """Sort by ``order`` and, when ``page_no`` is given, return that one-based page of ``per_page`` rows, each with the
    number of rows on all pages (``total_rows``).

    A top-k sort (``TakeOrderedAndProject``) when paged; a plain distributed sort otherwise."""
    ordered = df.orderBy(*order)
    if page_no is None:
        return ordered
    rows = ordered.offset(max(page_no - 1, 0) * per_page).limit(per_page).withColumn("_one", F.lit(1))
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("_one", F.lit(1))
    return rows.join(F.broadcast(total), "_one").drop("_one").orderBy(*order)
