"""Table folders that jobs add to run by run.

Each run writes its rows as one folder ``<root>/run=<N>``, which counts once Spark has marked it complete.  A run
stopped half-way therefore leaves the table as it was, and the next run takes the next number.

Reading takes longer the more runs there are, so :func:`compact_runs` writes all rows up to run N once more, as one folder
``<root>/folded=<N>-<attempt>``.  Once that is complete, readers take it in place of those runs; a stop before then changes nothing.
Nothing is ever rewritten or deleted here: runs up to the newest complete folded one may be removed when nobody reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folders(spark: SparkSession, root: str, kind: str, complete: bool) -> list[str]:
    """Values ``x`` of the folders ``<root>/<kind>=<x>``; an absent root has none, a storage error fails the job."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{kind}=*" + ("/_SUCCESS" if complete else ""))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return [f.getName().removeprefix(f"{kind}=") for f in folders]


def run_numbers(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the runs below ``root`` in order."""
    return sorted(map(int, _folders(spark, root, "run", complete)))


def _folded(spark: SparkSession, root: str, complete: bool = True) -> list[tuple[int, int]]:
    """The last run and the attempt of each folded folder, in order."""
    return sorted(tuple(map(int, name.split("-"))) for name in _folders(spark, root, "folded", complete))


def read_runs(spark: SparkSession, root: str, last_only: bool = False, as_written: bool = False) -> DataFrame | None:
    """Rows of all complete runs (or of the last) with their ``run`` number; None before the first.

    Folded runs are read from their common folder and have the number of the last of them, unless they are wanted
    ``as_written``."""
    runs = run_numbers(spark, root)
    folded = [] if as_written else _folded(spark, root)[-1:]
    later = [n for n in runs if not folded or n > folded[0][0]]
    if last_only and later:
        later, folded = later[-1:], []
    parts = [spark.read.parquet(f"{root}/folded={n}-{attempt}").withColumn("run", F.lit(n)) for n, attempt in folded]
    if later:
        parts.append(spark.read.option("basePath", root).parquet(*[f"{root}/run={n}" for n in later]))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def add_run(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """Write ``rows`` as the next run and return its number."""
    used = run_numbers(spark, root, complete=False) + [n for n, _ in _folded(spark, root)]
    number = max(used, default=-1) + 1
    rows.write.mode("error").parquet(f"{root}/run={number}")
    return number


def compact_runs(spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int | None:
    """Write what ``fold`` makes of all rows so far as one folder, and return the last run in it.

    ``fold`` keeps the columns other than ``run``, and may leave out rows that no reader needs any more.  There is
    nothing to do where at most one run came since the last time."""
    runs, folded = run_numbers(spark, root), _folded(spark, root)
    if len([n for n in runs if not folded or n > folded[-1][0]]) + bool(folded) < 2:
        return None
    attempt = max((a for n, a in _folded(spark, root, complete=False) if n == runs[-1]), default=-1) + 1
    fold(read_runs(spark, root).drop("run")).write.mode("error").parquet(f"{root}/folded={runs[-1]}-{attempt}")
    return runs[-1]


def unseen(rows: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows whose keys no stored row has; a row with a NULL key always counts as unseen."""
    return rows if stored is None else rows.join(stored.select(*keys).distinct(), keys, "left_anti")
