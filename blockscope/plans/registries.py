"""Current chain administration state, folded from the change log.

Every view is "the last change per key in chain order (block_number, tx_index, change_id) decides", written
as a ``max_by`` over a chain-order struct in a grouped aggregate: each task keeps one candidate per key before
the shuffle, however many changes a hot key has.  Stored state keeps the deciding change's order, so merging
new changes is the same fold over stored state plus the new rows, and applying a change twice is harmless.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.session import scratch_path
from blockscope.sources.snapshots import add_run, read_runs
from blockscope.sources.tables import read_table

CHAIN_ORDER = ("block_number", "tx_index", "change_id")


def _order() -> F.Column:
    return F.struct(*[F.col(c) for c in CHAIN_ORDER])


def _strip_ws(c) -> F.Column:
    """Remove surrounding white space (any Unicode white space, not only the space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def name_registry(changes: DataFrame) -> DataFrame:
    """Accepted contract-name registrations per (name, version) and the current address per name.

    Versions lose all white space; NULL names or versions and versions over 40 characters are rejected,
    and a repeated (name, version) keeps its first registration in chain order."""
    regs = (changes.where((F.col("kind") == "cns") & (F.col("op") == "register"))
            .withColumn("version", F.regexp_replace("version", r"(?U)\s", ""))
            .where(F.col("name").isNotNull() & F.col("version").isNotNull() & (F.length("version") <= 40)))
    first = (regs.groupBy("name", "version")
             .agg(F.min_by(F.struct(F.lower("address").alias("address"), *CHAIN_ORDER), _order()).alias("_r"))
             .select("name", "version", "_r.*"))
    latest = Window.partitionBy("name")
    last_order = F.max(_order()).over(latest)
    return first.select("name", "version", "address", "block_number", "change_id",
                        (_order() == last_order).alias("is_current"))


def current_permissions(changes: DataFrame) -> DataFrame:
    """Accounts allowed to write each table: keys whose last grant-or-revoke is a grant."""
    p = (changes.where((F.col("kind") == "permission") & F.col("op").isin("grant", "revoke")
                       & F.col("table_name").isNotNull() & F.col("address").isNotNull())
         .withColumn("address", F.lower("address")))
    last = (p.groupBy("table_name", "address")
            .agg(F.max_by(F.struct("op", *CHAIN_ORDER), _order()).alias("_c")))
    return (last.where(F.col("_c.op") == "grant")
            .select("table_name", "address", F.col("_c.block_number").alias("granted_block"),
                    F.col("_c.change_id").alias("change_id")))


def current_membership(changes: DataFrame) -> DataFrame:
    """Sealers and observers after all add and remove changes; a removed node has no row."""
    m = (changes.where((F.col("kind") == "membership") & F.col("node_id").isNotNull()
                       & F.col("op").isin("add_sealer", "add_observer", "remove"))
         .withColumn("node_id", F.lower("node_id")))
    last = m.groupBy("node_id").agg(F.max_by(F.struct("op", *CHAIN_ORDER), _order()).alias("_c"))
    role = F.when(F.col("_c.op") == "add_sealer", "sealer").when(F.col("_c.op") == "add_observer", "observer")
    return (last.withColumn("role", role).where(F.col("role").isNotNull())
            .select("node_id", "role", F.col("_c.block_number").alias("since_block")))


def current_config(changes: DataFrame) -> DataFrame:
    """Latest value of each configuration key, trimmed, with its integer reading when it is one."""
    c = changes.where((F.col("kind") == "config") & (F.col("op") == "set") & F.col("config_key").isNotNull())
    last = c.groupBy("config_key").agg(F.max_by(F.struct("config_value", *CHAIN_ORDER), _order()).alias("_c"))
    value = _strip_ws(F.col("_c.config_value"))
    return last.select("config_key", value.alias("value"), value.try_cast("long").alias("value_long"),
                       F.col("_c.block_number").alias("block_number"))


def config_settings(changes: DataFrame) -> DataFrame:
    """Each value that a configuration key was given, trimmed, with its block; the last one within a block counts."""
    c = changes.where((F.col("kind") == "config") & (F.col("op") == "set") & F.col("config_key").isNotNull())
    last = c.groupBy("config_key", "block_number").agg(F.max_by(F.struct("config_value"), _order()).alias("_c"))
    return last.select("config_key", "block_number", _strip_ws(F.col("_c.config_value")).alias("value"))


def chain_state(changes: DataFrame) -> DataFrame:
    """All current state in one table: (state, subject, item, since_block)."""
    perm = current_permissions(changes).select(F.lit("permission").alias("state"), F.col("table_name").alias("subject"),
                                                F.col("address").alias("item"), F.col("granted_block").alias("since_block"))
    mem = current_membership(changes).select(F.lit("membership").alias("state"), F.col("node_id").alias("subject"),
                                             F.col("role").alias("item"), "since_block")
    cfg = current_config(changes).select(F.lit("config").alias("state"), F.col("config_key").alias("subject"),
                                         F.col("value").alias("item"), F.col("block_number").alias("since_block"))
    names = name_registry(changes).where("is_current").select(
        F.lit("name").alias("state"), F.col("name").alias("subject"), F.col("address").alias("item"),
        F.col("block_number").alias("since_block"))
    return perm.unionByName(mem).unionByName(cfg).unionByName(names)


#: State tables that a refresh writes, each a function of the change log.
STATE_TABLES = {"permission": current_permissions, "membership": current_membership, "config": current_config,
                "name": name_registry}


def refresh_chain_state(spark: SparkSession, changes: DataFrame, store: str) -> DataFrame:
    """Add the changes not stored before to the change log, write one table per state kind and return all state.

    A change counts as stored when an equal row is, so a batch applied twice adds nothing.  The state tables follow
    from the log alone: a run stopped before writing them is made good by the next."""
    log_root = os.path.join(store, "changes")
    stored = read_runs(spark, log_root)
    add_run(spark, log_root, changes.distinct() if stored is None else changes.subtract(stored.select(*changes.columns)))
    log = read_runs(spark, log_root).drop("run")
    for kind, state in STATE_TABLES.items():
        add_run(spark, os.path.join(store, "state", kind), state(log))
    return chain_state(log)


def _changes(spark, folder): return read_table(spark, folder, "admin_changes")
def name_registry_job(spark, folder): return name_registry(_changes(spark, folder))
def current_permissions_job(spark, folder): return current_permissions(_changes(spark, folder))
def current_membership_job(spark, folder): return current_membership(_changes(spark, folder))
def current_config_job(spark, folder): return current_config(_changes(spark, folder))


def chain_state_refresh_job(spark, folder, store: str | None = None):
    return refresh_chain_state(spark, _changes(spark, folder),
                               store or scratch_path(spark, "chain_state", uuid.uuid4().hex))
