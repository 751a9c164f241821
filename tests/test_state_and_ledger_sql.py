"""Ledger, client-log, registry and keyed-table jobs against their reference SQL at the 0.01 scale."""

import pytest

from blockscope.plans import client_queries as cq
from blockscope.plans import keyed_tables as kt
from blockscope.plans import ledger_queries as lq
from blockscope.plans import registries as reg
from blockscope.plans import sql_checks as sql
from tests.compare import assert_matches_sql

CASES = [
    ("receipt_status", lq.receipt_status_job, sql.RECEIPT_STATUS_SQL),
    ("transaction_totals", lq.transaction_totals_job, sql.TRANSACTION_TOTALS_SQL),
    ("latest_block", lq.latest_block_job, sql.LATEST_BLOCK_SQL),
    ("hourly_commit_throughput", lq.hourly_commit_throughput_job, sql.HOURLY_COMMIT_THROUGHPUT_SQL),
    ("pending_transactions", lq.pending_transactions_job, sql.PENDING_TRANSACTIONS_SQL),
    ("current_permissions", reg.current_permissions_job, sql.CURRENT_PERMISSIONS_SQL),
    ("current_membership", reg.current_membership_job, sql.CURRENT_MEMBERSHIP_SQL),
    ("current_config", reg.current_config_job, sql.CURRENT_CONFIG_SQL),
    ("kv_latest", kt.kv_latest_job, sql.KV_LATEST_SQL),
    ("table_describe", kt.table_describe_job, sql.TABLE_DESCRIBE_SQL),
    ("table_select", kt.table_select_job, sql.TABLE_SELECT_SQL),
    ("table_count", kt.table_count_job, sql.TABLE_COUNT_SQL),
    ("table_remove", kt.table_remove_job, sql.TABLE_REMOVE_SQL),
    ("rpc_latency", cq.rpc_latency_job, sql.RPC_LATENCY_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, query):
    assert_matches_sql(job(spark, sf001), duck001, query)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, name, job, query):
    from tests.conftest import data_dir, duck_for
    import os
    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    assert_matches_sql(job(spark, odd), duck_for(odd), query)
