"""Every probe metric against its reference SQL at the 0.01 scale."""

import pytest

from blockscope.plans import probe_metrics as pm
from blockscope.plans import probe_metrics_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("tx_delay", pm.tx_delay_job, sql.TX_DELAY_SQL),
    ("tx_delay_cdf", pm.tx_delay_cdf_job, sql.TX_DELAY_CDF_SQL),
    ("tx_queue_delay", pm.tx_queue_delay_job, sql.TX_QUEUE_DELAY_SQL),
    ("tx_queue_delay_cdf", pm.tx_queue_delay_cdf_job, sql.TX_QUEUE_DELAY_CDF_SQL),
    ("tx_delay_hourly", pm.tx_delay_hourly_job, sql.TX_DELAY_HOURLY_SQL),
    ("tx_overview", pm.tx_overview_job, sql.TX_OVERVIEW_SQL),
    ("txpool_throughput", pm.txpool_throughput_job, sql.TXPOOL_THROUGHPUT_SQL),
    ("txpool_source_share", pm.txpool_source_share_job, sql.TXPOOL_SOURCE_SHARE_SQL),
    ("txpool_recent_tps", pm.txpool_recent_tps_job, sql.TXPOOL_RECENT_TPS_SQL),
    ("contract_time_series", pm.contract_time_series_job, sql.CONTRACT_TIME_SERIES_SQL),
    ("contract_type_share", pm.contract_type_share_job, sql.CONTRACT_TYPE_SHARE_SQL),
    ("contract_time_cdf", pm.contract_time_cdf_job, sql.CONTRACT_TIME_CDF_SQL),
    ("db_read_series", pm.db_read_series_job, sql.DB_READ_SERIES_SQL),
    ("db_read_share", pm.db_read_share_job, sql.DB_READ_SHARE_SQL),
    ("db_read_cdf", pm.db_read_cdf_job, sql.DB_READ_CDF_SQL),
    ("peer_message_series", pm.peer_message_series_job, sql.PEER_MESSAGE_SERIES_SQL),
    ("p2p_latency", pm.p2p_latency_job, sql.P2P_LATENCY_SQL),
    ("block_commit_duration", pm.block_commit_duration_job, sql.BLOCK_COMMIT_DURATION_SQL),
    ("block_tps", pm.block_tps_job, sql.BLOCK_TPS_SQL),
    ("block_conflict_rate", pm.block_conflict_rate_job, sql.BLOCK_CONFLICT_RATE_SQL),
    ("block_validation_efficiency", pm.block_validation_efficiency_job, sql.BLOCK_VALIDATION_EFFICIENCY_SQL),
    ("block_overview", pm.block_overview_job, sql.BLOCK_OVERVIEW_SQL),
    ("db_write_series", pm.db_write_series_job, sql.DB_WRITE_SERIES_SQL),
    ("db_write_mean", pm.db_write_mean_job, sql.DB_WRITE_MEAN_SQL),
    ("pbft_cost_series", pm.pbft_cost_series_job, sql.PBFT_COST_SERIES_SQL),
    ("pbft_type_share", pm.pbft_type_share_job, sql.PBFT_TYPE_SHARE_SQL),
    ("raft_cost_series", pm.raft_cost_series_job, sql.RAFT_COST_SERIES_SQL),
    ("slow_blocks_top_k", pm.slow_blocks_top_k_job, sql.SLOW_BLOCKS_TOP_K_SQL),
    ("value_cdf", pm.value_cdf_job, sql.VALUE_CDF_SQL),
    ("series_value_range", pm.series_value_range_job, sql.SERIES_VALUE_RANGE_SQL),
    ("node_latency_ranking", pm.node_latency_ranking_job, sql.NODE_LATENCY_RANKING_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, query):
    assert_matches_sql(job(spark, sf001), duck001, query)
