import os

import duckdb
import pytest

from blockscope.session import build_session, checkpoint_dir

TABLES = ["node_tx_probes", "node_block_probes", "ledger_replies", "tx_submits", "client_text_lines",
          "admin_changes", "kv_entries", "kv_writes", "contract_abis", "event_filters"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "blockscope-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)
