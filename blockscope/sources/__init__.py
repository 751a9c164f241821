"""Readers for the inputs: Parquet tables, probe CSV folders, ledger replies and client text logs."""
