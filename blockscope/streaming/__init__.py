"""Structured Streaming jobs that keep the live figures current as probe rows and ledger replies arrive."""
