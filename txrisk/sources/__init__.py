"""Reading stored tables and message topics, and writing their outputs."""

from txrisk.sources.tables import (
    conform,
    read_holdout_scores,
    read_model_runs,
    read_score_requests,
    read_table,
    read_tx_messages,
    scan_transactions,
    write_parquet_replacing,
)

__all__ = [
    "conform",
    "read_holdout_scores",
    "read_model_runs",
    "read_score_requests",
    "read_table",
    "read_tx_messages",
    "scan_transactions",
    "write_parquet_replacing",
]
