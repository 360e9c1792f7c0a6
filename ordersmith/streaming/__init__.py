"""Structured Streaming jobs: incremental intake, ledger, outcomes and reports."""
