"""Structured Streaming jobs: the legs summary, hourly category stake, channel ingest and
the continuous ledger merge. Every job keeps its progress and state in a checkpoint folder,
and every batch write is idempotent, so a batch replayed after a restart changes nothing.
"""
