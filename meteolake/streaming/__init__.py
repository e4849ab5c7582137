"""Structured Streaming jobs over the observation feed.

The feed is a folder of Parquet files arriving in delivery order.  Jobs keep
their progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch, and every batch is applied with idempotent merges, so
a batch replayed after a failure changes nothing twice.
"""
