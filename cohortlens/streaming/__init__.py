"""Incremental jobs on Structured Streaming.

Each job reads a folder where new Parquet files arrive, processes them in
micro-batches (any batch size), records its progress in a checkpoint folder and
can be stopped and restarted at any point without losing or double-applying
rows. Results go to tables that every batch updates idempotently.
"""
