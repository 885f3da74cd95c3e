"""Structured Streaming versions of the ingest, totals and upsert jobs.

Each stream reads landed Parquet files as they appear, keeps its progress in a checkpoint folder
below the job's state folder, and writes its table with idempotent per-batch commits, so stopping
and restarting at any point yields the same final table as one uninterrupted run.
"""
