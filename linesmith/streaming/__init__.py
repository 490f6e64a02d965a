"""Structured Streaming versions of the ingest and report jobs.

Raw line files land in a folder as Parquet files with the raw line table
layout, each delivered file whole; the file source picks them up in arrival
order.  Every job keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off without losing or repeating lines.
"""
