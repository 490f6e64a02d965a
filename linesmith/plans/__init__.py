"""The jobs.  Each query is a function of (spark, base_dir) returning a DataFrame.

``base_dir`` is a folder holding the input tables as ``<table>.parquet``.
The per-domain modules also expose the same logic as functions of
DataFrames, and ``write_*`` jobs that persist outputs.
"""
