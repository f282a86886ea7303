"""Structured Streaming versions of the intake, matching and reporting jobs.

Sources are folders of Parquet files read as file streams with explicit
schemas.  Sinks write one folder per micro-batch, named by the batch id and
skipped when already committed, so a query restarted from its checkpoint
never writes a batch twice.
"""
