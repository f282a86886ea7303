"""Jobs: read the lodging tables from a folder and run one operator chain.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file per table, and returns a DataFrame.  Jobs that write take their output
location from ``spark.checkpoint.dir`` (see :mod:`innsight.session`).
"""
