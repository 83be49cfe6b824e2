"""Runnable jobs.  Each job takes ``(spark, data_dir)``: the folder holding the
input tables as ``<name>.parquet``.  Jobs that store tables do so in a
warehouse of their own below the session's shared folder and return a frame
over what they stored."""
