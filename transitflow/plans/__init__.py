"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``trip_records``, ``zone_files``,
``file_ledger`` and ``synth_requests``. Jobs that write outputs create a new
run folder under the shared work root (see ``sources.workspace``).
"""
