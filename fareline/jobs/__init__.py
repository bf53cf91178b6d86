"""Runnable jobs.  Each takes ``(spark, tables_dir)``: a folder holding the
landed tables as ``<name>.parquet`` (``trip_records``, ``trip_reissue``,
``zone_lookup``, ``zone_lookup_revised``), and returns a DataFrame.

Jobs that build tables write them to a fresh folder under the session's
``spark.checkpoint.dir`` and return what was published there.
"""
