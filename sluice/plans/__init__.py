"""Jobs: the library's sources, operators and sinks composed into runnable
programs.  Each ``<job>(spark, tables_dir)`` function reads the tables it
needs from ``tables_dir`` (``<name>.parquet``), runs the work on Spark and
returns the result as a DataFrame; sink jobs return their output read back.
"""
