"""Named jobs.  Each ``*_job(spark, tables_dir)`` reads a star folder and
returns the job's result as a DataFrame; the operators behind them take
DataFrames and can be reused on any storage."""
