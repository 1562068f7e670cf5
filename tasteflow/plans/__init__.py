"""Named jobs.  Each query function takes ``(spark, data_dir)`` - a folder of
Parquet tables - and returns a lazy DataFrame; ``*_SQL`` constants beside a
query state the same result in portable SQL over the raw tables, as a check.
"""
