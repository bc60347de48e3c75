"""Jobs: each binds operators to named tables in a folder of Parquet tables.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one
``<table>.parquet`` per input table, and returns a DataFrame.
"""
