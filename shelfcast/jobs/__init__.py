"""Ready-made jobs over the retail tables.

Each job takes a session and the folder holding the tables
(``<base_dir>/<name>.parquet``) and returns a DataFrame; jobs that persist
tables, models or CSV files write them below ``spark.checkpoint.dir`` unless
given an output path.
"""
