"""Table-level queries: each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds the stored tables as `<name>.parquet`. These functions
wire readers and operators together; the operators hold the logic.
"""
