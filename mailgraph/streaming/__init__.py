"""Structured Streaming jobs over the record feed.

Each job reads the feed as a stream (Kafka, or parquet feed files) and
applies the batch operators inside `foreachBatch`. Writes go to log tables
partitioned by (run, batch_id) with dynamic partition overwrite, so a
micro-batch that is replayed after a failure replaces its own output, and
readers resolve the latest delivery per key. Results therefore do not
depend on how the feed is cut into micro-batches, on replays or on
restarts from the checkpoint.
"""
