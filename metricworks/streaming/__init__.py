"""Streaming jobs that incrementally maintain a table from a file source.

No job sets a watermark: late data is never dropped, so the final table matches the equivalent batch
job's result. By default a job processes the available files and returns its table; with
``every_seconds`` it keeps running. Restarting with the same ``output`` resumes from the checkpoint.
The amount each micro-batch writes scales with that batch, not with the accumulated history.
Stateful jobs use ``state_partitions`` partitions, defaulting to the session's shuffle partition
count; Spark fixes this number on the first run.
"""
